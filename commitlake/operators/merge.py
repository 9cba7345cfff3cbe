"""Repositories, commit facts and the merge into the stored commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators import ordering
from commitlake.operators.records import processing_rank

FACT_VALUES = ["author_id", "reviewer_id", "dt", "files", "inserts", "deletes"]
COMMIT_COLUMNS = ["repo_id", "hash", *FACT_VALUES]


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def repository_dim(good: DataFrame, repositories: DataFrame) -> DataFrame:
    """Stored repositories plus one per new path, numbered in processing order.

    ``good`` holds good records with repo_path, delivered_at and log_id; a
    path is created by the first log that has a good record of it.
    """
    firsts = good.groupBy("repo_path").agg(
        F.min(F.struct("delivered_at", "repo_path", "log_id")).alias("rank"))
    new = firsts.join(repositories.select(F.col("path").alias("repo_path")), "repo_path",
                      "left_anti")
    new = ordering.sequential_ids(new, ["rank"], _max_id(repositories) + 1, "id")
    return (repositories.select("id", "path", F.lit(False).alias("is_new"))
            .unionByName(new.select("id", F.col("repo_path").alias("path"),
                                    F.lit(True).alias("is_new"))))


def commit_fact(good: DataFrame, repos: DataFrame, lookup: DataFrame) -> DataFrame:
    """Parsed commits with repository, author and reviewer ids.

    ``lookup`` holds log uses with log_id, seq, role (0 author, 1 reviewer)
    and person_id.
    """
    repo_ids = repos.groupBy(F.col("path").alias("repo_path")).agg(F.min("id").alias("repo_id"))
    roles = (lookup.filter(F.col("source") == "log")
                   .groupBy("log_id", "seq")
                   .agg(F.max(F.when(F.col("role") == 0, F.col("person_id"))).alias("author_id"),
                        F.max(F.when(F.col("role") == 1, F.col("person_id"))).alias("reviewer_id")))
    facts = (good.withColumn("seq", F.col("seq").cast("bigint"))
                 .join(repo_ids, "repo_path")
                 .join(roles, ["log_id", "seq"], "left"))
    return facts.select("log_id", F.col("seq").cast("int").alias("seq"), "repo_path",
                        "delivered_at", "repo_id", "hash", "author_id", "reviewer_id", "dt",
                        "files", "inserts", "deletes")


def latest_facts(facts: DataFrame) -> DataFrame:
    """The last fact in processing order per (repo_id, hash), with delivery count."""
    latest = F.max_by(F.struct(*FACT_VALUES), processing_rank())
    return (facts.groupBy("repo_id", "hash")
                 .agg(latest.alias("_v"), F.count(F.lit(1)).alias("deliveries"))
                 .select("repo_id", "hash", "_v.*", "deliveries"))


def commit_upsert(commits: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored commits merged with facts: the last delivery of a key wins.

    Untouched stored rows stay exactly as stored, duplicates included.
    Re-applying the same facts gives the same table.
    """
    latest = latest_facts(facts)
    untouched = commits.join(latest.select("repo_id", "hash"), ["repo_id", "hash"], "left_anti")
    return untouched.select(*COMMIT_COLUMNS).unionByName(latest.select(*COMMIT_COLUMNS))


def upsert_changes(commits: DataFrame, facts: DataFrame) -> DataFrame:
    """Per touched key: insert, update or same, with stored rows and deliveries."""
    latest = latest_facts(facts)
    old = commits.select("repo_id", "hash", F.lit(1).alias("_old"),
                         *[F.col(c).alias("old_" + c) for c in FACT_VALUES])
    differs = F.lit(False)
    for c in FACT_VALUES:
        differs = differs | ~F.col("old_" + c).eqNullSafe(F.col(c))
    per_key = (latest.join(old, ["repo_id", "hash"], "left")
                     .groupBy("repo_id", "hash")
                     .agg(F.count("_old").alias("old_rows"),
                          F.bool_or(F.col("_old").isNotNull() & differs).alias("_differs"),
                          F.first("deliveries").alias("deliveries")))
    change = (F.when(F.col("old_rows") == 0, F.lit("insert"))
               .when(F.col("_differs") | (F.col("old_rows") > 1), F.lit("update"))
               .otherwise(F.lit("same")))
    return per_key.select("repo_id", "hash", change.alias("change"), "old_rows",
                          F.col("deliveries").cast("bigint").alias("deliveries"))
