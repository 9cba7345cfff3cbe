"""Integrity checks that Parquet does not enforce: keys, references, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.session import stage_table
from commitlake.sources.tables import Warehouse


def _key_groups(df: DataFrame, table: str, key_text: Column, key_is_null: Column) -> DataFrame:
    text = F.when(~key_is_null, key_text)
    return (df.groupBy(text.alias("key_text"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("key_text").isNull() | (F.col("rows") >= 2))
              .select(F.lit(table).alias("table_name"), "key_text", "rows",
                      F.when(F.col("key_text").isNull(), F.lit("null"))
                       .otherwise(F.lit("duplicate")).alias("kind")))


def key_violations(wh: Warehouse) -> DataFrame:
    """NULL or repeated primary keys in the four warehouse tables."""
    parts = [
        _key_groups(wh.committers, "committers", F.col("id").cast("string"), F.col("id").isNull()),
        _key_groups(wh.companies, "companies", F.col("id").cast("string"), F.col("id").isNull()),
        _key_groups(wh.repositories, "repositories", F.col("id").cast("string"),
                    F.col("id").isNull()),
        _key_groups(wh.commits, "commits",
                    F.concat_ws("/", F.col("repo_id").cast("string"), F.col("hash")),
                    F.col("repo_id").isNull() | F.col("hash").isNull()),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, column: str, parent_ids: DataFrame, name: str) -> DataFrame:
    counts = (child.filter(F.col(column).isNotNull())
                   .groupBy(F.col(column).alias("value"))
                   .agg(F.count(F.lit(1)).alias("rows")))
    return (counts.join(parent_ids, "value", "left_anti")
                  .select(F.lit(name).alias("child"), "value", "rows"))


def orphan_references(wh: Warehouse) -> DataFrame:
    """Non-NULL ids that point to no parent row."""
    people = wh.committers.select(F.col("id").alias("value")).distinct()
    repos = wh.repositories.select(F.col("id").alias("value")).distinct()
    companies = wh.companies.select(F.col("id").alias("value")).distinct()
    parts = [
        _orphans(wh.commits, "author_id", people, "commits.author_id"),
        _orphans(wh.commits, "reviewer_id", people, "commits.reviewer_id"),
        _orphans(wh.commits, "repo_id", repos, "commits.repo_id"),
        _orphans(wh.committers, "company_id", companies, "committers.company_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def author_status(wh: Warehouse) -> DataFrame:
    """Per person id: whether some copy reaches a company, and whether all lack one."""
    companies = wh.companies.select(F.col("id").alias("company_id"),
                                    F.lit(True).alias("_known")).distinct()
    return (wh.committers.join(companies, "company_id", "left")
              .groupBy(F.col("id").alias("author_id"))
              .agg(F.bool_or(F.coalesce("_known", F.lit(False))).alias("has_company"),
                   F.bool_and(F.col("company_id").isNull()).alias("all_null_company")))


def unattributed_commits(wh: Warehouse) -> DataFrame:
    """Commits counted per repository but reaching no company, with the reason."""
    in_repo = wh.commits.join(wh.repositories.select(F.col("id").alias("repo_id")).distinct(),
                              "repo_id", "left_semi")
    joined = in_repo.join(author_status(wh), "author_id", "left")
    reason = (F.when(F.col("author_id").isNull(), F.lit("no_author"))
               .when(F.col("has_company").isNull(), F.lit("unknown_author"))
               .when(F.col("all_null_company"), F.lit("no_company"))
               .otherwise(F.lit("unknown_company")))
    return (joined.filter(~F.coalesce("has_company", F.lit(False)))
                  .select("repo_id", "hash", "author_id", reason.alias("reason")))


def people_without_commits(wh: Warehouse) -> DataFrame:
    """Stored people who authored nothing, with how often they reviewed."""
    authors = wh.commits.select(F.col("author_id").alias("id")).filter(F.col("id").isNotNull())
    reviewed = (wh.commits.filter(F.col("reviewer_id").isNotNull())
                  .groupBy(F.col("reviewer_id").alias("id"))
                  .agg(F.count(F.lit(1)).alias("reviewed")))
    companies = wh.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company"))
    return (wh.committers.join(authors.distinct(), "id", "left_anti")
              .join(companies, "company_id", "left")
              .join(reviewed, "id", "left")
              .select("id", "name", "email", "company",
                      F.coalesce("reviewed", F.lit(0)).cast("bigint").alias("reviewed")))


def duplicate_people(committers: DataFrame) -> DataFrame:
    """People sharing an exact name, or a non-empty email, under distinct ids."""
    def kind(column: str, label: str, keep: Column) -> DataFrame:
        pairs = (committers.filter(keep)
                 .select(F.col(column).alias("value"), "id").distinct())
        holders = (pairs.groupBy("value").agg(F.count(F.lit(1)).alias("holders"))
                        .filter(F.col("holders") >= 2))
        return pairs.join(holders, "value").select(F.lit(label).alias("kind"), "value", "id",
                                                   "holders")

    by_name = kind("name", "name", F.col("name").isNotNull() & F.col("id").isNotNull())
    by_email = kind("email", "email", F.col("email").isNotNull() & (F.col("email") != "")
                    & F.col("id").isNotNull())
    return by_name.unionByName(by_email)


# ---------------------------------------------------------------- repair

def repair(wh: Warehouse) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Tables that keep all keys, and the rejected rows of each table with a reason.

    A commit needs a stored repository and a hash; an author or reviewer who is not stored
    becomes NULL, as does a person's missing company.  Of rows with one key a whole row
    stays: for commits the one with the latest date, then the largest counts and ids.
    """
    repositories = wh.repositories.filter(F.col("id").isNotNull()).select(F.col("id").alias("repo_id")).distinct()
    people = wh.committers.filter(F.col("id").isNotNull()).select("id").distinct()
    companies = wh.companies.filter(F.col("id").isNotNull()).select("id").distinct()

    def known(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        found = parents.select(F.col("id").alias(column), F.lit(True).alias("_found"))
        return df.join(found, column, "left").withColumn(column, F.when(F.col("_found"), F.col(column))).select(
            *df.columns)

    def first_rows(df: DataFrame, keys: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
        by_value = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
        ranked = stage_table(df.withColumn("_place", F.row_number().over(by_value)), "ranked-rows")
        return (ranked.filter("_place = 1").drop("_place"),
                ranked.filter("_place > 1").drop("_place").withColumn("reason", F.lit("repeated_key")))

    lost = wh.commits.join(repositories, "repo_id", "left_anti").withColumn("reason", F.lit("no_repository"))
    placed = wh.commits.join(repositories, "repo_id", "left_semi")
    nameless = placed.filter(F.col("hash").isNull()).withColumn("reason", F.lit("no_hash"))
    commits = known(known(placed.filter(F.col("hash").isNotNull()), "author_id", people), "reviewer_id", people)
    commits, repeated = first_rows(commits, ["repo_id", "hash"],
                                   ["dt", "files", "inserts", "deletes", "author_id", "reviewer_id"])
    stray = wh.committers.filter(F.col("id").isNull()).withColumn("reason", F.lit("no_id"))
    committers, copies = first_rows(known(wh.committers.filter(F.col("id").isNotNull()), "company_id", companies),
                                    ["id"], ["name", "email", "company_id"])
    rejected = {"commits": lost.unionByName(nameless).unionByName(repeated),
                "committers": stray.unionByName(copies)}
    return Warehouse(committers, wh.companies, wh.repositories, commits), rejected
