"""Real people behind the names and mails of the logs.

A load decides who is who on a first-come basis.  Here, identities that share a name or a
mail are one person, also through a chain of others, whatever order the logs come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators import extract
from commitlake.session import stage_table


def linked_names(identities: DataFrame) -> DataFrame:
    """``name`` and ``person``, the smallest name it is linked with, for ``name``, ``email``.

    Names pass their label to names with the same mail, and then take over the label of
    their label, which halves long chains.  The loop ends when no label changes.
    """
    known = stage_table(identities.filter(F.col("name").isNotNull()).distinct(), "identities")
    labels = known.select("name", F.col("name").alias("person")).distinct()
    mails = known.filter(F.col("email").isNotNull())
    while True:
        lowest = mails.join(labels, "name").groupBy("email").agg(F.min("person").alias("_low"))
        nearest = mails.join(lowest, "email").groupBy("name").agg(F.min("_low").alias("_low"))
        lower = stage_table(labels.join(nearest, "name", "left").select(
            "name", F.col("person").alias("_old"), F.least("person", "_low").alias("person")), "person-labels")
        onward = lower.select(F.col("name").alias("person"), F.col("person").alias("_next"))
        labels = stage_table(lower.join(onward, "person").select(
            "name", "_old", F.col("_next").alias("person")), "person-labels")
        if labels.filter(F.col("person") != F.col("_old")).isEmpty():
            return labels.select("name", "person")


def linked_people_totals(commits: DataFrame) -> DataFrame:
    """Lifetime totals of every real person in parsed ``commits``.

    Of several records of one hash in a repository, the last in processing order counts.
    """
    commits = stage_table(commits, "parsed-commits")
    identities = role_identities(commits).distinct()
    people = linked_names(identities)
    named = identities.join(people, "name").groupBy("person").agg(
        F.sort_array(F.collect_set("name")).alias("names"), F.sort_array(F.collect_set("email")).alias("emails"))
    kept = stage_table(extract.latest_per_key(
        commits, ["repo_path", "hash"], ["author_name", "reviewer_name", "files", "inserts", "deletes"]), "kept-commits")
    # Summed by name and repository first, so that a busy person's commits do not meet in one task.
    authored = (kept.filter(F.col("author_name").isNotNull()).groupBy(F.col("author_name").alias("name"), "repo_path")
                .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in ("inserts", "deletes", "files")])
                .join(people, "name").groupBy("person")
                .agg(F.sum("n").alias("commits"), F.count_distinct("repo_path").alias("repos"),
                     *[F.sum(c).alias(f"total_{c}") for c in ("inserts", "deletes", "files")]))
    reviewed = (kept.filter(F.col("reviewer_name").isNotNull()).groupBy(F.col("reviewer_name").alias("name")).count()
                .join(people, "name").groupBy("person").agg(F.sum("count").alias("reviewed")))
    return (named.join(authored, "person", "left").join(reviewed, "person", "left")
            .na.fill(0, ["commits", "reviewed", "repos"])
            .select(F.col("person").alias("name"), "names", "emails", "commits", "reviewed", "repos",
                    "total_inserts", "total_deletes", "total_files"))


def role_identities(commits: DataFrame) -> DataFrame:
    """Name and email of every author and reviewer."""
    return commits.select(F.explode(F.array(*[
        F.struct(F.col(f"{role}_name").alias("name"), F.col(f"{role}_email").alias("email"))
        for role in ("author", "reviewer")])).alias("_who")).select("_who.*").filter(F.col("name").isNotNull())
