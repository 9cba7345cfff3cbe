"""The per-person report kept current by differences, without reading all commits.

For every author a table holds the sums over their commits.  A load replaces some commits:
their old values are subtracted and the new ones added.  As a sum is NULL when all of its
values are, the table also counts the values that are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake import schemas
from commitlake.operators import reports
from commitlake.sources.tables import Warehouse

VALUES = ["inserts", "deletes", "files"]
MEASURES = [c.split()[0] for c in schemas.MEASURES.split(", ")]
SUMS = ["commits", *VALUES, *[f"{v}_known" for v in VALUES]]
REPORT_KEY = ["companyname", "name", "email"]


def author_sums(commits: DataFrame) -> DataFrame:
    """Number of commits, sums of their values and numbers of known values, per author."""
    return commits.filter(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("commits"), *[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in VALUES],
        *[F.count(v).alias(f"{v}_known") for v in VALUES])


def after_changes(sums: DataFrame, replaced: DataFrame, written: DataFrame) -> DataFrame:
    """``sums`` after the commits ``replaced`` gave way to those ``written``."""
    less = author_sums(replaced).select("author_id", *[(-F.col(c)).alias(c) for c in SUMS])
    return (sums.unionByName(less).unionByName(author_sums(written)).groupBy("author_id")
                .agg(*[F.sum(c).alias(c) for c in SUMS]).filter("commits > 0"))


def committer_totals(sums: DataFrame, wh: Warehouse) -> DataFrame:
    """The report that :func:`reports.committer_totals` makes from all commits, unordered."""
    return (sums.join(reports.people_with_company(wh), "author_id").groupBy(*REPORT_KEY)
                .agg(*[F.when(F.sum(f"{v}_known") > 0, F.sum(v)).alias(f"total_{v}") for v in VALUES],
                     F.sum("commits").alias("commits")))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the per-person report that were added, changed or removed, with their new measures."""
    both = before.select(F.lit(True).alias("_old"), *REPORT_KEY, F.struct(*MEASURES).alias("_was"), F.lit(None).alias("_is")
                         ).unionByName(after.select(F.lit(False).alias("_old"), *REPORT_KEY, F.lit(None).alias("_was"),
                                                    F.struct(*MEASURES).alias("_is")))
    # Grouping takes NULL as a value of its own, which a join does not.
    rows = both.groupBy(*REPORT_KEY).agg(F.max("_was").alias("_was"), F.max("_is").alias("_is"))
    change = (F.when(F.col("_was").isNull(), "insert").when(F.col("_is").isNull(), "delete")
               .when(~F.col("_was").eqNullSafe(F.col("_is")), "update"))
    return rows.withColumn("change", change).filter("change is not null").select(*REPORT_KEY, "change", "_is.*")
