"""Report exports as headerless CSV, and compressed snapshots of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import ordering
from commitlake.session import shared_folder
from commitlake.sources.tables import Warehouse
from commitlake.sources.versions import Versions

ROOT_SETTING = "commitlake.exports.root"


def csv_field(col: Column) -> Column:
    """One CSV field: NULL is empty, '' is ``""``, and a value holding a comma,
    quote, CR or LF is quoted with inner quotes doubled.  Nothing is trimmed."""
    s = col.cast("string")
    needs_quotes = s.rlike('[,"\\r\\n]') | (s == "")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(s)


def csv_lines(report: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The report as (report, line_no, line) in report order.

    Lines are numbered with range-partitioned sequential ids, so the whole
    report never has to pass through one task to be numbered.
    """
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in report.columns])
    numbered = ordering.sequential_ids(report.withColumn("line", line), order, 1, "line_no")
    return numbered.select(F.lit(name).alias("report"), "line_no", "line")


def write_csv(lines: DataFrame, path: str) -> None:
    """Write ordered lines as one headerless CSV file (a single part file)."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
          .write.mode("errorifexists").text(path))


def export_store(spark: SparkSession) -> Versions:
    """Where report exports lie: ``commitlake.exports.root``, else a folder below the
    shared checkpoint folder.  The newest complete one replaces those before it."""
    return Versions(spark, spark.conf.get(ROOT_SETTING, None) or shared_folder(spark, "exports"))


def publish_csv(spark: SparkSession, reports: dict[str, DataFrame]) -> str:
    """Write lines of reports (see :func:`csv_lines`) as the newest export; returns its folder."""
    store = export_store(spark)
    folder = store.new_folder(store.claim())
    for name, lines in reports.items():
        write_csv(lines, f"{store.root}/{folder}/{name}.csv")
    store.publish(folder)
    return f"{store.root}/{folder}"


def newest_csv(spark: SparkSession, name: str) -> str | None:
    """The file of a report in the newest export, or None before the first one."""
    store = export_store(spark)
    found = store.latest()
    return f"{store.root}/{found[1]}/{name}.csv" if found else None


def snapshot(wh: Warehouse, root: str, epoch: int) -> DataFrame:
    """Write every table gzip-compressed under ``root/dump_<epoch>/<table>``.

    Returns one row per table with the rows read back from the snapshot.
    """
    folder = f"dump_{epoch}"
    out = None
    for name, df in wh.tables().items():
        path = f"{root.rstrip('/')}/{folder}/{name}"
        df.write.mode("errorifexists").option("compression", "gzip").parquet(path)
        back = df.sparkSession.read.schema(df.schema).parquet(path)
        row = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(folder).alias("folder"))
        out = row if out is None else out.unionByName(row)
    return out
