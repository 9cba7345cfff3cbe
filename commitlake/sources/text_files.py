"""Log and roster text files as the tables of lines that the loads take.

Spark reads a large file in blocks, several at once, and does not say which line of the
file a row is.  Rows of a block come in order, though, so a first pass counts the lines of
every block, and a line's number is its place in its block plus the lines before the
block.  It does not depend on how files are split or in which order they are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.session import stage_table
from commitlake.sources.versions import hadoop_path


def numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``file``, ``modified``, ``line_no`` (from 1) and ``line`` of text files.

    Only a line feed ends a line.  The reader drops a byte-order mark at the start of a
    file; it belongs to the text and is put back where a file has more bytes than lines.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"), F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    per_file = Window.partitionBy("file")
    before = per_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "_block", "_size")
                   .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"),
                        F.sum(F.octet_length("line") + 1).alias("_bytes"))
                   .select("file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           (F.col("_size") - F.sum("_bytes").over(per_file) >= 2).alias("_marked")))
    # Stored, so that the planner knows how small it is and need not move the lines.
    placed = lines.join(stage_table(blocks, "file-blocks"), ["file", "_block"])
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    marked = F.col("_marked") & (number == 1)
    return placed.select("file", "modified", number.cast("int").alias("line_no"),
                         F.when(marked, F.concat(F.lit("﻿"), "line")).otherwise(F.col("line")).alias("line"))


def read_delivered_logs(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the logs in ``<root>/logs/log_id=<number>/``.

    ``<root>/deliveries.parquet`` tells log_id, repo_path and delivered_at of each log,
    since a path may hold signs that no file name can.
    """
    deliveries = spark.read.schema("log_id bigint, repo_path string, delivered_at timestamp").parquet(
        f"{root.rstrip('/')}/deliveries.parquet")
    log_id = F.regexp_extract("file", "/log_id=(-?[0-9]+)/", 1).cast("bigint")
    return numbered_lines(spark, f"{root.rstrip('/')}/logs").withColumn("log_id", log_id).join(
        deliveries, "log_id").select("log_id", "repo_path", "delivered_at", "line_no", "line")


def read_repository_logs(spark: SparkSession, repo_path: str, *files: str) -> DataFrame:
    """Lines of log files of one repository; a file was delivered when it was last written."""
    return numbered_lines(spark, *files).select(
        F.xxhash64("file", "modified").alias("log_id"), F.lit(repo_path).alias("repo_path"),
        F.col("modified").alias("delivered_at"), "line_no", "line")


def read_roster(spark: SparkSession, path: str) -> DataFrame | None:
    """Lines of a roster CSV file, or None if there is no such file."""
    files, place = hadoop_path(spark, path)
    if not files.exists(place):
        return None
    return numbered_lines(spark, path).select(F.col("line_no").cast("bigint").alias("line_no"), "line")
