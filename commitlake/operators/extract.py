"""Per-record views of parsed logs: hashes, dates, mentions, roles, stats, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.records import processing_rank


def commit_hash(parsed: DataFrame) -> DataFrame:
    return parsed.select("log_id", "seq", "hash", "valid", "decorated")


def commit_timestamp(parsed: DataFrame) -> DataFrame:
    return parsed.select("log_id", "seq", "date_text", "dt", "offset_minutes",
                         F.col("dates_ok").alias("ok"))


def _mentions(parsed: DataFrame) -> DataFrame:
    return (parsed.select("log_id", "seq", F.size("mentions").alias("n_mentions"),
                          F.posexplode("mentions").alias("_pos", "m"))
                  .withColumn("pos", (F.col("_pos") + 1).cast("int")))


def author_mentions(parsed: DataFrame) -> DataFrame:
    """Every ``Author:`` line of every record, numbered from 1 in line order."""
    return _mentions(parsed).select("log_id", "seq", "pos", F.col("m.text").alias("text"),
                                    F.col("n_mentions").cast("int").alias("n_mentions"))


def split_mentions(parsed: DataFrame, keep_empty_email: bool = False) -> DataFrame:
    """Every mention split into name and mail."""
    email = F.col("m.who.email")
    if not keep_empty_email:
        email = F.when(email != "", email)
    return _mentions(parsed).select("log_id", "seq", "pos", F.col("m.who.name").alias("name"),
                                    email.alias("email"), F.col("m.who.ok").alias("ok"))


def author_reviewer(parsed: DataFrame) -> DataFrame:
    return parsed.select("log_id", "seq", "author_name", "author_email", "reviewer_name",
                         "reviewer_email", F.col("mentions_ok").alias("ok"))


def change_stats(parsed: DataFrame) -> DataFrame:
    return parsed.select("log_id", "seq", "files", "inserts", "deletes", "has_summary")


def log_file_audit(log_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per delivered log: row and line counts, gaps, records, bad records."""
    per_log = log_lines.groupBy("log_id").agg(
        F.first("repo_path").alias("repo_path"),
        F.first("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.max("line_no").alias("max_line_no"))
    per_log_records = parsed.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("reason")).alias("bad_records"),
        F.count(F.when(F.col("first_line").startswith("commit "), 1)).alias("commits"))
    return (per_log.join(per_log_records, "log_id", "left")
                   .select("log_id", "repo_path", "delivered_at", "rows", "lines",
                           (F.col("rows") - F.col("lines")).alias("repeated_rows"),
                           "max_line_no",
                           (F.col("max_line_no") != F.col("lines")).alias("gap"),
                           F.coalesce("records", F.lit(0)).alias("records"),
                           F.coalesce("bad_records", F.lit(0)).alias("bad_records"),
                           F.coalesce("commits", F.lit(0)).alias("commits")))


def velocity_order() -> list:
    """Year descending with NULL first, then path."""
    return [F.col("year").desc_nulls_first(), F.col("path").asc_nulls_first()]


def latest_per_key(commits: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last record in processing order for each key, as a merge would keep.

    An aggregate with ``max_by`` rather than a window, so partial
    aggregation collapses repeated keys before the shuffle.
    """
    latest = F.max_by(F.struct(*values), processing_rank())
    return commits.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def velocity_from_commits(commits: DataFrame, path_col: str = "repo_path") -> DataFrame:
    """Yearly totals per repository path from parsed commits, last delivery winning."""
    kept = latest_per_key(commits, [path_col, "hash"],
                          ["dt", "files", "inserts", "deletes", "author_name"])
    return (kept.groupBy(F.year("dt").alias("year"), F.col(path_col).alias("path"))
                .agg(F.sum("inserts").alias("total_inserts"),
                     F.sum("deletes").alias("total_deletes"),
                     F.sum("files").alias("total_files"),
                     F.count("author_name").alias("commits"))
                .orderBy(*velocity_order()))


def delivery_delays(commits: DataFrame) -> DataFrame:
    """How long after their author date commits first reach the warehouse, per repository.

    Works on parsed commits (one row per good record); ``delay_days`` is the
    whole days between the commit's UTC time and the delivery of the first log
    that has it with a date.
    """
    # Delivery is an instant; its UTC wall-clock time matches the zoneless UTC dt.
    delivered_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                       F.col("delivered_at").cast("timestamp_ntz"))
    delay = F.datediff(delivered_utc, F.col("dt"))
    first = F.min_by(F.struct("delivered_at", "dt"), processing_rank())
    dated = (commits.filter(F.col("dt").isNotNull()).groupBy("repo_path", "hash").agg(first.alias("_first"))
                    .select("repo_path", "_first.*").withColumn("delay_days", delay))
    return (dated.groupBy("repo_path")
                 .agg(F.count(F.lit(1)).alias("commits"),
                      F.percentile("delay_days", 0.5).alias("median_delay_days"),
                      F.max("delay_days").alias("max_delay_days"),
                      F.count(F.when(F.col("delay_days") > 365, 1)).alias("older_than_a_year"),
                      F.count(F.when(F.col("delay_days") < 0, 1)).alias("dated_after_delivery"))
                 .orderBy(F.col("max_delay_days").desc(), F.col("repo_path")))
