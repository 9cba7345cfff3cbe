"""Jobs that cut and parse raw ``git log --stat`` text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import credits, extract, people, records
from commitlake.session import stage_table
from commitlake.sources import tables


def _telling(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.telling_records(tables.read_log_lines(spark, base_dir))


def log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered log cut into commit records, with raw text."""
    return records.log_records(records.records(tables.read_log_lines(spark, base_dir)))


def commit_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's hash, its validity, and whether refs decorated it."""
    return extract.commit_hash(_telling(spark, base_dir))


def commit_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's author date as a zoneless UTC timestamp and its offset."""
    return extract.commit_timestamp(_telling(spark, base_dir))


def author_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ``Author:`` line of every record, in line order."""
    return extract.author_mentions(_telling(spark, base_dir))


def split_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ``Author:`` mention split into name and mail."""
    return extract.split_mentions(_telling(spark, base_dir))


def author_reviewer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's author (last mention) and reviewer (first of several)."""
    return extract.author_reviewer(_telling(spark, base_dir))


def change_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, insertions and deletions from each record's last summary line."""
    return extract.change_stats(_telling(spark, base_dir))


def parse_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good records as typed commit rows."""
    return records.good_commits(tables.read_log_lines(spark, base_dir))


def log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the loader cannot take, with raw text and a reason, written to a table."""
    parsed = stage_table(_telling(spark, base_dir).select("log_id", "seq", "repo_path", "reason", "first_line_no"), "parsed")
    return stage_table(records.quarantine(tables.read_log_lines(spark, base_dir), parsed), "log-quarantine")


def log_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered log: rows, repeats, gaps, records and bad records."""
    log_lines = tables.read_log_lines(spark, base_dir)
    return extract.log_file_audit(log_lines, records.parsed_records(log_lines))


def repo_velocity_from_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly change totals per repository straight from the raw logs."""
    return extract.velocity_from_commits(records.good_commits(tables.read_log_lines(spark, base_dir)))


def repo_velocity_from_logs_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`repo_velocity_from_logs`, losing each log's last record."""
    return extract.velocity_from_commits(records.good_commits(
        tables.read_log_lines(spark, base_dir), lose_last=True))


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository, how long commits wait between authoring and delivery."""
    return extract.delivery_delays(records.good_commits(tables.read_log_lines(spark, base_dir)))


def file_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits, changed lines and authors of every file that the logs name."""
    return credits.file_activity(tables.read_log_lines(spark, base_dir))


def trailer_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that credit people in trailers such as ``Reviewed-by:``."""
    return credits.trailer_credits(tables.read_log_lines(spark, base_dir))


def linked_people_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime totals per real person, with all names and mails that the logs link."""
    return people.linked_people_totals(records.good_commits(tables.read_log_lines(spark, base_dir)))
