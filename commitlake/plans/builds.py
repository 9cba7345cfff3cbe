"""Whole builds from roster and logs into an empty warehouse, and their reports.

The fresh build is the classic complete run: roster first, then every log,
into an empty warehouse, then report exports and a snapshot.  The compat
build reproduces three defects of the single-machine loader this library
replaces (each log's last record is lost, authors without a mail collapse
within a log, and empty mails stay ``''``) so its published numbers can be
matched and explained side by side.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import load, reports
from commitlake.plans.loading import persist_load
from commitlake.session import stage_table
from commitlake.sources import exports, tables, text_files
from commitlake.sources.warehouse import warehouse_store, write_counts


def build(spark: SparkSession, base_dir: str, compat: bool = False, logs: load.ReadLogs | None = None) -> tables.Warehouse:
    """Load roster and logs into an empty warehouse; return the written version.

    ``logs`` holds the logs if they have been read before.
    """
    result = load.load(tables.read_log_lines(spark, base_dir),
                       tables.read_roster_lines(spark, base_dir),
                       tables.empty_warehouse(spark), compat=compat, logs=logs)
    store, _, folder = persist_load(spark, result)
    return store.read(folder)


def export_all(spark: SparkSession, wh: tables.Warehouse, epoch: int | None = None) -> str:
    """Export the four reports as CSV and a gzip snapshot; returns the export folder."""
    root = exports.publish_csv(spark, {name: exports.csv_lines(report, order, name)
                                       for name, (report, order) in reports.exported_reports(wh).items()})
    exports.snapshot(wh, root, int(time.time()) if epoch is None else epoch).collect()
    return root


def build_from_files(spark: SparkSession, root: str) -> DataFrame:
    """A fresh build from the text files in ``root``: logs, and ``roster.csv`` if there is one."""
    # A load reads the lines several times, which costs less from a table.
    log_lines = stage_table(text_files.read_delivered_logs(spark, root), "log-lines")
    result = load.load(log_lines, text_files.read_roster(spark, f"{root}/roster.csv"),
                       tables.empty_warehouse(spark))
    store, _, folder = persist_load(spark, result)
    return load.named_commits(store.read(folder))


def add_repository_logs(spark: SparkSession, repo_path: str, *files: str) -> DataFrame:
    """Load log files of one repository onto the newest version of the warehouse."""
    store = warehouse_store(spark)
    newest = store.latest()
    base = newest[1] if newest else None
    start = store.read(base) if base else tables.empty_warehouse(spark)
    result = load.load(text_files.read_repository_logs(spark, repo_path, *files), None, start)
    _, label, folder = persist_load(spark, result, base)
    return write_counts(store, folder, label)


def _publish_people(spark: SparkSession, wh: tables.Warehouse) -> None:
    lines = exports.csv_lines(reports.committer_totals(wh, ordered=False), reports.committer_totals_order(), "committers")
    exports.publish_csv(spark, {"committers": lines})


def rerun_from_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-person totals of a second build whose roster is the report that the first one exported."""
    logs = load.read_logs(tables.read_log_lines(spark, base_dir))
    _publish_people(spark, build(spark, base_dir, logs=logs))
    roster_lines = text_files.read_roster(spark, exports.newest_csv(spark, "committers"))
    result = load.load(None, roster_lines, tables.empty_warehouse(spark), logs=logs)
    store, _, folder = persist_load(spark, result)
    wh = store.read(folder)
    _publish_people(spark, wh)
    return reports.committer_totals(wh)


def fresh_warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complete run: build, export the reports, snapshot, return named commits."""
    wh = build(spark, base_dir)
    export_all(spark, wh)
    return load.named_commits(wh)


def compat_warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fresh build with the replaced loader's three defects reproduced."""
    return load.named_commits(build(spark, base_dir, compat=True))


def fresh_committer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-person lifetime totals over a fresh build."""
    return reports.committer_totals(build(spark, base_dir))


def fresh_company_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-repository, per-company totals over a fresh build."""
    return reports.company_commits(build(spark, base_dir))


def fresh_repo_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly per-repository totals over a fresh build."""
    return reports.repo_velocity(build(spark, base_dir))


def fresh_committer_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly per-repository, per-person totals over a fresh build."""
    return reports.committer_velocity(build(spark, base_dir))


def compat_committer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-person totals over the compat build, defects included."""
    return reports.committer_totals(build(spark, base_dir, compat=True))


def compat_repo_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly per-repository totals over the compat build."""
    return reports.repo_velocity(build(spark, base_dir, compat=True))


def compat_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits whose result differs between the default and compat builds."""
    cols = ["author_name", "author_email", "dt", "files", "inserts", "deletes"]
    logs = load.read_logs(tables.read_log_lines(spark, base_dir))
    default = load.named_commits(build(spark, base_dir, logs=logs)).select(
        "repo_path", "hash", *[F.col(c).alias("d_" + c) for c in cols], F.lit(True).alias("d"))
    compat = load.named_commits(build(spark, base_dir, compat=True, logs=logs)).select(
        F.col("repo_path").alias("c_path"), F.col("hash").alias("c_hash"),
        *[F.col(c).alias("c_" + c) for c in cols], F.lit(True).alias("c"))
    on = [default.repo_path.eqNullSafe(compat.c_path), default.hash.eqNullSafe(compat.c_hash)]
    joined = default.join(compat, on, "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col("d_" + c).eqNullSafe(F.col("c_" + c))
    in_default = F.coalesce(F.col("d"), F.lit(False))
    in_compat = F.coalesce(F.col("c"), F.lit(False))
    return (joined.filter(~in_default | ~in_compat | differs)
                  .select(F.coalesce("repo_path", "c_path").alias("repo_path"),
                          F.coalesce("hash", "c_hash").alias("hash"),
                          in_default.alias("in_default"), in_compat.alias("in_compat"),
                          F.col("d_author_name").alias("default_author"),
                          F.col("c_author_name").alias("compat_author")))


def company_reattribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose company differs between the stored warehouse and a fresh build."""
    stored = tables.read_stored_warehouse(spark, base_dir)
    fresh = build(spark, base_dir)

    def named(wh: tables.Warehouse) -> DataFrame:
        companies = wh.companies.groupBy(F.col("id").alias("company_id")).agg(
            F.min("name").alias("company"))
        return wh.committers.join(companies, "company_id", "left")

    stored_people = (named(stored).groupBy("name", "email")
                     .agg(F.min_by("company", "id").alias("stored_company")))
    fresh_people = named(fresh).select("id", "name", "email", F.col("company").alias("fresh_company"))
    authored = fresh.commits.groupBy(F.col("author_id").alias("id")).agg(
        F.count(F.lit(1)).alias("commits"))
    fresh_people = (fresh_people.join(authored, "id", "left")
                    .withColumn("commits", F.coalesce("commits", F.lit(0)).cast("bigint")))
    on = [stored_people.name == fresh_people.name,
          stored_people.email.eqNullSafe(fresh_people.email)]
    return (stored_people.join(fresh_people, on)
                         .filter(~F.col("stored_company").eqNullSafe(F.col("fresh_company")))
                         .select(stored_people.name, stored_people.email, "stored_company",
                                 "fresh_company", "commits"))
