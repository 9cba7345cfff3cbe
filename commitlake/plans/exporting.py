"""Exports of the stored warehouse: report CSVs, snapshots, versions, round trips."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import identity, reports, roster
from commitlake.session import new_work_dir, stage_table
from commitlake.sources import exports, tables, text_files
from commitlake.sources.warehouse import warehouse_store, write_counts


def report_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four reports as ordered, headerless CSV lines, each written as one file.

    The files become the newest export, which readers take in place of the one before.
    """
    wh = tables.read_stored_warehouse(spark, base_dir)
    lines = {name: stage_table(exports.csv_lines(report, order, name), f"csv-{name}")
             for name, (report, order) in reports.exported_reports(wh).items()}
    exports.publish_csv(spark, lines)
    return reduce(DataFrame.unionByName, lines.values())


EPOCH_SETTING = "commitlake.snapshot.epoch"


def snapshot_export(spark: SparkSession, base_dir: str, epoch: int | None = None) -> DataFrame:
    """A gzip-compressed copy of every stored table under ``dump_<epoch>``.

    The epoch is the argument, else the session setting
    ``commitlake.snapshot.epoch``, else the current time in seconds.
    """
    wh = tables.read_stored_warehouse(spark, base_dir)
    if epoch is None:
        setting = spark.conf.get(EPOCH_SETTING, None)
        epoch = int(setting) if setting else int(time.time())
    return exports.snapshot(wh, new_work_dir(spark, "snapshot"), epoch)


def warehouse_version_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored tables written together as one new complete version."""
    wh = tables.read_stored_warehouse(spark, base_dir)
    store = warehouse_store(spark)
    label, folder = store.write(wh)
    return write_counts(store, folder, label)


def roster_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the per-person report, read it back as a roster, load it afresh."""
    wh = tables.read_stored_warehouse(spark, base_dir)
    report = reports.committer_totals(wh, ordered=False)
    lines = exports.csv_lines(report, reports.committer_totals_order(), "committers")
    path = f"{new_work_dir(spark, 'round-trip')}/committers.csv"
    exports.write_csv(lines, path)
    rows = roster.roster_rows(text_files.read_roster(spark, path))
    uses = identity.roster_uses(roster.good_roster_rows(rows))
    empty = tables.empty_warehouse(spark)
    res = identity.resolve(uses, empty.committers, empty.companies)
    companies = res.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company"))
    return (res.people.join(companies, "company_id", "left")
                      .select("id", "name", "email", "company"))
