"""Streaming jobs: the delivered ``log_lines`` table replayed as a stream.

Each job drains everything available (``Trigger.AvailableNow``) and then
returns its maintained result, which equals the matching batch job.  Progress is kept
below the shared checkpoint folder, by table folder: a job that was stopped goes on where
it stopped, and one that is run again reads only files that are new.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import load, reports
from commitlake.plans.loading import commits_with_path
from commitlake.session import shared_folder
from commitlake.sources import tables
from commitlake.streaming import ingest


MAX_FILES_SETTING = "commitlake.stream.max_files_per_batch"


def _root(spark: SparkSession, base_dir: str, job: str) -> str:
    """Where a job keeps its progress over one table folder, so that a later run goes on there."""
    name = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return shared_folder(spark, f"streams/{job}-{name}")


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    base = base_dir.rstrip("/")
    return ingest.log_line_stream(spark, f"{base}/log_lines.parque[t]", base_path=base,
                                  max_files_per_trigger=spark.conf.get(MAX_FILES_SETTING, None))


def _start(spark: SparkSession, base_dir: str) -> tables.Warehouse:
    """The stored warehouse with the roster loaded, before any log arrives."""
    stored = tables.read_stored_warehouse(spark, base_dir)
    _, _, res = load.roster_only(tables.read_roster_lines(spark, base_dir), stored)
    return tables.Warehouse(committers=res.people.drop("is_new"),
                            companies=res.companies.drop("is_new"),
                            repositories=stored.repositories, commits=stored.commits)


def _ingest(spark: SparkSession, base_dir: str, with_reports: bool = False) -> ingest.StreamIngest:
    root = _root(spark, base_dir, "reports" if with_reports else "ingest")
    job = ingest.StreamIngest(spark, root, lambda: _start(spark, base_dir), with_reports=with_reports)
    ingest.run_until_drained(_stream(spark, base_dir), job.handle, f"{root}/checkpoint")
    return job


def stream_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse kept current from the log stream; its commits once drained."""
    return commits_with_path(_ingest(spark, base_dir).latest())


def stream_committer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-person report maintained after every batch of the ingest."""
    job = _ingest(spark, base_dir, with_reports=True)
    last = job.reports.store.latest()
    report = spark.read.schema(job.reports.schema).parquet(f"{job.reports.store.root}/{last[1]}")
    return report.orderBy(*reports.committer_totals_order())


def stream_repo_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly change totals per repository maintained from the log stream."""
    root = _root(spark, base_dir, "velocity")
    job = ingest.StreamVelocity(spark, f"{root}/state")
    ingest.run_until_drained(_stream(spark, base_dir), job.handle, f"{root}/checkpoint")
    return job.result()


def stream_ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-repository counts of logs, good and quarantined records."""
    root = _root(spark, base_dir, "counts")
    job = ingest.StreamCounts(spark, f"{root}/counts")
    ingest.run_until_drained(_stream(spark, base_dir), job.handle, f"{root}/checkpoint")
    return job.result()


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad log records set aside as their logs arrive."""
    root = _root(spark, base_dir, "quarantine")
    job = ingest.StreamQuarantine(spark, f"{root}/quarantine")
    ingest.run_until_drained(_stream(spark, base_dir), job.handle, f"{root}/checkpoint")
    return job.result()
