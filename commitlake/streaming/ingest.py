"""Streaming ingest, quarantine, counts and reports over delivered logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import schemas
from commitlake.operators import extract, load, records, totals
from commitlake.sources.tables import Warehouse
from commitlake.sources.versions import Versions
from commitlake.sources.warehouse import WarehouseStore

BASE_LABEL = "a000000000"


def batch_label(batch_id: int) -> str:
    return f"b{batch_id:09d}"


def log_line_stream(spark: SparkSession, path: str, base_path: str | None = None,
                    max_files_per_trigger: int | str | None = None) -> DataFrame:
    """Delivered log lines as a stream (a folder, or a glob with ``base_path``)."""
    reader = spark.readStream.schema(schemas.LOG_LINES)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_drained(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


class BatchTable:
    """Per-batch Parquet output, written once per batch id.

    A batch's rows go to ``<root>/<label>-<attempt>`` and a marker row to
    ``<root>/_complete``; a replayed batch finds its marker and writes
    nothing, so no row is ever emitted twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.store = Versions(spark, root)
        self.spark = spark
        self.schema = schema

    def done(self, label: str) -> bool:
        return self.store.find(label) is not None

    def write(self, df: DataFrame, label: str) -> None:
        if self.done(label):
            return
        folder = self.store.new_folder(label)
        df.write.mode("errorifexists").parquet(f"{self.store.root}/{folder}")
        self.store.publish(folder)

    def read(self, label: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.store.root}/{self.store.find(label)}")

    def read_all(self) -> DataFrame:
        folders = [f for _, f in self.store.complete()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.store.root}/{f}" for f in folders])


# ---------------------------------------------------------------- warehouse ingest

class StreamIngest:
    """Keeps a versioned warehouse current as logs arrive.

    ``start`` gives the warehouse before the stream (stored tables with the
    roster already loaded); it is asked for once; each batch writes a new version labelled by its
    batch id, built from the latest version before it.  With reports, each batch also
    brings the per-person report up to date by the commits that it changed.
    """

    QUARANTINE = "log_id bigint, seq int, repo_path string, reason string, raw string"

    def __init__(self, spark: SparkSession, root: str, start: Callable[[], Warehouse] | None = None,
                 with_reports: bool = False):
        """A root that holds batches already goes on after them."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = WarehouseStore(spark, f"{self.root}/warehouse")
        self.quarantine = BatchTable(spark, f"{self.root}/quarantine", self.QUARANTINE)
        self.reports = BatchTable(spark, f"{self.root}/committer_totals",
                                  "companyname string, name string, email string, " +
                                  schemas.MEASURES) if with_reports else None
        self.sums = BatchTable(spark, f"{self.root}/author_sums", "author_id bigint, " + ", ".join(
            f"{c} bigint" for c in totals.SUMS))
        if start is not None and self.store.find(BASE_LABEL) is None:
            self.store.write(start(), BASE_LABEL)

    def _before(self, label: str) -> str:
        earlier = [f for lab, f in self.store.complete() if lab < label]
        return earlier[-1]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if self.store.find(label) is None:
            before = self._before(label)
            start = self.store.read(before)
            result = load.load(batch, None, start)
            self.quarantine.write(result.quarantine, label)
            self.store.write(result.warehouse, label, before, result.facts)
        if self.reports is not None and not self.reports.done(label):
            before, folder = self._before(label), self.store.find(label)
            last = before.rsplit("-", 1)[0]
            sums = self.sums.read(last) if self.sums.done(last) else totals.author_sums(self.store.read(before).commits)
            self.sums.write(totals.after_changes(sums, *self.store.changed_commits(before, folder)), label)
            self.reports.write(totals.committer_totals(self.sums.read(label), self.store.read(folder)), label)

    def latest(self) -> Warehouse:
        return self.store.read(self.store.latest()[1])


# ---------------------------------------------------------------- velocity state

class StreamVelocity:
    """Latest record per (repo_path, hash) kept as versioned state.

    Each batch's good records are folded into the state with the same
    last-in-processing-order rule as a batch load, so a late log may replace
    an earlier record of the same key and a replay changes nothing.
    """

    STATE = ("repo_path string, hash string, delivered_at timestamp, log_id bigint, seq int, "
             "dt timestamp_ntz, files int, inserts int, deletes int, author_name string")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Versions(spark, root)
        self.root = root.rstrip("/")

    def _state(self, label: str | None = None) -> DataFrame:
        versions = [v for v in self.store.complete() if label is None or v[0] < label]
        if not versions:
            return self.spark.createDataFrame([], self.STATE)
        return self.spark.read.schema(self.STATE).parquet(f"{self.root}/{versions[-1][1]}/state")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if self.store.find(label) is not None:
            return
        good = records.good_commits(batch)
        cols = [c.split()[0] for c in self.STATE.split(", ")]
        merged = self._state(label).unionByName(good.select(*cols))
        latest = extract.latest_per_key(merged, ["repo_path", "hash"],
                                        [c for c in cols if c not in ("repo_path", "hash")])
        folder = self.store.new_folder(label)
        latest.select(*cols).write.mode("errorifexists").parquet(f"{self.root}/{folder}/state")
        self.store.publish(folder)

    def result(self) -> DataFrame:
        return extract.velocity_from_commits(self._state())


# ---------------------------------------------------------------- counts

class StreamCounts:
    """Per-log counts of good and quarantined records, written once per batch."""

    SCHEMA = "log_id bigint, repo_path string, records bigint, quarantined bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, root, self.SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if self.table.done(label):
            return
        parsed = records.telling_records(batch)
        per_log = parsed.groupBy("log_id").agg(
            F.first("repo_path").alias("repo_path"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("records"),
            F.count("reason").alias("quarantined"))
        self.table.write(per_log, label)

    def result(self) -> DataFrame:
        return (self.table.read_all().groupBy("repo_path")
                    .agg(F.count_distinct("log_id").alias("logs"),
                         F.sum("records").cast("bigint").alias("records"),
                         F.sum("quarantined").cast("bigint").alias("quarantined")))


class StreamQuarantine:
    """Bad records appended once per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, root, StreamIngest.QUARANTINE)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if not self.table.done(label):
            self.table.write(records.log_quarantine(records.parsed_records(batch)), label)

    def result(self) -> DataFrame:
        return self.table.read_all()
