"""Streaming jobs end with the same result as the batch jobs, and replays change nothing."""

from commitlake import schemas
from commitlake.operators import load
from commitlake.plans import loading, parsing, streams
from commitlake.session import new_work_dir
from commitlake.sources import tables
from commitlake.streaming import ingest
from tests import golden
from tests.compare import normalise
from tests.conftest import data_dir


def _same(a, b, cols=None):
    cols = cols or a.columns
    assert normalise(a.select(*cols).collect()) == normalise(b.select(*cols).collect())


def test_stream_ingest_equals_batch_refresh(spark):
    base = data_dir("sf0.001")
    _same(streams.stream_log_ingest(spark, base), loading.warehouse_refresh(spark, base))


def test_stream_velocity_counts_and_quarantine(spark):
    base = data_dir("sf0.001")
    _same(streams.stream_repo_velocity(spark, base), parsing.repo_velocity_from_logs(spark, base))
    _same(streams.stream_quarantine(spark, base), parsing.log_quarantine(spark, base))
    _same(streams.stream_ingest_counts(spark, base), loading.ingest_counts(spark, base),
          ["repo_path", "logs", "records", "quarantined"])


def test_batches_and_replays(spark):
    """Two logs in two batches, each replayed, equal one load of both."""
    first = golden.log_rows(log_id=1)
    second_text = golden.LOG.replace("Ada Stone <ada@acme.test>\nDate:   Fri Nov",
                                     "Eve Moss <eve@acme.test>\nDate:   Fri Nov")
    second = golden.log_rows(text=second_text, log_id=2,
                             delivered=golden.DELIVERED.replace(year=2022))
    _, roster_lines = golden.frames(spark)
    empty = tables.empty_warehouse(spark)
    _, _, res = load.roster_only(roster_lines, empty)
    start = tables.Warehouse(res.people.drop("is_new"), res.companies.drop("is_new"),
                             empty.repositories, empty.commits)
    root = new_work_dir(spark, "test-stream")
    job = ingest.StreamIngest(spark, root, lambda: start)
    batch1 = spark.createDataFrame(first, schemas.LOG_LINES)
    batch2 = spark.createDataFrame(second, schemas.LOG_LINES)
    job.handle(batch1, 0)
    job.handle(batch1, 0)
    # A restarted job finds the versions on disk and replays change nothing.
    job = ingest.StreamIngest(spark, root, lambda: start)
    job.handle(batch1, 0)
    job.handle(batch2, 1)
    job.handle(batch2, 1)
    log_lines, _ = golden.frames(spark, logs=first + second)
    whole = load.load(log_lines, roster_lines, empty).warehouse
    got, want = job.latest(), whole
    _same(got.commits, want.commits)
    _same(got.committers, want.committers)
    assert job.quarantine.read_all().count() == 0


def test_stream_report_equals_report_over_refresh(spark):
    from commitlake.operators import reports

    base = data_dir("sf0.001")
    refreshed = loading.refresh(spark, base).warehouse
    _same(streams.stream_committer_totals(spark, base), reports.committer_totals(refreshed))
