"""The command line finds every job and runs one."""

from commitlake import cli
from tests.conftest import data_dir


def test_every_job_is_listed_with_a_description():
    registry = cli.jobs()
    assert len(registry) >= 60
    for name, fn in registry.items():
        assert fn.__doc__, name
    assert {"warehouse_refresh", "committer_totals", "stream_log_ingest"} <= set(registry)


def test_run_writes_the_result(spark, scratch):
    out = f"{scratch}/velocity"
    assert cli.main(["run", "repo_velocity", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
