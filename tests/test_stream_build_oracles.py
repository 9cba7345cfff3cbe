"""Drained streams and whole builds agree with the raw-log reference SQL."""

import pytest

from commitlake import oracles
from commitlake.plans import builds, streams
from commitlake.plans.streams_sql import SQL
from tests.compare import assert_same
from tests.conftest import data_dir

JOBS = {"stream_quarantine": streams.stream_quarantine,
        "stream_repo_velocity": streams.stream_repo_velocity,
        "stream_ingest_counts": streams.stream_ingest_counts,
        "fresh_repo_velocity": builds.fresh_repo_velocity,
        "compat_repo_velocity": builds.compat_repo_velocity}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, name):
    base = data_dir("odd")
    assert_same(JOBS[name](spark, base), base, oracles.all_sql()[name])


def test_fresh_build_has_one_row_per_key(spark):
    df = builds.fresh_warehouse_build(spark, data_dir("sf0.001"))
    assert df.count() == df.select("repo_path", "hash").distinct().count()
