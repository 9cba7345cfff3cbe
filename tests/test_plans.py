"""Physical plans stay in the JVM and never pair rows with a Cartesian product."""

import contextlib
import io
import re

import pytest

from commitlake import schemas
from commitlake.operators import identity, merge, ordering
from commitlake.plans import builds, exporting, loading, parsing, reports
from commitlake.sources import tables
from tests.conftest import data_dir

JOBS = [
    parsing.parse_commits, parsing.log_file_audit, parsing.repo_velocity_from_logs_compat,
    reports.committer_totals, reports.company_commits, reports.unattributed_commits,
    reports.shared_hashes, loading.identity_pairs, loading.committer_lookup,
    loading.upsert_changes, loading.ingest_counts, builds.compat_diff,
    exporting.report_csv_export,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, job):
    df = job(spark, data_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    for name in FORBIDDEN:
        assert name not in plan, name


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_nothing_is_joined_with_an_empty_warehouse(spark):
    facts = tables.read_table(spark, data_dir("sf0.001"), "commits").selectExpr(
        "*", "1 log_id", "'r' repo_path", "current_timestamp() delivered_at", "1 seq")
    empty = tables.empty_warehouse(spark)
    assert "Join" not in physical_plan(merge.commit_upsert(empty.commits, facts))
    for name, table in empty.tables().items():
        assert table.schema == spark.createDataFrame([], schemas.WAREHOUSE_TABLES[name]).schema and table.isEmpty()


def test_lines_are_not_sorted_to_find_their_logs(spark, monkeypatch):
    numbered = []
    monkeypatch.setattr(ordering, "sequential_ids", lambda df, *args: numbered.append(df) or df.selectExpr("*", "1 log_pos"))
    identity.log_positions(tables.read_log_lines(spark, data_dir("sf0.001")))
    assert re.findall("(Hash|Sort)Aggregate", physical_plan(numbered[0]))[-1] == "Hash"
