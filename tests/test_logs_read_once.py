"""Jobs of several loads over the same logs parse them once."""

import pytest

from commitlake.operators import records
from commitlake.plans import builds, loading
from tests.conftest import data_dir


@pytest.mark.parametrize("job", [loading.successive_loads, builds.rerun_from_export, builds.compat_diff])
def test_logs_are_parsed_once(spark, monkeypatch, job):
    parse, calls = records.telling_records, []
    monkeypatch.setattr(records, "telling_records", lambda *args, **more: calls.append(1) or parse(*args, **more))
    job(spark, data_dir("sf0.001"))
    assert len(calls) == 1


@pytest.mark.parametrize("job", [builds.compat_committer_totals, loading.fork_families])
def test_whole_logs_are_summed_up_once(spark, monkeypatch, job):
    spans, calls = records.line_spans, []
    monkeypatch.setattr(records, "line_spans", lambda *args, **more: calls.append(1) or spans(*args, **more))
    job(spark, data_dir("sf0.001"))
    assert len(calls) == 1
