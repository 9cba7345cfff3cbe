"""Jobs over a table folder against results worked out by hand (see ``golden``).

The stored people, companies and commits are made up for the tests.
"""

import datetime as dt
import logging

import pytest

from commitlake import schemas
from commitlake.plans import builds, exporting, loading, parsing, reports, streams
from tests import golden
from tests.compare import normalise

PATH = "/repos/alpha"
H = {n: str(n) * 40 for n in range(1, 6)}
STORED = {
    "companies": [(1, "Acme"), (8, "Umbrella")],
    "committers": [(1, "Ada Stone", "ada@acme.test", 1), (9, "Bo Chen", "bo@globex.test", 8)],
    "repositories": [(7, PATH)],
    "commits": [(7, H[5], 1, None, dt.datetime(2019, 11, 1, 10), 1, 1, 1)],
}
DT = {1: dt.datetime(2021, 1, 1, 4), 2: dt.datetime(2020, 6, 1, 12), 3: dt.datetime(2020, 3, 2, 8),
      4: dt.datetime(2019, 12, 31, 20), 5: dt.datetime(2019, 11, 1, 10)}
STATS = {1: (2, 10, 4), 2: (None, None, None), 3: (1, 5, None), 4: (1, None, 1), 5: (3, 100, None)}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    log_lines, roster_lines = golden.frames(spark)
    frames = {"log_lines": log_lines, "roster_lines": roster_lines}
    frames |= {name: spark.createDataFrame(rows, schemas.INPUT_TABLES[name]) for name, rows in STORED.items()}
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return normalise(df.collect())


def commits(authors, reviewers):
    return [(7, H[n], authors[n], reviewers.get(n), DT[n], *STATS[n]) for n in H]


PEOPLE = [(1, "Ada Stone", "ada@acme.test", 1, False), (9, "Bo Chen", "bo@globex.test", 8, False),
          (10, "Cy Park", None, 9, True), (11, "Di Ross", None, 10, True)]
AUTHORS, REVIEWERS = {1: 10, 2: 9, 3: 11, 4: 1, 5: 1}, {1: 1, 3: 1}
EXPECTED = {
    loading.roster_load: [(1, "Ada Stone", "ada@acme.test", "Acme", False), (9, "Bo Chen", "bo@globex.test", "Umbrella", False),
                          (10, "Cy Park", None, "Initech", True)],
    loading.ignored_roster_updates: [(2, "Bo Chen", "bo@globex.test", 9, "Globex, Inc.", "Umbrella"),
                                     (3, "Ada Stone", "ada@initech.test", 1, "Initech", "Acme")],
    loading.committer_dim: PEOPLE,
    loading.company_dim: [(1, "Acme", False), (8, "Umbrella", False), (9, "Initech", True), (10, "Other", True)],
    loading.company_affiliation: [(10, "Cy Park", None, "Initech", 9, "roster"), (11, "Di Ross", None, "Other", 10, "log")],
    loading.commit_fact: [(1, n, *row) for n, row in zip(H, commits(AUTHORS, REVIEWERS))],
    loading.alias_resolutions: [("Ada Stone", "ada@home.test", 1, "Ada Stone", "ada@acme.test", "name", 1)],
    loading.repo_log_load: commits({1: 10, 2: 9, 3: 11, 4: 1, 5: 1}, REVIEWERS),
    builds.fresh_committer_totals: [("Acme", "Ada Stone", "ada@acme.test", 100, 1, 4, 2),
                                    ("Globex, Inc.", "Bo Chen", "bo@globex.test", None, None, None, 1),
                                    ("Initech", "Cy Park", None, 10, 4, 2, 1), ("Other", "Di Ross", None, 5, None, 1, 1)],
    builds.fresh_company_commits: [(PATH, "Acme", 1, 100, 1, 4, 2), (PATH, "Globex, Inc.", 1, None, None, None, 1),
                                   (PATH, "Initech", 1, 10, 4, 2, 1), (PATH, "Other", 1, 5, None, 1, 1)],
    builds.fresh_committer_velocity: [(2019, PATH, "Ada Stone", "ada@acme.test", 100, 1, 4, 2),
                                      (2020, PATH, "Bo Chen", "bo@globex.test", None, None, None, 1),
                                      (2020, PATH, "Di Ross", None, 5, None, 1, 1), (2021, PATH, "Cy Park", None, 10, 4, 2, 1)],
    # The oldest record is lost, and the two authors without a mail become one.
    builds.compat_committer_totals: [("Acme", "Ada Stone", "ada@acme.test", None, 1, 1, 1),
                                     ("Globex, Inc.", "Bo Chen", "bo@globex.test", None, None, None, 1),
                                     ("Initech", "Cy Park", "", 15, 4, 3, 2)],
    builds.company_reattribution: [("Bo Chen", "bo@globex.test", "Umbrella", "Globex, Inc.", 1)],
    builds.rerun_from_export: [("Acme", "Ada Stone", "ada@acme.test", 100, 1, 4, 2),
                               ("Globex, Inc.", "Bo Chen", "bo@globex.test", None, None, None, 1),
                               ("Initech", "Cy Park", None, 10, 4, 2, 1), ("Other", "Di Ross", None, 5, None, 1, 1)],
    exporting.roster_round_trip: [(1, "Ada Stone", "ada@acme.test", "Acme")],
    loading.successive_loads: [(2021, 1, 5, 4, 1, 2, 2, 0, 5)],
    loading.repo_activity_gaps: [(7, PATH, dt.date(2019, 11, 1), dt.date(2021, 1, 1), 213, dt.date(2020, 6, 1),
                                  dt.date(2021, 1, 1))],
    parsing.file_activity: [(PATH, "a.c", 3, 61, 3, DT[1]), (PATH, "b.c", 2, 34, 2, DT[1]), (PATH, "c.c", 1, 20, 1, DT[5]),
                            (PATH, "guide.md", 1, 5, 1, DT[3])],
    parsing.trailer_credits: [("reviewed-by", "Bo Chen", None, 1, 1)],
    parsing.linked_people_totals: [
        ("A. Stone", ["A. Stone", "Ada Stone"], ["ada@acme.test", "ada@home.test"], 2, 2, 1, 100, 1, 4),
        ("Bo Chen", ["Bo Chen"], ["bo@globex.test"], 1, 0, 1, None, None, None),
        ("Cy Park", ["Cy Park"], [], 1, 0, 1, 10, 4, 2), ("Di Ross", ["Di Ross"], [], 1, 0, 1, 5, None, 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, base, job):
    assert rows(job(spark, base)) == normalise(EXPECTED[job])


def test_compat_build_loses_the_oldest_commit(spark, base):
    assert {r.hash for r in builds.compat_warehouse_build(spark, base).collect()} == set(H.values()) - {H[5]}


def test_snapshot_has_every_table(spark, base):
    found = {r.table_name: (r.rows, r.folder) for r in exporting.snapshot_export(spark, base, epoch=5).collect()}
    assert found == {name: (len(stored), "dump_5") for name, stored in STORED.items()}


def test_versions_rise_and_stay_readable(spark, base):
    first, second = ({r.table_name: (r.rows, r.version) for r in exporting.warehouse_version_write(spark, base).collect()}
                     for _ in range(2))
    assert {name: n for name, (n, _) in first.items()} == {name: len(stored) for name, stored in STORED.items()}
    assert len({v for _, v in first.values()}) == 1 and first["commits"][1] < second["commits"][1]


def test_the_newest_export_is_found(spark, base):
    from commitlake.sources import exports

    lines = exporting.report_csv_export(spark, base).filter("report = 'committers'").collect()
    assert [r.line for r in lines] == ["Acme,Ada Stone,ada@acme.test,1,1,1,1"]
    assert [r.value for r in spark.read.text(exports.newest_csv(spark, "committers")).collect()] == [lines[0].line]


def test_the_number_of_records_is_reported(spark, base, caplog):
    with caplog.at_level(logging.INFO, "commitlake"):
        assert rows(loading.ingest_counts(spark, base)) == [(PATH, 1, 5, 4, 1, 0)]
    assert "loaded 5 records" in caplog.text


def test_a_stopped_stream_goes_on(spark, base, tmp_path, monkeypatch):
    """Three logs come in three batches; the job stops in the second one."""
    from commitlake.streaming import ingest

    folder = str(tmp_path)
    for name in STORED | {"roster_lines": 0}:
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for n in range(3):
        text = golden.LOG.replace("Ada Stone <ada@acme.test>\nDate:   Fri Nov", f"Eve {n} <eve{n}@acme.test>\nDate:   Fri Nov")
        lines = golden.log_rows(text.replace("5" * 40, str(6 + n) * 40), n, f"/repos/{n % 2}", golden.DELIVERED.replace(day=2 + n))
        spark.createDataFrame(lines, schemas.LOG_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/log_lines.parquet")
    handle, seen = ingest.StreamIngest.handle, []

    def stop(job, batch, number):
        seen.append(number)
        if len(seen) == 2:
            raise RuntimeError("stopped for the test")
        handle(job, batch, number)

    monkeypatch.setattr(ingest.StreamIngest, "handle", stop)
    spark.conf.set(streams.MAX_FILES_SETTING, "1")
    try:
        with pytest.raises(Exception, match="stopped for the test"):
            streams.stream_log_ingest(spark, folder)
        found = rows(streams.stream_log_ingest(spark, folder))
        assert seen == [0, 1, 1, 2]
        assert found == rows(loading.warehouse_refresh(spark, folder))
        assert rows(streams.stream_log_ingest(spark, folder)) == found and len(seen) == 4
    finally:
        spark.conf.unset(streams.MAX_FILES_SETTING)


def test_repaired_tables_keep_all_keys(spark, tmp_path):
    from commitlake.operators import quality
    from commitlake.sources.tables import Warehouse

    day = dt.datetime(2020, 1, 1)
    stored = {
        "companies": [(1, "Acme")], "repositories": [(1, "/a"), (2, "/b")],
        "committers": [(1, "Ann", "a@x.test", 1), (1, "Ann", "b@x.test", 1), (2, "Bo", None, 5)],
        "commits": [(1, "h1", 1, None, None, 9, 9, 9), (1, "h1", 3, 2, day, None, 1, None), (1, "h1", 1, 4, day, None, 1, None),
                    (1, "H1", 1, None, day, 1, 1, 1), (2, "h2", 2, 2, day, 1, 1, 1), (2, "h2", 2, 2, day, 1, 1, 1),
                    (3, "h3", 1, None, day, 1, 1, 1)]}
    for name, values in stored.items():
        spark.createDataFrame(values, schemas.INPUT_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = normalise([(1, "h1", 1, None, day, None, 1, None), (1, "H1", 1, None, day, 1, 1, 1), (2, "h2", 2, 2, day, 1, 1, 1)])
    assert rows(loading.warehouse_repair(spark, str(tmp_path))) == expected
    tables = {name: spark.createDataFrame(values, schemas.INPUT_TABLES[name]) for name, values in stored.items()}
    repaired, rejected = quality.repair(Warehouse(**tables))
    assert quality.key_violations(repaired).isEmpty() and quality.orphan_references(repaired).isEmpty()
    assert sorted(r.reason for r in rejected["commits"].collect()) == ["no_repository"] + ["repeated_key"] * 3
    again, none = quality.repair(repaired)
    assert rows(again.commits) == expected and all(df.isEmpty() for df in none.values())
