"""The hand-worked history gives the expected people, commits and reports."""

import datetime as dt

import pytest

from commitlake.operators import load, reports
from commitlake.sources import exports, tables
from tests import golden


def _csv(wh, name):
    report, order = reports.exported_reports(wh)[name]
    lines = exports.csv_lines(report, order, name).orderBy("line_no").collect()
    return [r.line for r in lines]


@pytest.fixture(scope="module")
def default_build(spark):
    log_lines, roster_lines = golden.frames(spark)
    return load.load(log_lines, roster_lines, tables.empty_warehouse(spark))


@pytest.fixture(scope="module")
def compat_build(spark):
    log_lines, roster_lines = golden.frames(spark)
    return load.load(log_lines, roster_lines, tables.empty_warehouse(spark), compat=True)


def test_people_and_companies(default_build):
    people = {(r.id, r.name, r.email, r.company_id)
              for r in default_build.warehouse.committers.collect()}
    assert people == {(1, "Ada Stone", "ada@acme.test", 1), (2, "Bo Chen", "bo@globex.test", 2),
                      (3, "Cy Park", None, 3), (4, "Di Ross", None, 4)}
    companies = {(r.id, r.name) for r in default_build.warehouse.companies.collect()}
    assert companies == {(1, "Acme"), (2, "Globex, Inc."), (3, "Initech"), (4, "Other")}


def test_commits(default_build):
    got = {r.hash[0]: (r.author_id, r.reviewer_id, r.dt, r.files, r.inserts, r.deletes)
           for r in default_build.warehouse.commits.collect()}
    assert got == {
        "1": (3, 1, dt.datetime(2021, 1, 1, 4, 0), 2, 10, 4),
        "2": (2, None, dt.datetime(2020, 6, 1, 12, 0), None, None, None),
        "3": (4, 1, dt.datetime(2020, 3, 2, 8, 0), 1, 5, None),
        "4": (1, None, dt.datetime(2019, 12, 31, 20, 0), 1, None, 1),
        "5": (1, None, dt.datetime(2019, 11, 1, 10, 0), 3, 100, None),
    }


def test_reports_in_order(default_build):
    wh = default_build.warehouse
    assert _csv(wh, "committers") == [
        '"Globex, Inc.",Bo Chen,bo@globex.test,,,,1',
        "Acme,Ada Stone,ada@acme.test,100,1,4,2",
        "Initech,Cy Park,,10,4,2,1",
        "Other,Di Ross,,5,,1,1"]
    assert _csv(wh, "company_commits") == [
        '/repos/alpha,"Globex, Inc.",1,,,,1',
        "/repos/alpha,Acme,1,100,1,4,2",
        "/repos/alpha,Initech,1,10,4,2,1",
        "/repos/alpha,Other,1,5,,1,1"]
    assert _csv(wh, "repo_velocity") == [
        "2021,/repos/alpha,10,4,2,1",
        "2020,/repos/alpha,5,,1,2",
        "2019,/repos/alpha,100,1,4,2"]
    assert _csv(wh, "committer_velocity") == [
        "2021,/repos/alpha,Cy Park,,10,4,2,1",
        "2020,/repos/alpha,Bo Chen,bo@globex.test,,,,1",
        "2020,/repos/alpha,Di Ross,,5,,1,1",
        "2019,/repos/alpha,Ada Stone,ada@acme.test,100,1,4,2"]


def test_compat_reproduces_the_three_defects(compat_build):
    wh = compat_build.warehouse
    assert _csv(wh, "committers") == [
        '"Globex, Inc.",Bo Chen,bo@globex.test,,,,1',
        "Acme,Ada Stone,ada@acme.test,,1,1,1",
        'Initech,Cy Park,"",15,4,3,2']
    assert _csv(wh, "repo_velocity") == [
        "2021,/repos/alpha,10,4,2,1",
        "2020,/repos/alpha,5,,1,2",
        "2019,/repos/alpha,,1,1,1"]


def test_reload_changes_nothing(spark, default_build):
    """Applying the same logs again onto the result is idempotent."""
    log_lines, roster_lines = golden.frames(spark)
    again = load.load(log_lines, roster_lines, default_build.warehouse)
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)
    assert rows(again.warehouse.commits) == rows(default_build.warehouse.commits)
    assert rows(again.warehouse.committers) == rows(default_build.warehouse.committers)
