"""The per-person report kept by differences, and families of repositories, on made-up histories."""

import datetime as dt
import threading

from commitlake import schemas
from commitlake.operators import load, reports, totals
from commitlake.plans import loading
from commitlake.sources.tables import Warehouse
from tests import golden
from tests.compare import normalise
from tests.test_jobs import STORED


def rows(df):
    return normalise(df.collect())


def warehouse(spark, **tables):
    return Warehouse(**{name: spark.createDataFrame(tables.get(name, []), schema)
                        for name, schema in schemas.WAREHOUSE_TABLES.items()})


def test_sums_follow_replaced_commits(spark):
    """A sum becomes NULL again when its last known value goes, and authors without commits leave."""
    people = {"companies": [(1, "Acme")], "committers": [(1, "Ann", None, 1), (2, "Bo", "b@x.test", 1), (3, "Cy", None, 9)]}
    same = [(1, "h1", 1, None, None, 1, 5, None)] * 2
    old = [(1, "h2", 1, 2, None, None, None, 7), (1, "h3", 2, None, None, 1, 1, 1), (1, "h4", 3, None, None, 1, 1, 1)]
    new = [(1, "h2", 1, None, None, None, 0, None), (1, "h3", None, None, None, 1, 1, 1), (1, "h5", 1, None, None, 2, 2, None)]
    before, after = (warehouse(spark, commits=same + some, **people) for some in (old, new))
    kept = totals.after_changes(totals.author_sums(before.commits), *[
        warehouse(spark, commits=some).commits for some in (old, new)])
    assert rows(kept) == rows(totals.author_sums(after.commits))
    first, second = totals.committer_totals(totals.author_sums(before.commits), before), totals.committer_totals(kept, after)
    assert rows(first) == rows(reports.committer_totals(before)) and rows(second) == rows(reports.committer_totals(after))
    assert rows(totals.report_changes(first, second)) == normalise([
        ("Acme", "Ann", None, "update", 12, None, 4, 4), ("Acme", "Bo", "b@x.test", "delete", None, None, None, None)])
    assert totals.report_changes(second, second).isEmpty()


def write_deliveries(spark, folder):
    """Three yearly deliveries; the second hands one commit to another author, the third repeats it."""
    other = golden.LOG.replace("Ada Stone <ada@acme.test>\nDate:   Fri Nov", "Eve Moss <eve@acme.test>\nDate:   Fri Nov")
    lines = [row for i, text in enumerate([golden.LOG, other, other])
             for row in golden.log_rows(text, i, delivered=golden.DELIVERED.replace(year=2021 + i))]
    log_lines, roster_lines = golden.frames(spark, logs=lines)
    frames = {"log_lines": log_lines, "roster_lines": roster_lines}
    frames |= {name: spark.createDataFrame(values, schemas.INPUT_TABLES[name]) for name, values in STORED.items()}
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return frames


def test_report_follows_a_load_while_the_next_one_runs(spark, tmp_path, monkeypatch):
    write_deliveries(spark, tmp_path)
    start, compare, started, second = load.load, totals.report_changes, [], threading.Event()

    def counted(*args, **more):
        started.append(1)
        if len(started) == 2:
            second.set()
        return start(*args, **more)

    def after_second(*args):
        assert second.wait(60)
        return compare(*args)

    monkeypatch.setattr(load, "load", counted)
    monkeypatch.setattr(totals, "report_changes", after_second)
    assert not loading.committer_totals_feed(spark, str(tmp_path)).isEmpty() and len(started) == 3


def test_feed_keeps_a_copy_current(spark, tmp_path):
    frames = write_deliveries(spark, tmp_path)
    copy = {tuple(r)[:3]: tuple(r)[3:] for r in reports.committer_totals(Warehouse(**{n: frames[n] for n in STORED})).collect()}
    feed = loading.committer_totals_feed(spark, str(tmp_path)).collect()
    assert {r.year for r in feed} == {2021, 2022}
    assert [r.change for r in feed if r.name == "Eve Moss"] == ["insert"]
    for r in sorted(feed, key=lambda r: r.year):
        key = (r.companyname, r.name, r.email)
        assert (key in copy) == (r.change != "insert")
        copy.pop(key, None)
        if r.change != "delete":
            copy[key] = tuple(r)[5:]
    expected = reports.committer_totals(loading.refresh(spark, str(tmp_path)).warehouse)
    assert normalise([k + v for k, v in copy.items()]) == rows(expected)


def test_families_of_a_chain_of_forks(spark):
    """1 and 4 share a hash, 4 and 2 another; 3 stands alone, and repository 9 is unknown."""
    day = [dt.datetime(2020, 1, d) for d in range(1, 9)]
    held = [(1, "a", day[0]), (1, "a", day[1]), (1, "b", day[5]), (4, "a", day[2]), (4, "c", None), (2, "c", None),
            (2, "d", day[3]), (3, "e", day[4]), (9, "e", day[4]), (5, "f", day[6]), (6, "f", day[7]), (6, "g", None)]
    wh = warehouse(spark, repositories=[(i, f"/r{i}") for i in range(1, 8)],
                   commits=[(r, h, None, None, when, None, None, None) for r, h, when in held])
    assert rows(reports.fork_families(wh)) == normalise([
        (1, "/r1", 1, 3, 4, 2, 1, day[1]), (4, "/r4", 1, 3, 4, 2, 2, day[2]), (2, "/r2", 1, 3, 4, 2, 1, None),
        (5, "/r5", 5, 2, 2, 1, 1, day[6]), (6, "/r6", 5, 2, 2, 2, 1, day[7])])
    assert reports.fork_families(warehouse(spark)).isEmpty()


def test_first_delivery_and_first_year_count(spark):
    from commitlake.operators import extract

    authored, first = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 3, tzinfo=dt.timezone.utc)
    parsed = [("/a", "h", authored, first, 1, 1), ("/a", "h", authored, first.replace(year=2022), 2, 1)]
    found = extract.delivery_delays(spark.createDataFrame(
        parsed, "repo_path string, hash string, dt timestamp_ntz, delivered_at timestamp, log_id bigint, seq int"))
    assert [(r.commits, r.max_delay_days) for r in found.collect()] == [(1, 2)]
    wh = warehouse(spark, companies=[(1, "Acme")], committers=[(1, "Ann", None, 1)],
                   commits=[(1, str(y), 1, None, dt.datetime(y, 5, 1), 1, 1, 1) for y in (2018, 2020, 2021)])
    assert [tuple(r)[2:] for r in reports.company_retention(wh).collect()] == [(1, 0, 1), (1, 0, 0), (1, 1, 0)]
