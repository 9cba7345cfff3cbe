"""Exports read back exactly: versions, snapshots and the roster round trip."""

import datetime as dt

from pyspark.sql import functions as F

from commitlake import schemas
from commitlake.operators import identity, reports, roster
from commitlake.session import new_work_dir
from commitlake.sources import exports, tables
from commitlake.sources.warehouse import WarehouseStore, write_counts
from tests.compare import normalise


def _warehouse(spark):
    # Made-up people and commits, with awkward text on purpose.
    committers = spark.createDataFrame([
        (1, 'Ann "The Fixer", Jr.', "ann@x.test", 1),
        (2, "Bo\nNewline", None, 2),
        (3, "Cy\rReturn", "", 1),
        (3, "Cy\rReturn", "", 1),
    ], schemas.COMMITTERS)
    companies = spark.createDataFrame([(1, "Acme, Inc."), (2, 'Q"uote')], schemas.COMPANIES)
    repositories = spark.createDataFrame([(1, "/r")], schemas.REPOSITORIES)
    commits = spark.createDataFrame([
        (1, "a" * 40, 1, None, dt.datetime(2020, 1, 1, 23, 30), 1, 2, None),
        (1, "b" * 40, 2, 1, None, None, None, None),
        (1, "c" * 40, 3, None, dt.datetime(2021, 6, 1), 3, 1, 1),
        (1, "c" * 40, 3, None, dt.datetime(2021, 6, 1), 3, 1, 1),
    ], schemas.COMMITS)
    return tables.Warehouse(committers, companies, repositories, commits)


def test_version_reads_back_identically(spark):
    wh = _warehouse(spark)
    store = WarehouseStore(spark, new_work_dir(spark, "test-versions"))
    label, folder = store.write(wh)
    back = store.read(folder)
    for name, df in wh.tables().items():
        got = back.tables()[name]
        assert got.schema == spark.createDataFrame([], schemas.WAREHOUSE_TABLES[name]).schema
        assert normalise(got.collect()) == normalise(df.collect())
    counts = {r.table_name: r.rows for r in write_counts(store, folder, label).collect()}
    assert counts == {"committers": 4, "companies": 2, "repositories": 1, "commits": 4}
    label2, _ = store.write(wh)
    assert label2 > label


def test_snapshot_reads_back_identically(spark):
    wh = _warehouse(spark)
    root = new_work_dir(spark, "test-snapshot")
    out = {r.table_name: (r.rows, r.folder) for r in exports.snapshot(wh, root, 1234).collect()}
    assert out["commits"] == (4, "dump_1234")
    back = spark.read.schema(schemas.COMMITS).parquet(f"{root}/dump_1234/commits")
    assert normalise(back.collect()) == normalise(wh.commits.collect())


def test_roster_round_trip_keeps_awkward_text(spark):
    wh = _warehouse(spark)
    report = reports.committer_totals(wh, ordered=False)
    lines = exports.csv_lines(report, reports.committer_totals_order(), "committers")
    path = f"{new_work_dir(spark, 'test-round-trip')}/committers.csv"
    exports.write_csv(lines, path)
    back = (spark.read.option("lineSep", "\n").text(path)
                 .select(F.monotonically_increasing_id().alias("line_no"),
                         F.col("value").alias("line")))
    rows = roster.roster_rows(back)
    got = {(r.company, r.name, r.email) for r in roster.good_roster_rows(rows).collect()}
    assert got == {("Acme, Inc.", 'Ann "The Fixer", Jr.', "ann@x.test"),
                   ('Q"uote', "Bo\nNewline", None),
                   ("Acme, Inc.", "Cy\rReturn", None)}
    res = identity.resolve(identity.roster_uses(roster.good_roster_rows(rows)),
                           tables.empty_warehouse(spark).committers,
                           tables.empty_warehouse(spark).companies)
    assert sorted(r.id for r in res.people.collect()) == [1, 2, 3]
