"""Lines of text files keep their text and their order, however the files are split."""

import pytest

from commitlake import cli
from commitlake.sources import text_files
from commitlake.sources.warehouse import warehouse_store
from tests import golden

# Made-up texts: byte-order marks, carriage returns, blank and long lines, no last line feed.
TEXTS = {"a.txt": "﻿commit 1\r\n\n  x\t\n" + "y" * 700 + "\nß漢 end\n", "b.txt": "one\ntwo", "c.txt": "﻿﻿x", "d.txt": "",
         "e.txt": "\n\n\n", "f.txt": "".join(f"line {i}\n" for i in range(300))}


def lines_of(text):
    lines = text.split("\n")
    return list(enumerate(lines[:-1] if lines[-1] == "" else lines, 1))


@pytest.mark.parametrize("size", ["40", "333", "128m"])
def test_numbers_do_not_depend_on_splits(spark, tmp_path, size):
    for name, text in TEXTS.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        found = {name: [] for name in TEXTS}
        for row in text_files.numbered_lines(spark, str(tmp_path)).collect():
            found[row.file.rsplit("/", 1)[1]].append((row.line_no, row.line))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {name: sorted(lines) for name, lines in found.items()} == {name: lines_of(text) for name, text in TEXTS.items()}


def test_no_roster_file_means_no_roster(spark, tmp_path):
    assert text_files.read_roster(spark, str(tmp_path / "none.csv")) is None


def test_logs_of_a_repository_build_on_the_newest_version(spark, tmp_path, capsys):
    """A later log of one repository leaves the commits of others where they are."""
    spark.conf.set("commitlake.warehouse.root", str(tmp_path / "warehouse"))
    try:
        for name, hashes in {"alpha": "12345", "beta": "6789a", "again": "bcde5"}.items():
            text = golden.LOG
            for old, new in zip("12345", hashes):
                text = text.replace(f"commit {old * 40}", f"commit {new * 40}")
            (tmp_path / f"{name}.txt").write_text(text)
        for name, path in [("alpha", "/alpha"), ("beta", "/beta"), ("again", "/alpha")]:
            assert cli.main(["load-logs", str(tmp_path / f"{name}.txt"), "--path", path]) == 0
        store = warehouse_store(spark)
        (_, first), (_, second), (_, third) = store.complete()
        wh = store.read(third)
        assert {(r.id, r.path) for r in wh.repositories.collect()} == {(1, "/alpha"), (2, "/beta")}
        assert {(r.repo_id, r.hash[0]) for r in wh.commits.collect()} == {(1, h) for h in "12345bcde"} | {(2, h) for h in "6789a"}
        beta = {b for b, folder in store.buckets(second).items() if folder == second}
        assert all(store.buckets(third)[b] == second for b in beta - {b for b, f in store.buckets(third).items() if f == third})
        assert len({r.id for r in wh.committers.collect()}) == wh.committers.count() == 4
        assert second in store.buckets(third).values() and set(store.buckets(first).values()) == {first}
    finally:
        spark.conf.unset("commitlake.warehouse.root")
