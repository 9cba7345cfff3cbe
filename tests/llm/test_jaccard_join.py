"""The similarity join against comparing all pairs, on made-up texts that include odd ones."""

import random
import re

import pytest

from commitlake.llm import jaccard_join, near_dedup, tables

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    size = min(n, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def groups(rows, n):
    sets = [shingles(text, n) for _, text in rows]
    owner = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and owner[i] != owner[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = owner[i], owner[j]
                owner = [new if o == old else o for o in owner]
    smallest = {o: min((rows[i][0] for i in range(len(rows)) if owner[i] == o and rows[i][0] is not None), default=None)
                for o in set(owner)}
    return [(rows[i][0], len(sets[i]), smallest[owner[i]]) for i in range(len(rows))]


def texts():
    """A large group with all degrees of changes, texts that share a passage, chains and odd texts."""
    random.seed(8)
    word = lambda: f"w{random.randrange(3000)}"
    base, passage = [word() for _ in range(120)], [word() for _ in range(30)]
    made = [None, "", " \t", "One", "one", "ONE two", "ÄB c", "äb c", "a b c d e", "a b c d f"]
    for _ in range(260):
        copy = base[:random.randrange(105, 121)]
        for _ in range(random.randrange(9)):
            copy[random.randrange(len(copy))] = random.choice(["red", "blue", word()])
        made.append(" ".join(copy))
    made += [" ".join(passage + [word() for _ in range(random.randrange(2, 20))]) for _ in range(150)]
    chain = [word() for _ in range(400)]
    made += [" ".join(chain[i * 8:i * 8 + 120]) for i in range(30)]
    long = [word() for _ in range(9000)]
    made += [" ".join(long), " ".join(long[:-900]), " ".join(long[:-2500]), " ".join(long).upper()]
    random.shuffle(made)
    return [(i * 3, t) for i, t in enumerate(made)] + [(None, made[20]), (6, made[2])]


@pytest.fixture(scope="module")
def rows():
    return texts()


def test_no_link_is_lost(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = jaccard_join.joined_documents(spark, scratch)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(groups(rows, 5), key=str)


def test_near_copies_are_the_same_groups(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = near_dedup.similar_documents(spark, scratch).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(groups(rows, 4), key=str)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    assert jaccard_join.joined_documents(spark, scratch).isEmpty()


def test_sets_that_share_many_entries_meet_once(spark):
    entries = {1: range(40), 2: range(40), 3: range(5, 45), 4: [39, 50], 5: [50], 6: [60]}
    members = spark.createDataFrame([(e, row) for row, own in entries.items() for e in own], "entry bigint, row bigint")
    kept = jaccard_join.distinct_entries(members)
    pairs = {(a, b) for a in entries for b in entries if a < b and set(entries[a]) & set(entries[b])}
    assert {r.entry for r in kept.select("entry").distinct().collect()} == {0, 5, 39, 50}
    first = {row: sorted(own)[:jaccard_join.FIRST_ENTRIES] for row, own in entries.items()}
    left = spark.createDataFrame([(e, row, first[row]) for row, own in entries.items() for e in own],
                                 "entry bigint, row bigint, first array<bigint>")
    right = left.withColumnsRenamed({"row": "_row", "first": "_first"})
    met = left.join(right, "entry").filter("row < _row").filter(jaccard_join.first_meeting()).select("row", "_row")
    found = [tuple(r) for r in met.collect()]
    assert set(found) == pairs
    assert found.count((1, 2)) == found.count((1, 3)) == 1


def test_wanted_rows(spark):
    ids = [-70, -1, 0, 1, 63, 64, 1 << 33, (1 << 33) + 5, None]
    table = spark.createDataFrame([(i, str(i)) for i in ids for _ in range(2)], "row bigint, text string")
    wanted = spark.createDataFrame([(i,) for i in (-70, 63, 1 << 33, 7, None)], "row bigint")
    found = tables.wanted_rows(table, wanted)
    assert found.columns == ["row", "text"]
    assert sorted(map(tuple, found.collect())) == sorted([(i, str(i)) for i in (-70, 63, 1 << 33)] * 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan
    # Rows are left out by their marks before the rest is matched.
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert ["broadcast" in line for line in joins] == [False, True]


def test_other_rows(spark):
    ids = [-70, -1, 0, 1, 63, 64, 1 << 33, (1 << 33) + 5, None]
    table = spark.createDataFrame([(i, str(i)) for i in ids for _ in range(2)], "row bigint, text string")
    unwanted = spark.createDataFrame([(i,) for i in (-70, 63, 1 << 33, 7, None)], "row bigint")
    found = tables.other_rows(table, unwanted)
    assert found.columns == ["row", "text"]
    assert sorted(found.collect(), key=str) == sorted(
        table.filter("row is null or row not in (-70, 63, 8589934592)").collect(), key=str)
    assert tables.other_rows(table, unwanted.limit(0)).count() == 18


def test_sets_alone_in_their_buckets_do_not_move(spark, monkeypatch):
    """Buckets are looked for among all sets, but only members of shared ones are fetched."""
    wanted, fetched = tables.wanted_rows, []
    monkeypatch.setattr(tables, "wanted_rows", lambda table, *more: fetched.append((table.columns, more)) or wanted(table, *more))
    same = " ".join(f"word{i}" for i in range(60))
    texts = [same, same + " more", same, *[" ".join(f"w{i}x{j}" for j in range(30)) for i in range(20)]]
    numbered = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string")
    found = {r.row: r.component for r in near_dedup.near_copies(numbered, 4).collect()}
    assert found == {i: 0 if i < 3 else i for i in range(23)}
    shared = next(rows for columns, (rows, *_) in fetched if columns == ["row", "n_shingles", "key"])
    assert 0 < shared.count() <= near_dedup.BANDS and shared.filter("_n <> 2").isEmpty()


def test_near_copies_leave_other_texts_where_they_are(spark, monkeypatch):
    wanted, fetched = tables.wanted_rows, []
    monkeypatch.setattr(tables, "wanted_rows", lambda table, *more: fetched.append(table.columns) or wanted(table, *more))
    same = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    numbered = spark.createDataFrame([(0, same), (1, same + " more"), (2, "quite another text")], "row bigint, text string")
    found = {r.row: r.component for r in near_dedup.near_copies(numbered, 4).collect()}
    assert found == {0: 0, 1: 0, 2: 2}
    assert ["row", "text"] in fetched and any("sketch" in columns for columns in fetched)
