"""Operators for training data against brute force, on made-up rows that include odd ones."""

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commitlake.llm import (
    bytepair, encoding, exact_dedup, inner_products, lattice_model, mixing, near_dedup, quality, repeats, sharding,
    token_counts)

WORDS = "alpha beta gamma delta omega Straße naïve 漢字 x1 don't -- 42 the of and".split()


def text_of(seed, n):
    random.seed(seed)
    return " ".join(random.choice(WORDS) + str(random.randrange(50)) for _ in range(n))


TEXTS = [None, "", " \n\t ", "one", text_of(1, 60), text_of(1, 60), text_of(1, 60) + " more", " " + text_of(1, 60),
         text_of(2, 3000), text_of(2, 3000), text_of(3, 40) + "<|endoftext|>" + text_of(4, 5), "ab" * 3000, "ab" * 3000]
ROWS = [(i, t, "s" if i % 3 else None) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "s"), (None, "lost", "t")]
SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Also columns whose names operators could use themselves."""
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("row", F.lit("r")).withColumn("key", F.lit(1)).coalesce(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(encoding.vocabulary_file())
    for row in encoding.round_trip(docs, encoding.vocabulary_file()).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    random.seed(5)
    signs = "ab  \n\t\r.,'s're1²½éß漢字🙂\x1c\x85"
    texts = ["".join(random.choice(signs) for _ in range(random.randrange(60))) for _ in range(3000)]
    own = bytepair.BytePairCodec(open(encoding.vocabulary_file(), encoding="utf-8").read())
    found = [np.frombuffer(x, "<i4").tolist() for x in own.encode(texts)]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert encoding.encode(empty, encoding.vocabulary_file()).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_come_from_the_store_when_it_has_them(spark, docs, scratch, name):
    path = encoding.vocabulary_file(name)
    first = sorted(token_counts.count_tokens(docs, path, scratch).collect(), key=str)
    stored = sum(1 for _, _, files in os.walk(scratch) for f in files if f.startswith("part-"))
    assert sorted(token_counts.count_tokens(docs, path, scratch).collect(), key=str) == first
    assert len(first) == len(ROWS) and stored
    with open(path, "rb") as file:
        count = token_counts.counter(file.read(), os.path.splitext(name)[1])
    expected = sorted((i, len((t or "").encode()), count([t or ""])[0]) for i, t, _ in ROWS if i is not None)
    assert sorted(tuple(r) for r in first if r.doc_id is not None) == expected


def test_exact_copies(docs, empty):
    found = exact_dedup.exact_copies(docs).collect()
    groups = {}
    for i, t, _ in ROWS:
        groups.setdefault("".join(c for c in t or "" if c not in " \t\n\v\f\r"), []).append((-len(t or ""), i is None, i))
    expected = sorted((i, min(rows)[2], len(rows), hashlib.sha256(t.encode()).hexdigest())
                      for t, rows in groups.items() for _, lost, i in rows if not lost)
    assert sorted((r["key"], r.keep, r.group_size, r.text_sha256) for r in found if r["key"] is not None) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.drop_exact_copies(docs).count() == len(groups)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_frequent_blocks_are_named_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OFTEN", 2)
    monkeypatch.setattr(exact_dedup, "BLOCK", 5)
    rows = [(i, "hello" * (i % 3 + 1) + "!" * (i % 2)) for i in range(60)]
    found = exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["key"]: r.keep for r in found} == {i: i % 6 for i, _ in rows}


def test_near_copies(spark, docs, empty):
    random.seed(9)
    base = [text_of(20 + i, 80).split() for i in range(4)]
    rows = list(ROWS[:-2])
    for i in range(60):
        words = list(base[i % 4])
        for _ in range(random.randrange(5)):
            words[random.randrange(len(words))] = "new" + str(random.randrange(1000))
        rows.append((100 + i, " ".join(words), None))
    numbered = near_dedup.numbered_texts(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text"))
    names = {r.row: r.doc_id for r in numbered.collect()}
    found = {names[r.row]: names[r.component] for r in near_dedup.near_copies(numbered, 4, 80).collect()}
    sets = {}
    for i, t, _ in rows:
        words = (t or "").split()
        size = min(4, len(words))
        sets[i] = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert {i: group[c] for i, c in found.items()} == group
    assert len({c for c in found.values()}) == len(set(group.values()))
    assert near_dedup.drop_near_copies(empty).count() == 0
    assert near_dedup.drop_near_copies(docs).columns == docs.columns


def test_mix_meets_targets(spark, empty):
    rows = [(i, f"s{i % 4}" if i % 9 else None, i % 50, 0.5 + i % 2 / 2, i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, quality double, content bigint")
    found = mixing.mix(docs).collect()
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5)).collect())
    assert len(found) == 4000
    sources = {r.source: (r.source_size, r.target) for r in found}
    assert math.isclose(sum(t for _, t in sources.values()), 1.5 * sum(r.size for r in found))
    for source, (size, target) in sources.items():
        assert target <= 2 * size
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 50
    assert mixing.mix(mixing.measured(empty)).count() == 0


def test_mix_takes_a_long_document_if_that_is_closer(spark):
    rows = [(i, f"s{i % 12}", 1000, 1.0, i) for i in range(360)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, quality double, content bigint")
    totals = mixing.mix(docs).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(totals) == 12 and all(abs(r.taken - r.target) <= 500 for r in totals)


@pytest.mark.parametrize("quality", [1.0, 0.1])
def test_no_slice_holds_much_of_a_source(spark, quality):
    """Keys of any weight spread over slices, so that no task sorts a source whole."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(3).alias("size"),
                                      F.lit(quality).alias("quality"), F.col("id").alias("content"))
    largest = mixing.with_slices(docs).groupBy("source", "_slice").count().agg(F.max("count")).first()[0]
    assert largest < 20


def test_shards_keep_their_limit(docs, empty):
    found = sharding.with_shards(docs, 2000).select("shard", F.octet_length("text").alias("n_bytes")).collect()
    assert len(found) == len(ROWS)
    sizes = {}
    for r in found:
        sizes.setdefault(r.shard, []).append(r.n_bytes or 0)
    assert all(sum(s) <= 2000 or len([x for x in s if x]) == 1 for s in sizes.values())
    assert sharding.with_shards(empty).count() == 0


def test_rows_without_a_key_share_shards(spark):
    """One text above the limit does not part the 2,000 short ones."""
    rows = [(None, "x" * 10)] * 2000 + [(None, "y" * 2500)] + [(i, "z" * 20) for i in range(500)]
    found = sharding.with_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 2000).groupBy("shard").agg(
        F.sum(F.length("text")).alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in found) == len(rows) and 16 <= len(found) < 60
    assert [r.n for r in found if r.n > 2000] == [2500]


def test_shards_hold_whole_rows_in_one_file_each(docs, empty):
    written = sharding.write_shards(docs, 2000)
    assert sorted(written.select(docs.columns).collect(), key=str) == sorted(docs.collect(), key=str)
    files = written.select("shard", F.input_file_name().alias("file")).distinct().collect()
    assert len(files) == len({r.shard for r in files}) == len({r.file for r in files}) > 1
    expected = sharding.with_shards(docs, 2000).groupBy("shard").count().collect()
    assert len(expected) == len(files)
    assert sharding.write_shards(empty).count() == 0


def test_largest_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 60, (400, 12)))
    vectors[50:60] = vectors[7]
    rows = [(i, [x / 256 for x in v]) for i, v in enumerate(vectors.tolist())]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = inner_products.largest_products(inner_products.whole_numbers(frame), "vec_id % 50 = 0").collect()
    expected = []
    for q in range(0, 400, 50):
        score = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(score) if i != q)[:5]
        expected += [(q, k + 1, i, int(-s)) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == expected
    assert inner_products.largest_products(inner_products.whole_numbers(frame.limit(0)), "true").count() == 0


def test_short_vectors_count_as_if_zeros_followed(spark):
    rows = [(0, [0.5, 0.5]), (50, []), (1, [1.0]), (2, [0.25, 0.25, 9.0]), (3, [-1.0, 0.0])]
    found = inner_products.largest_products(inner_products.whole_numbers(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")), "vec_id % 50 = 0").collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in found) == [
        (0, 1, 128 * 256), (0, 2, 2 * 128 * 64), (0, 3, -128 * 256), (0, 50, 0), *[(50, i, 0) for i in range(4)]]


def test_lattice_sums_all_segmentations():
    pieces = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.2, b" a": 0.3, b" ab": 0.1}
    expected = 0.1 * (0.2 * 0.1 + 0.2) + 0.3 * 0.1 + 0.1
    found = lattice_model.Lattice({k: math.log(v) for k, v in pieces.items()})[b"ab"]
    assert math.isclose(10 ** found, expected)


def test_likelihood_of_odd_rows(docs, empty):
    found = lattice_model.score_documents(docs, "coalesce(doc_id, 0) % 2 = 0", encoding.vocabulary_file()).collect()
    assert len(found) == len(ROWS)
    assert all(math.isfinite(r.score) and r.score < 0 and 0 < r.n_known <= r.n_tokens for r in found)
    assert lattice_model.score_documents(empty, "true", encoding.vocabulary_file()).count() == 0


def test_likelihood_with_clashing_names(docs):
    plain = lattice_model.score_documents(docs, "true", encoding.vocabulary_file())
    more = docs.withColumns({c: F.lit("own") for c in ("n_tokens", "Score", "_row", "_score", "_text", "a.b")})
    found = lattice_model.score_documents(more, "true", encoding.vocabulary_file())
    assert sorted(found.columns) == sorted([*plain.columns, "_row", "_score", "_text", "a.b"])
    assert sorted(found.select(plain.columns).collect(), key=str) == sorted(plain.collect(), key=str)
    assert {r["_score"] for r in found.collect()} == {"own"}


def test_likelihood_uses_every_training_word(docs, monkeypatch):
    """However few words are looked up without a join."""
    found = []
    for common in (100_000, 3):
        monkeypatch.setattr(lattice_model, "COMMON", common)
        rows = lattice_model.score_documents(docs, "coalesce(doc_id, 0) % 2 = 0", encoding.vocabulary_file()).collect()
        found.append(sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in rows))
    assert np.allclose(*found)


def test_repeated_passages(docs, empty):
    rows = [r for r in ROWS if r[0] is not None][:-1]
    found = {r.doc_id: r for r in repeats.drop_repeats(docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    seen = set()
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(data[start:start + 100])
        assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert repeats.drop_repeats(empty).count() == 0


def test_repeats_do_not_depend_on_how_often_an_anchor_occurs(docs, monkeypatch):
    expected = sorted(repeats.drop_repeats(docs).collect(), key=str)
    monkeypatch.setattr(repeats, "OFTEN", 1)
    assert sorted(repeats.drop_repeats(docs).collect(), key=str) == expected


def test_classifier_on_unseen_rows(spark, docs):
    rows = [(i, text_of(i, 50) if i % 3 else " | ".join(text_of(i, 50).split())) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = frame.filter("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.fit(frame, labels)
    scored = quality.score(frame, model).filter("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored) >= 0.95 * len(scored)
    odd = quality.score(docs, model).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.score <= 1 for r in odd)
    assert quality.score(docs, quality.fit(frame, labels.limit(0))).first().score == 0.5


def test_frequent_words_have_vectors_of_their_own(spark):
    """Texts that differ only in plain long words can be told apart."""
    random.seed(3)
    kinds = ["wonderful science explains nature".split(), "terrible garbage annoys people".split()]
    rows = [(i, " ".join(random.choice([*kinds[i % 2], "the", "of"]) for _ in range(40))) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = quality.fit(frame, frame.filter("doc_id < 300").selectExpr("doc_id", "int(doc_id % 2) quality"))
    found = quality.score(frame.filter("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in found)
    words = quality.WordVectors(model.vectors)
    assert not np.allclose(words.document("wonderful"), words.document("terrible"))
    assert np.allclose(words.document("unheardof"), words.document("neverseen"))


def test_classifier_sees_all_of_a_long_word():
    words = quality.WordVectors({})
    pieces = ["abc1" * 15, "漢字?!" * 15, "X-9" * 20, "end"]
    assert np.allclose(words.document("".join(pieces)), words.document(" ".join(pieces)))
    assert not np.allclose(words.document("".join(pieces)), words.document(pieces[0]))


def test_runs_that_meet_again_across_batches():
    rows = [(i, anchor, i == 9) for i, anchor in enumerate([1, 2, 2, 2, 3, 4, 4, 5, 6, 7])]
    for size in (1, 2, 3, 10):
        batches = [pa.RecordBatch.from_pylist([
            {"row": i, "start": 0, "size": 1, "anchor": a, "twice": t} for i, a, t in rows[at:at + size]])
            for at in range(0, len(rows), size)]
        found = [i for batch in repeats.met_again(iter(batches)) for i in batch["row"].to_pylist()]
        assert found == [1, 2, 3, 5, 6, 9]
        found = {i: o for batch in repeats.met_again(iter(batches), 2)
                 for i, o in zip(batch["row"].to_pylist(), batch["often"].to_pylist(), strict=True)}
        assert found == {1: True, 2: True, 3: True, 5: False, 6: False, 9: False}
