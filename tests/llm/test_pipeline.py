"""All stages on a small corpus that is made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_good_originals(spark, scratch):
    """Bad texts and copies go, good originals stay, and a column named like an internal one survives."""
    random.seed(1)
    good = "river stone garden window bridge morning letter winter forest market".split()
    rows = []
    for i in range(400):
        words = [random.choice(good) + random.choice(["", "s", "ly"]) for _ in range(90)]
        rows.append((i, " ".join(words) if i % 4 else " $$$ ".join(w.upper() for w in words), f"s{i % 2}", "en", 0, i))
    rows += [(1000, rows[1][1].replace(" ", "\t"), "s1", "en", 0, 1), (1001, rows[2][1] + " more", "s0", "en", 0, 2),
             (1002, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint, _score bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id bigint, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    found = {r.doc_id: r["_score"] for r in kept.collect()}
    assert {i: i for i in range(400) if i % 4} == {i: s for i, s in found.items() if i != 1002}
    mixed = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in mixed.collect()}
    assert ids and ids <= set(found) and "token_ids" in mixed.columns
