"""Near duplicates by HyperMinHash sketches, banding and exact verification.

A document is the set of its word shingles.  Its sketch has a bucket for each of
several hash functions, and a bucket keeps the smallest hash in floating-point form:
the number of leading zeros and a few mantissa bits.  Documents that agree in a whole
band of buckets are candidates.  Candidates whose sketches are similar enough, after a
correction for chance agreement, are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.llm.components import components
from commitlake.llm.shingles import PARITY, Shingles, beside, may_match, parity, similar
from commitlake.session import stage_table

WORDS, PERCENT = 5, 80
# 45 bands of 6 buckets miss a pair of similarity 0.8 about once in a million times,
# and bring together few pairs whose similarity is 0.5 or less.
BANDS, WIDTH = 45, 6
BUCKETS = BANDS * WIDTH
MANTISSA_BITS = 10
# Sketches may understate a similarity by so much, over five standard deviations.  That
# loses a pair less often than the bands do.
SLACK = 0.13
MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, 1 << 63, BUCKETS, np.uint64) * 2 + 1


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of the smallest hash in each bucket."""
    lowest = np.full(BUCKETS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        lowest = np.minimum(lowest, (shingles[at:at + 2048, None] * MULTIPLIERS).min(0))
    fraction, exponent = np.frexp(lowest.astype(np.float64) + 1)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return ((np.clip(64 - exponent, 0, 63) << MANTISSA_BITS) + mantissa).astype("<u2")


def bands(found: np.ndarray) -> np.ndarray:
    """One hash for the buckets of each band, different for each band."""
    keys = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
    for column in found.reshape(BANDS, WIDTH).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def similarity(agreeing: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from agreeing buckets, less what sets of these sizes agree in by chance."""
    chance = np.log(2) / (1 << MANTISSA_BITS) * left * right / (left + right) ** 2
    return (agreeing / BUCKETS - chance) / (1 - chance)


def sketches(numbered: DataFrame, words: int) -> DataFrame:
    """``row``, number of shingles, digest of the set, sketch and bands of each text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles.of(t or b"") for t in batch["_text"].to_pylist()]
            found = [sketch(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["row"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([x.tobytes() for x in found], pa.binary()),
                pa.array([bands(x).tolist() for x in found], pa.list_(pa.int64())),
                *map(pa.array, np.array([parity(s) for s in sets]).reshape(-1, len(PARITY)).T)],
                ["row", "n_shingles", "digest", "sketch", "bands", *PARITY])

    return numbered.select("row", F.col("text").cast("binary").alias("_text")).mapInArrow(
        convert, "row bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>, "
        + ", ".join(f"{p} bigint" for p in PARITY))


def linked(pairs: DataFrame, known: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the candidate pairs ``a``, ``b`` that are similar.

    ``known`` has each row's sketch, and the size and parities of its set.
    """

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[f"sketch_{s}"].to_pylist()), "<u2").reshape(-1, BUCKETS)
                           for s in "ab")
            sizes = [batch[f"size_{s}"].to_numpy(zero_copy_only=False).astype(float) for s in "ab"]
            near = similarity((left == right).sum(1), *sizes) >= percent / 100 - SLACK
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near))

    candidates = beside(pairs, known, "sketch", "size").mapInArrow(close, "a bigint, b bigint")
    return similar(stage_table(candidates, "candidates"), texts, words, percent)


def near_copies(numbered: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``row``, ``n_shingles`` and ``component`` (the smallest linked row) of each text.

    ``numbered`` is a stored table with a unique ``row`` and ``text``.  Texts are linked
    if their sets of shingles have a Jaccard similarity of at least ``percent`` / 100.
    Texts without words, missing ones included, are linked with nothing.

    Equal sets shrink to one row first.  In each bucket of a band, every member is then
    compared with one hub, at first the member that shares its buckets with most others,
    and links join members into components.  That is repeated with other hubs while it
    closes many of the open pairs.  In the end all pairs of members that are still in
    different components are compared, so no pair in a bucket is left out, and a linked
    group does not expand into all pairs.
    """
    known = stage_table(sketches(numbered, words), "sketches")
    sets = known.filter("n_shingles > 0")
    repeated = sets.groupBy("digest").agg(F.min("row").alias("_first"), F.max("row").alias("_last")).filter("_first < _last")
    copies = stage_table(sets.select("row", "digest").join(repeated, "digest").filter("row > _first").select(
        "row", "_first"), "copies")
    places = tables.other_rows(sets.select("row", "n_shingles", "bands"), copies).select(
        "row", "n_shingles", F.explode("bands").alias("key"))
    # Most buckets have one member, which needn't move to be left out.
    shared = stage_table(places.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"), "shared-buckets")
    members = stage_table(tables.wanted_rows(places, shared, "key").join(shared, "key").select(
        "key", "row", "n_shingles", F.sum("_n").over(Window.partitionBy("row")).alias("company"),
        F.col("row").alias("component")), "members")
    # Only rows that share a bucket are ever compared.  Their texts move here, once.
    met = stage_table(members.select("row").distinct(), "rows-in-company")
    marks = stage_table(tables.wanted_rows(known.select("row", F.col("n_shingles").alias("size"), "sketch", *PARITY), met), "marks")
    texts = stage_table(tables.wanted_rows(numbered.select("row", "text"), met), "texts-in-company")

    n_members = members.count()
    links = None
    open_pairs = None
    turn = 0
    while True:
        # Pairs of members that are in one bucket but not in one component.
        parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).cast("double").alias("_n"))
        buckets = stage_table(parts.groupBy("key").agg(
            ((F.sum("_n") ** 2 - F.sum(F.col("_n") ** 2)) / 2).alias("_open")).filter("_open > 0"), "open-buckets")
        left, before = buckets.agg(F.sum("_open")).first()[0] or 0, open_pairs
        if not left:
            break
        open_pairs = left
        last = turn > 0 and (left <= n_members or turn > 1 and left > before * 0.9)
        ours = members.select("key", F.col("row").alias("a"), F.col("component").alias("_of_a"),
                              F.col("n_shingles").alias("_size"), F.struct("company", "row").alias("_rank"))
        theirs = members.withColumnRenamed("n_shingles", "size")
        if last:
            # The parities of two sets rule out nearly all pairs just below the threshold.
            theirs = stage_table(theirs.drop("size").join(buckets, "key", "left_semi").join(
                marks.select("row", "size", *PARITY), "row"), "open-members")
            ours = theirs.select("key", F.col("row").alias("a"), F.col("component").alias("_of_a"),
                                 *[F.col(c).alias(f"_{c}") for c in ("size", *PARITY)])
        else:
            order = F.xxhash64("a", F.lit(turn)) if turn else F.col("_rank")
            hub = F.max_by(F.struct("a", "_of_a", "_size", "_rank"), order).alias("_hub")
            ours = ours.groupBy("key").agg(hub).select("key", "_hub.*")
        # The sizes alone rule out most pairs of unrelated texts.
        pairs = ours.join(theirs, "key").filter(
            ((F.col("_of_a") < F.col("component")) & may_match(percent) if last else F.col("_of_a") != F.col("component"))
            & (F.least("_size", "size") * 100 >= F.greatest("_size", "size") * percent))
        if not turn:  # two of its hubs are enough for a member while all are apart
            pairs = pairs.groupBy("row").agg(F.array(F.min("_rank"), F.max("_rank")).alias("_hubs")).select(
                "row", F.explode("_hubs.row").alias("a"))
        pairs = stage_table(pairs.select(F.least("a", "row").alias("a"), F.greatest("a", "row").alias("b")).distinct(),
                            "pairs")
        if not last:  # parities are shorter than sketches, so fewer sketches move
            pairs = stage_table(beside(pairs, marks, "size", *PARITY).filter(may_match(percent, "{}_a", "{}_b")).select(
                "a", "b"), "possible-pairs")
        found = stage_table(linked(pairs, marks, texts, words, percent), "near-links")
        links = found if links is None else links.union(found)
        if last:
            break
        joined = components(links).withColumnRenamed("node", "row")
        members = stage_table(members.drop("component").join(joined, "row", "left").withColumn(
            "component", F.coalesce("component", "row")), "members")
        turn += 1

    found = known.select("row", "n_shingles").join(copies, "row", "left").withColumn("_first", F.coalesce("_first", "row"))
    if links is not None:
        found = found.join(components(links).withColumnRenamed("node", "_first"), "_first", "left")
    else:
        found = found.withColumn("component", F.lit(None).cast("bigint"))
    return found.select("row", "n_shingles", F.coalesce("component", "_first").alias("component"))


def numbered_texts(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs`` with a unique number for each row."""
    return stage_table(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def smallest(key: str) -> Column:
    """The row with the smallest key of a group; a missing key comes last."""
    return F.min(F.struct(F.col(key).isNull(), F.col(key), "row"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near copies, the one with the smallest key, with all its columns."""
    numbered = stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    plain = numbered.select(F.col("_row").alias("row"), F.col(key).alias("_key"), F.col(text).alias("text"))
    stay = (plain.select("row", "_key").join(near_copies(plain, words, percent), "row")
                 .groupBy("component").agg(smallest("_key").alias("_best")).select(F.col("_best.row").alias("_row")))
    return numbered.join(stay, "_row", "left_semi").select(*docs.columns)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document, on shingles of four words."""
    numbered = numbered_texts(tables.documents(spark, base_dir))
    found = stage_table(numbered.select("row", "doc_id").join(near_copies(numbered, words=4), "row"), "near-copies")
    names = stage_table(found.groupBy("component").agg(F.min("doc_id").alias("component_id")), "near-groups")
    return found.join(names, "component").select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
