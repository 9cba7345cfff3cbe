"""Exact similarity join of texts on their word shingles.

Two similar sets have so much in common that already their rarest shingles must meet.
Each set therefore lists its shingles from rare to frequent and keeps a short prefix.
Rare shingles of the prefix are indexed one by one.  Frequent ones are dealt to groups,
and pairs of one group are indexed instead, for which the prefix is longer by one shingle
a group.  Sets that share an entry of the index are candidates, compared in full.

A prefix is as long as the partner's size demands, so the index is divided by size.
Shingles that occur in one set only can't be shared.  They fill the prefix first, and a
set with many of them has no entry at all.  That keeps texts that merely resemble a large
group of near copies from meeting all of its members.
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
from commitlake.llm.shingles import MIX, PARITY, Shingles, may_match, parity, similar
from commitlake.session import stage_table

WORDS, PERCENT = 5, 80
# Sets that share a shingle from which on it counts as frequent.
FREQUENT = 100
# Shingles looked at to rule out sets, as a multiple of those that similar sets may lack.
SHARE = 1.5
# Sizes in one part of the index differ by this factor at most.
SIZE_STEP = 1.06
# Shingles of a set for each group of frequent ones.
GROUP_SHARE = 32
REMEMBERED = 300_000
# Smallest entries by which two sets tell where they meet first.
FIRST_ENTRIES = 8


def set_name(shingles: np.ndarray) -> int:
    """Equal sets have one name; of a billion different ones, two share it once in forty cases."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def named_sets(texts: DataFrame, words: int) -> DataFrame:
    """``row``, ``n_shingles``, ``name`` and parities of the set of each text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles.of(t or b"") for t in batch["_text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(map(len, sets), pa.int64()), pa.array(map(set_name, sets), pa.int64()),
                 *map(pa.array, np.array([parity(s) for s in sets]).reshape(-1, len(PARITY)).T)],
                ["row", "n_shingles", "name", *PARITY])

    return texts.select("row", F.col("text").cast("binary").alias("_text")).mapInArrow(
        convert, "row bigint, n_shingles bigint, name bigint, " + ", ".join(f"{p} bigint" for p in PARITY))


def shingle_places(texts: DataFrame, words: int, share: float = 1) -> DataFrame:
    """``shingle``, ``name`` and ``size`` for each member of each set; a task skips sets it has just seen.

    With a ``share``, only shingles with hashes in that part of the range are returned.
    """
    limit = np.uint64(min(int(share * (1 << 64)), (1 << 64) - 1))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, seen = Shingles(words), set()
        for batch in batches:
            if len(seen) > REMEMBERED:
                seen = set()
            sets, names, waiting = [], [], 0
            for text in batch["_text"].to_pylist():
                found = shingles.of(text or b"")
                name = set_name(found)
                if len(found) and name not in seen:
                    seen.add(name)
                    sets.append(found)
                    names.append(name)
                    waiting += len(found)
                if waiting > REMEMBERED:
                    yield places(sets, names)
                    sets, names, waiting = [], [], 0
            if sets:
                yield places(sets, names)

    def places(sets: list[np.ndarray], names: list[int]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], np.int32)
        sets = [s[:np.searchsorted(s, limit, "right")] for s in sets]
        taken = [len(s) for s in sets]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(sets).view(np.int64)), pa.array(np.repeat(np.array(names, np.int64), taken)),
             pa.array(np.repeat(sizes, taken))], ["shingle", "name", "size"])

    return texts.select(F.col("text").cast("binary").alias("_text")).mapInArrow(
        convert, "shingle bigint, name bigint, size int")


def size_limits(largest: int) -> np.ndarray:
    """The smallest size of each part of the index."""
    limits = [1]
    while limits[-1] <= largest:
        limits.append(max(limits[-1] + 1, int(limits[-1] * SIZE_STEP)))
    return np.array(limits)


def entries(shared: np.ndarray, frequent: np.ndarray, size: int, limits: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Index entries of a set in each part where a partner of its size or less may be.

    ``shared`` has the shingles that other sets have, too, rare ones first.
    """
    home = np.searchsorted(limits, size, "right") - 1
    for part in range(np.searchsorted(limits, -(-size * percent // 100), "right") - 1, home + 1):
        smallest = int(limits[part])
        common = -(-percent * (size + smallest) // (100 + percent))
        need = len(shared) - common + 1
        if need <= 0:
            continue
        # Every group costs a shingle, and a similar set has enough of them to pay for all.
        groups = min(smallest // GROUP_SHARE, smallest * percent // 100 - 1)
        seed = np.uint64((part + 1) * int(MIX) % (1 << 64))
        if groups < 1:
            yield (shared[:need] ^ seed) * MIX
            continue
        group = np.where(frequent, (shared % np.uint64(groups)).astype(np.int64), -1)
        order = np.argsort(group, kind="stable")
        ordered = group[order]
        first = np.empty(len(shared), bool)
        first[order] = (np.append(-2, ordered[:-1]) != ordered) & (ordered >= 0)
        end = int(np.searchsorted(np.cumsum(~first), need)) + 1
        chosen, group = shared[:end], group[:end]
        yield (chosen[group < 0] ^ seed) * MIX
        for one in np.unique(group[group >= 0]):
            members = np.sort(chosen[group == one])
            left, right = np.triu_indices(len(members), 1)
            yield ((members[left] ^ seed) * MIX ^ members[right]) * MIX


def in_several_sets(places: DataFrame) -> DataFrame:
    """``places`` with ``sets``, how many sets have the shingle, and whether it is ``common`` to several."""
    same = Window.partitionBy("shingle")
    return places.withColumns({"sets": F.count(F.lit(1)).over(same),
                               "common": F.min("name").over(same) < F.max("name").over(same)})


def unlike_any(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Names of sets that can't be similar to any other, told by a share of all shingles.

    A set may lack few shingles in its partner.  If more of its shingles in that share
    occur nowhere else, it has no partner.
    """
    places = in_several_sets(shingle_places(texts, words, SHARE * (100 - percent) / 100))
    alone = F.count_distinct(F.when(~F.col("common"), F.col("shingle")))
    return places.groupBy("name", "size").agg(alone.alias("alone")).filter(
        F.col("alone") * 100 > F.col("size") * (100 - percent)).select("name")


def index(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``entry``, ``name``, ``size`` and ``shared`` (its shingles that other sets have) of every set."""
    known = (in_several_sets(shingle_places(texts, words)).filter("common")
             .groupBy("name", "size").agg(F.array_sort(F.collect_set(F.struct("sets", "shingle"))).alias("shared"))
             .filter(F.size("shared") * 100 >= F.col("size") * percent))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = size_limits(1 << 20)
        for batch in batches:
            rows = []
            for name, size, shingles, sets in zip(
                    batch["name"].to_pylist(), batch["size"].to_pylist(), batch["shingles"], batch["sets"], strict=True):
                shared = shingles.values.to_numpy().view(np.uint64)
                if size > limits[-1]:
                    limits = size_limits(size)
                found = list(entries(shared, sets.values.to_numpy() >= FREQUENT, size, limits, percent))
                if found:
                    rows.append((np.unique(np.concatenate(found)), name, size, len(shared)))
            if rows:
                lengths = [len(r[0]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                     *(pa.array(np.repeat([r[i] for r in rows], lengths)) for i in (1, 2, 3))],
                    ["entry", "name", "size", "shared"])

    return known.select("name", "size", F.col("shared.shingle").alias("shingles"), F.col("shared.sets").alias("sets")
                        ).mapInArrow(convert, "entry bigint, name bigint, size bigint, shared bigint")


def may_link(percent: int) -> Column:
    """Whether the shared shingles of two sets are enough for them to be similar."""
    return (F.least("shared", "_shared") * (100 + percent) >= (F.col("size") + F.col("_size")) * percent) & (
        F.least("size", "_size") * 100 >= F.greatest("size", "_size") * percent)


def distinct_entries(members: DataFrame) -> DataFrame:
    """``members`` (``entry``, ``row``, ...) at entries that bring sets together, once for the same sets.

    Similar sets share many entries.  Of entries with equal members, the smallest stays.
    """
    names = members.groupBy("entry").agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("row")).alias("_rows"))
    kept = names.filter("_n > 1").groupBy("_n", "_rows").agg(F.min("entry").alias("entry")).select("entry")
    return tables.wanted_rows(members, stage_table(kept, "distinct-entries"), "entry")


def first_meeting() -> Column:
    """Whether two sets may meet here for the first time; ``first`` has the smallest entries of each.

    If these have any in common, the smallest is where the sets meet first.
    """
    return F.coalesce(F.array_min(F.array_intersect("first", "_first")), F.col("entry")) >= F.col("entry")


def similar_sets(texts: DataFrame, words: int = WORDS, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """The set of every row of ``texts`` (``row``, ``text``), and groups of linked sets.

    The first table has ``row``, ``n_shingles`` and ``name``, the second ``node`` and
    ``component``, where nodes are the smallest rows of sets that are linked with others.

    Sets at one entry of the index are first compared with one of them, the one that
    shares most of its shingles.  Links join sets into components, and entries whose sets
    are in different ones are compared with another set, while that closes many of the
    open pairs.  The pairs that are left are then compared one by one.  So a large group
    of near copies takes few comparisons each, and no link between components is lost.
    """
    known = stage_table(named_sets(texts, words), "named-sets")
    firsts = stage_table(known.groupBy("name").agg(F.min("row").alias("row")), "first-rows")
    lone = stage_table(unlike_any(texts, words, percent), "lone-sets")
    rest = stage_table(firsts.join(lone, "name", "left_anti").select("row"), "rows-left")
    # Only these sets can have partners.  Their texts move here, once.
    texts = stage_table(tables.wanted_rows(texts.select("row", "text"), rest), "texts-left")
    members = stage_table(index(texts, words, percent).join(firsts, "name").select("entry", "row", "size", "shared"), "index")
    members = stage_table(distinct_entries(members).withColumn("component", F.col("row")), "members")
    n_members, links, before, turn = members.count(), None, None, 0
    while True:
        # Pairs of sets that are at one entry but not in one component.
        parts = members.groupBy("entry", "component").agg(F.count(F.lit(1)).cast("double").alias("_n"))
        open_entries = stage_table(parts.groupBy("entry").agg(
            ((F.sum("_n") ** 2 - F.sum(F.col("_n") ** 2)) / 2).alias("_open")).filter("_open > 0"), "open-entries")
        left = open_entries.agg(F.sum("_open")).first()[0] or 0
        last = turn > 0 and (left <= n_members or left > before * 0.9)
        members = members.join(open_entries.select("entry"), "entry", "left_semi")
        fits = may_link(percent)
        if last:
            # A pair that shares many entries is compared at the first one only.
            first = members.groupBy("row").agg(F.slice(F.array_sort(F.collect_set("entry")), 1, FIRST_ENTRIES).alias("first"))
            members = stage_table(members.join(known.select("row", *PARITY).join(first, "row"), "row"), "open-sets")
        partners = members.select("entry", *[F.col(c).alias(f"_{c}") for c in members.columns if c != "entry"])
        if not last:
            order = F.xxhash64("_row", F.lit(turn)) if turn else F.struct(F.col("_shared") / F.col("_size"), "_row")
            partners = partners.groupBy("entry").agg(F.max_by(F.struct(*partners.columns[1:]), order).alias("_hub")
                                                     ).select("entry", "_hub.*")
        pairs = members.join(partners, "entry").filter(fits & (
            (F.col("component") < F.col("_component")) & may_match(percent) & first_meeting() if last
            else F.col("component") != F.col("_component")))
        pairs = stage_table(pairs.select(F.least("row", "_row").alias("a"), F.greatest("row", "_row").alias("b")).distinct(),
                            "set-pairs")
        found = stage_table(similar(pairs, texts, words, percent), "set-links")
        links = found if links is None else links.union(found)
        joined = components(links)
        if last:
            return known, joined
        members = stage_table(members.drop("component").join(joined.withColumnRenamed("node", "row"), "row", "left").withColumn(
            "component", F.coalesce("component", "row")), "index")
        before, turn = left, turn + 1


def joined_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id that links of similar texts lead to.

    Texts without words, missing ones included, are linked with nothing.
    """
    numbered = stage_table(tables.documents(spark, base_dir).withColumn("row", F.monotonically_increasing_id()),
                           "numbered-documents")
    known, groups = similar_sets(numbered)
    firsts = known.filter("n_shingles > 0").groupBy("name").agg(F.min("row").alias("node")).join(
        groups, "node", "left").select("name", F.coalesce("component", "node").alias("component"))
    found = stage_table(numbered.select("row", "doc_id").join(known, "row").join(firsts, "name", "left").select(
        "doc_id", "n_shingles", "row", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("row")).alias(
            "component")), "joined-documents")
    names = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component").select("doc_id", "n_shingles", "component_id")
