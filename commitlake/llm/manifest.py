"""Merkle manifest of a dataset, with a proof for every row.

Each row has a digest.  Rows of one partition form a tree in key order, the roots of the
partitions form another one, and its root stands for the whole dataset.  A row's proof is
the list of digests beside its way to that root.

Both trees are worked through in label order.  A node sends its digest to its parent
through a priority queue, which hands out all messages for the smallest label first.  A
second sweep in reversed order sends to each child what the proof holds from its parent
on.  One task holds a block of at most 4,096 sibling leaves; Spark's shuffle carries the
messages between blocks, so a partition of any size spreads over many tasks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.operators import ordering
from commitlake.session import stage_table

BLOCK_LEVELS = 12
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# Nodes above the leaves of a block, children first: level, index and digests of the children.
Nodes = list[tuple[int, int, list[str]]]


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def send_up(leaves: list[str], width: int) -> Nodes:
    """The nodes above a block of a tree that has ``width`` nodes on the block's own level.

    The only block of a tree ends in one node.  Other blocks have the same height each.
    """
    height = BLOCK_LEVELS if width > 1 << BLOCK_LEVELS else (len(leaves) - 1).bit_length()
    queue = [(1, i // 2, i % 2, leaf) for i, leaf in enumerate(leaves)] if height else []
    nodes = []
    while queue:
        level, index = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, index):
            children.append(heapq.heappop(queue)[3])
        nodes.append((level, index, children))
        if level < height:
            heapq.heappush(queue, (level + 1, index // 2, index % 2, digest(children)))
    return nodes


def send_down(nodes: Nodes, n_leaves: int, above: str) -> list[str]:
    """The way from each leaf to the root; ``above`` is the way from the block's top node.

    A way has one step a level: the digests before and after one's own, with a dot between.
    """
    if not nodes:
        return [above] * n_leaves
    ways = {nodes[-1][:2]: above}
    for level, index, children in reversed(nodes):
        onward = ways.pop((level, index))
        for side in range(len(children)):
            step = "".join(children[:side]) + "." + "".join(children[side + 1:])
            ways[level - 1, 2 * index + side] = f"{step} {onward}"
    return [ways[0, i] for i in range(n_leaves)]


def fold(leaf: str, way: str) -> str:
    """The root that a leaf and its way lead to."""
    for step in way.split():
        before, after = step.split(".")
        leaf = digest([before, leaf, after])
    return leaf


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes ``tree``, ``pos``, ``width``, ``digest`` and others, one row for each block."""
    others = [c for c in nodes.columns if c not in ("tree", "width", "pos")]
    # Dealt by block as well, since a tree may hold most of all rows.
    dealt = nodes.withColumn("block", F.shiftright("pos", BLOCK_LEVELS)).repartition("tree", "block")
    return stage_table(dealt.groupBy("tree", "width", "block").agg(
        F.array_sort(F.collect_list(F.struct("pos", *others))).alias("nodes")), "tree-blocks")


def _tops(blocks: DataFrame) -> DataFrame:
    """The top node of every block, as a node of the level above."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for leaves, width in zip(batch["digests"].to_pylist(), batch["width"].to_pylist(), strict=True):
                nodes = send_up(leaves, width)
                tops.append(digest(nodes[-1][2]) if nodes else leaves[0])
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], batch["above"], pa.array(tops, pa.string())],
                                             ["tree", "pos", "width", "digest"])

    above = F.ceil(F.col("width") / (1 << BLOCK_LEVELS)).cast("bigint").alias("above")
    return blocks.select("tree", "block", "width", above, F.col("nodes.digest").alias("digests")).mapInArrow(
        climb, "tree string, pos bigint, width bigint, digest string")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each level, lowest first, and the root of every tree."""
    levels = []
    while True:
        levels.append(_blocks(nodes))
        nodes = stage_table(_tops(levels[-1]), "tree-nodes")
        if levels[-1].filter(F.col("width") > 1 << BLOCK_LEVELS).isEmpty():
            return levels, nodes.select("tree", "digest")


def _ways(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of ``blocks`` as ``tree``, ``pos``, ``way``; ``above`` has the same for the top nodes."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, width, block, leaves, way in zip(*(batch[c].to_pylist() for c in batch.schema.names), strict=True):
                ways = send_down(send_up(leaves, width), len(leaves), way)
                first = block << BLOCK_LEVELS
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(ways)), pa.array(range(first, first + len(ways)), pa.int64()), pa.array(ways)],
                    ["tree", "pos", "way"])

    return _under(blocks, above).select("tree", "width", "block", "nodes.digest", "way").mapInArrow(
        descend, "tree string, pos bigint, way string")


def _under(blocks: DataFrame, above: DataFrame) -> DataFrame:
    return blocks.join(above.withColumnRenamed("pos", "block"), ["tree", "block"])


def _proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every leaf with the digest of its proof and the root that its claimed digest leads to."""
    key = blocks.schema["nodes"].dataType.elementType["key"].dataType.simpleString()

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proofs, roots = [], []
            for leaves, claims, width, way in zip(
                    *(batch[c].to_pylist() for c in ("digest", "claimed", "width", "way")), strict=True):
                for claim, path in zip(claims, send_down(send_up(leaves, width), len(leaves), way), strict=True):
                    proofs.append(digest([path.replace(" ", "").replace(".", "")]))
                    roots.append(fold(claim, path))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].flatten(), pa.array([t for t, n in zip(
                    batch["tree"].to_pylist(), batch["digest"].value_lengths().to_pylist(), strict=True) for _ in range(n)],
                    pa.string()), batch["digest"].flatten(), pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                ["key", "tree", "leaf", "proof_sha256", "folded_root"])

    return _under(blocks, above).select("tree", "width", "way", "nodes.digest", "nodes.claimed", "nodes.key").mapInArrow(
        descend, f"key {key}, tree string, leaf string, proof_sha256 string, folded_root string")


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field with its length in bytes, a missing one as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def manifest(rows: DataFrame) -> DataFrame:
    """Leaf, partition root, dataset root and proof of every row.

    ``rows`` has ``key``, ``part`` (a string), ``digest`` and ``claimed``, the digest that
    is checked against the proof.  Rows of a part are ordered by key and digest, parts by
    their bytes; a missing key or part comes first, and a missing part is one of its own.
    Repeated rows are leaves of their own.  Without rows there is no result.
    """
    # The prefix keeps the order of the parts and gives the missing one a name.
    named = rows.select(F.coalesce(F.concat(F.lit("="), "part"), F.lit("-")).alias("tree"), "key", "digest", "claimed")
    numbered = stage_table(ordering.sequential_ids(named, ["tree", "key", "digest", "claimed"], 0, "at"), "leaves")
    trees = numbered.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("width"))
    levels, subroots = _grow(numbered.join(trees, "tree").select(
        "tree", (F.col("at") - F.col("first")).alias("pos"), "width", "digest", "claimed", "key"))

    subroots = stage_table(ordering.sequential_ids(subroots, ["tree"], 0, "pos"), "partition-roots")
    top_levels, root = _grow(subroots.select(F.lit("").alias("tree"), "pos", F.lit(subroots.count()).cast("bigint").alias(
        "width"), "digest"))
    ways = root.select("tree", F.lit(0).cast("bigint").alias("pos"), F.lit("").alias("way"))
    for blocks in reversed(top_levels):
        ways = _ways(blocks, ways)
    ways = subroots.join(ways.drop("tree"), "pos").select("tree", F.lit(0).cast("bigint").alias("pos"), "way")
    for blocks in reversed(levels[1:]):
        ways = _ways(blocks, ways)
    found = root.first()
    return (_proofs(levels[0], ways)
            .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
            .withColumn("root", F.lit(found.digest if found else None).cast("string"))
            .select("key", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of all documents by language, checked against a copy with some lengths altered."""
    docs = tables.read(spark, base_dir, "documents").select(*FIELDS)
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    longer = row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in FIELDS])
    return manifest(docs.select(F.col("doc_id").alias("key"), F.col("lang").alias("part"), leaf.alias("digest"),
                                F.when(altered, longer).otherwise(leaf).alias("claimed"))
                    ).withColumnRenamed("key", "doc_id")
