"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a key's hash.  It starts with one bucket;
only buckets above the byte limit are split by one more bit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.session import new_work_dir, stage_table

SHARD_BYTES = 64 << 20
BITS = 62
# Stands for the directory that most rows share; others are named by a hash.
SHARED = -1


def _addressed(docs: DataFrame, crowded: DataFrame | None, key: str) -> DataFrame:
    """``_tree`` and ``_place`` of each row: a directory, and the hash that it is searched by.

    Most rows share one directory and are searched by their key.  Keys in ``crowded`` have
    a directory each, in which their rows are told apart by number.
    """
    cell = F.shiftrightunsigned(F.xxhash64(key), 64 - BITS)
    if crowded is None:
        return docs.select("*", F.lit(SHARED).alias("_tree"), cell.alias("_place"))
    own = F.col("_crowded").isNotNull()
    return docs.join(crowded.select(F.col("_tree").alias("_crowded")), cell == F.col("_crowded"), "left").select(
        *docs.columns, F.when(own, F.col("_crowded")).otherwise(SHARED).alias("_tree"),
        F.when(own, F.shiftrightunsigned(F.xxhash64("_row"), 64 - BITS)).otherwise(cell).alias("_place"))


def _directory(numbered: DataFrame, limit: int, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Keys whose rows exceed the limit together, and the entries of all directories.

    An entry has its ``_tree``, the ``_bits`` that the tree is searched by, their value
    ``_index``, the range ``_low`` to ``_high`` of places and the name of the ``shard``.
    Only small sums per hash are moved here, not texts.
    """
    rows = stage_table(numbered.select("_row", F.col(key).alias("_key"), F.octet_length(
        tables.whole_text(text)).cast("bigint").alias("_size")), "row-sizes")
    crowded = stage_table(_addressed(rows, None, "_key").groupBy(F.col("_place").alias("_tree")).agg(
        F.sum("_size").alias("_total")).filter(F.col("_total") > limit).select("_tree"), "crowded-keys")
    open_cells = stage_table(_addressed(rows, crowded, "_key").groupBy("_tree", "_place").agg(
        F.sum("_size").alias("_size")), "hash-sizes")
    depth, found = 0, []
    while not open_cells.isEmpty():
        cells = open_cells.withColumn("_prefix", F.shiftright("_place", BITS - depth))
        totals = stage_table(cells.groupBy("_tree", "_prefix").agg(
            ((F.sum("_size") <= limit) | (F.count(F.lit(1)) == 1)).alias("_fits"), F.lit(depth).alias("_depth")), "buckets")
        found.append(totals.filter("_fits").drop("_fits"))
        open_cells = stage_table(cells.join(totals.filter("not _fits"), ["_tree", "_prefix"], "left_semi").drop("_prefix"),
                                 "hash-sizes")
        depth += 1
    if not found:
        found = [numbered.limit(0).select(F.lit(SHARED).alias("_tree"), F.lit(0).cast("bigint").alias("_prefix"),
                                          F.lit(0).alias("_depth"))]
    buckets = stage_table(reduce(DataFrame.union, found), "buckets")
    bits = buckets.groupBy("_tree").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("_bits"))
    depth, wide = F.col("_depth"), F.greatest(F.col("_bits") - F.col("_depth"), F.lit(0))
    first = F.when(depth <= F.col("_bits"), F.call_function("shiftleft", "_prefix", wide)).otherwise(
        F.call_function("shiftright", "_prefix", depth - F.col("_bits")))
    name = F.concat_ws("-", F.when(F.col("_tree") != SHARED, F.col("_tree")), depth, "_prefix")
    entries = buckets.join(bits, "_tree").select(
        "_tree", "_bits", F.explode(F.sequence(first, first + F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), wide) - 1)).alias("_index"),
        F.call_function("shiftleft", "_prefix", BITS - depth).alias("_low"),
        (F.call_function("shiftleft", F.col("_prefix") + 1, BITS - depth) - 1).alias("_high"), name.alias("shard"))
    return crowded, stage_table(entries, "shard-directory")


def with_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``shard``, in place of a column of that name.

    A shard is named by its depth and hash prefix and holds at most ``limit`` bytes.  A
    longer text has a shard of its own.  Rows of one key, or rows without any, are told
    apart by a number where they exceed the limit together.  Missing texts have no bytes.

    The shard of a row is looked up in the directory, which has few entries for each shard.
    """
    kept = [c for c in docs.columns if c != "shard"]
    numbered = stage_table(docs.select(*kept, F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    crowded, entries = _directory(numbered, limit, key, text)
    # Trees differ in the bits they are searched by; each row looks its own tree's up first.
    bits = stage_table(entries.select("_tree", "_bits").distinct(), "directory-bits")
    rows = _addressed(numbered, crowded, key).join(bits, "_tree").withColumn(
        "_index", F.call_function("shiftright", "_place", BITS - F.col("_bits")))
    return rows.join(entries.drop("_bits"), ["_tree", "_index"]).filter(
        F.col("_place").between(F.col("_low"), F.col("_high"))).select(*kept, "shard")


def write_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write whole rows to one file for each shard, and return them as read from there, with their ``shard``.

    The files lie in folders ``shard=<name>`` of a new folder below the shared one.
    """
    rows = with_shards(docs, limit, key, text)
    path = new_work_dir(docs.sparkSession, "shards")
    (rows.repartition("shard").write.option("compression", "zstd").option("maxRecordsPerFile", 0)
         .partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard in which every document was written."""
    written = write_shards(tables.read(spark, base_dir, "documents"))
    return written.select("doc_id", F.octet_length(tables.whole_text("text")).cast("bigint").alias("n_bytes"), "shard")
