"""Exact duplicates by naming blocks.

Texts are cut into blocks of a fixed size.  Sorting the blocks gives equal ones the
same integer name.  Adjacent names are then paired and the pairs named in the same
way, over and over, until every document has a single name.  Two documents with as
many blocks have the same name if and only if their texts are equal: names stand for
whole contents, so nothing depends on hashes being free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.session import stage_table

BLOCK = 4096
# Items are sorted within buckets of their hash, so that no sort grows with the input.
BUCKET_BITS = 24
# The most frequent items are named apart, from one copy each.  There are at most so
# many; any other item has at most that fraction of all rows.
FREQUENT, OFTEN = 2000, 1000


def squeezed(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(text, f"[{tables.SPACE}]+", "")


def name_items(rows: DataFrame, item: str, name: str) -> DataFrame:
    """Replace the column ``item`` by integers that are equal where the items are equal."""
    spread = F.xxhash64(item)
    frequent = [r[0] for r in rows.groupBy(spread.alias("_hash")).count().filter(F.col("count") > OFTEN)
                .orderBy(F.desc("count"), "_hash").limit(FREQUENT).collect()]
    known = F.lit(None).cast("bigint")
    if frequent:
        # One row for each item of a bounded list: a small table, sorted in one task.
        apart = (rows.filter(spread.isin(frequent)).select(F.col(item).alias("_item")).distinct()
                     .withColumn("_known", -F.row_number().over(Window.orderBy("_item")).cast("bigint")))
        rows = rows.join(F.broadcast(stage_table(apart, "frequent-items")), F.col(item) == F.col("_item"), "left")
        known = F.col("_known")
    placed = (rows.withColumn("_name", known)
                  .withColumn("_bucket", F.when(known.isNull(), spread).otherwise(F.xxhash64("row", "place"))
                              .bitwiseAND((1 << BUCKET_BITS) - 1))
                  .withColumn("_item", F.when(known.isNull(), F.col(item))).drop(item))
    rank = F.dense_rank().over(Window.partitionBy("_bucket").orderBy("_item"))
    return placed.withColumn(name, F.coalesce("_name", F.shiftleft("_bucket", 63 - BUCKET_BITS) + rank)).drop(
        "_name", "_bucket", "_item", "_known")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """Which rows have the same text, white space aside, and which one of them stays.

    Returns ``row``, ``key``, ``keep`` (the key of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).  The longest original
    text stays, then the smallest key; a missing key comes last, and of rows that repeat
    one stays.  A missing text equals an empty one.  ``row`` names a unique integer
    column, if there is one.
    """
    original = tables.whole_text(text)
    whole = docs.select(F.col(row).alias("row") if row else F.monotonically_increasing_id().alias("row"),
                        F.col(key).alias("key"), F.char_length(original).alias("points"),
                        squeezed(original).alias("_text"))
    blocks = F.when(F.col("_text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    cut = (whole.withColumn("text_sha256", F.sha2("_text", 256)).withColumn("_blocks", blocks)
                .select("row", "key", "points", "text_sha256", F.size("_blocks").alias("length"),
                        F.posexplode("_blocks").alias("place", "block")))
    # The document's own columns travel with its first block only.
    first = F.col("place") == 0
    named = stage_table(name_items(cut.select(
        "row", "place", "length", "block",
        F.when(first, F.struct("key", "points", "text_sha256")).alias("document")), "block", "name"), "named-blocks")

    parts = named.filter(F.col("length") > 1).select("row", "place", "name")
    longest = named.agg(F.max("length")).first()[0] or 0
    while longest > 1:
        side = F.col("place") % 2
        pairs = parts.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.struct(F.coalesce(F.max(F.when(side == 0, F.col("name"))), F.lit(0)).alias("left"),
                     F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(0)).alias("right")).alias("pair"))
        parts = stage_table(name_items(pairs, "pair", "name"), "named-pairs")
        longest = (longest + 1) // 2

    whole_names = parts.select(F.col("row").alias("_row"), F.col("name").alias("_whole"))
    documents = stage_table(
        named.filter(F.col("place") == 0).join(whole_names, F.col("row") == F.col("_row"), "left")
             .select("row", "document.*", "length", F.coalesce("_whole", "name").alias("name")), "document-names")
    first_of = F.struct(-F.col("points"), F.col("key").isNull(), "key", "row")
    groups = stage_table(documents.groupBy("length", "name").agg(
        F.min(first_of).alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "length", "name", "group_size", F.col("best.key").alias("keep"), F.col("best.row").alias("_stays")),
        "copy-groups")
    return documents.join(groups, ["length", "name"]).select(
        "row", "key", "keep", "group_size", (F.col("row") == F.col("_stays")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each text may occur once, with all their columns."""
    numbered = stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    stay = exact_copies(numbered, key, text, "_row").filter("kept").select(F.col("row").alias("_row"))
    return numbered.join(stay, "_row", "left_semi").select(*docs.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_copies(tables.documents(spark, base_dir)).select(
        F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size", "kept", "text_sha256")
