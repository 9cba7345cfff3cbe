"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight, so that the
documents with the smallest keys are a weighted sample (Efraimidis and Spirakis).
A source whose target exceeds its size is first taken whole, as often as it fits;
the rest of its target is filled from the smallest keys on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.session import stage_table

WEIGHTS = (5, 2, 1)
# Share of all words that the mix holds, and how often a source may repeat.
TOTAL, REPEATS = 1.5, 2.0
# A source's keys are cut into slices of equal width on a logarithmic scale, so many for
# each factor of e.  Words are summed by slice first, so that only one slice at a time is
# sorted.  Whatever the weights, a slice has at most 1 / (e * SLICES) of a source's keys,
# give or take chance.
SLICES = 1 << 12


def n_words(text: str = "text") -> Column:
    """Number of runs of characters that are not ASCII white space."""
    return F.regexp_count(tables.whole_text(text), F.lit(f"[^{tables.SPACE}]+")).cast("bigint")


def word_quality(text: str = "text") -> Column:
    """A weight from 0.1 to 1: the share of a text's characters that are letters or white space."""
    whole = tables.whole_text(text)
    signs = F.regexp_count(whole, F.lit(r"[^\p{L}\s]"))
    return F.greatest(F.lit(0.1), 1 - signs / F.greatest(F.char_length(whole), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   total: float = TOTAL, repeats: float = REPEATS) -> DataFrame:
    """``target`` words of each source in ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, a missing one last, weigh ``weights`` in turn and
    share ``total`` times all words.  A target stops at ``repeats`` times its source;
    the excess goes to the others by weight.  In order of size per weight, the
    sources at their limit come first, so the limit of sharing is found in one pass.
    ``sizes`` has a row for each source, not for each document.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("_weight", F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    everything = Window.partitionBy(F.lit(0))
    by_ratio = everything.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left_words = (F.sum("source_size").over(everything) * total
                  - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * repeats)
    left_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    limit = F.col("source_size") * repeats
    share = F.col("_words") / F.col("_weights")
    # The first source below its limit tells what a unit of weight is worth.
    level = F.min(F.when(limit > share * F.col("_weight"), F.struct(F.col("_place"), share.alias("_share"))))
    return (weighed.withColumn("_words", left_words).withColumn("_weights", left_weight)
                   .withColumn("_place", F.row_number().over(by_ratio))
                   .withColumn("_level", level.over(everything)["_share"])
                   .select("source", "source_size", F.least(
                       limit, F.coalesce(F.col("_level") * F.col("_weight"), limit)).cast("double").alias("target")))


def with_slices(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each document's key and the slice that it falls into."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "content"), 11) + 0.5) / float(1 << 53)
    return (docs.withColumn("_key", -F.log(uniform) / F.col("quality"))
                .withColumn("_slice", F.floor(F.log("_key") * SLICES)))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, repeats: float = REPEATS,
        seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words), ``quality`` (a weight above 0)
    and ``content`` (a hash of the text).  Returns all its rows with ``source_size``,
    ``target``, ``copies`` and ``taken`` (``copies`` times ``size``): whole passes over the source,
    and one more copy while the source's target has room for it, or for more than half of it.  Keys depend on
    the seed, the id and the content alone, so reruns agree; rows that
    repeat share a key and are taken one after the other.
    """
    keyed = with_slices(docs, seed)
    slices = keyed.groupBy("source", "_slice").agg(F.sum("size").alias("_slice_size"))
    in_order = Window.partitionBy("source").orderBy("_slice")
    sizes = slices.groupBy("source").agg(F.sum("_slice_size").cast("bigint").alias("source_size"))
    targets = source_targets(sizes, weights, total, repeats).withColumnRenamed("source", "_source")
    slices = (slices.withColumn("_before", F.sum("_slice_size").over(in_order) - F.col("_slice_size"))
                    .join(targets, F.col("source").eqNullSafe(F.col("_source")))
                    .select(F.col("_source"), F.col("_slice").alias("_its_slice"), "_before", "source_size", "target"))
    # A source has no more slices than about 30 * SLICES, and sources are few.
    placed = keyed.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_its_slice")))
    in_slice = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "content")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    room = F.col("target") - F.col("_passes") * F.col("source_size")
    # The document that crosses the target is taken if that brings the total closer to it.
    fits = (F.col("_end") <= room) | (2 * F.col("_end") - F.col("size") < 2 * room)
    return (placed.withColumn("_end", F.col("_before") + F.sum("size").over(
                      in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                  .withColumn("_passes", passes)
                  .withColumn("copies", (F.col("_passes") + F.when(fits, 1).otherwise(0)).cast("int"))
                  .withColumn("taken", F.col("size") * F.col("copies"))
                  .select(*docs.columns, "source_size", "target", "copies", "taken"))


def repeat_by_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; ``options`` as for :func:`mix`."""
    numbered = stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    copies = mix(stage_table(measured(numbered, "_row"), "mix"), **options).filter("copies > 0").select("_row", "copies")
    return (numbered.join(copies.withColumnRenamed("copies", "_copies"), "_row")
                    .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def measured(docs: DataFrame, *more: str) -> DataFrame:
    """What :func:`mix` needs to know of documents, without their texts."""
    return docs.select(*more, "doc_id", "source", n_words().alias("size"), word_quality().alias("quality"),
                       F.xxhash64("text").alias("content"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a training mix takes of every document."""
    docs = measured(tables.read(spark, base_dir, "documents"))
    return mix(stage_table(docs, "mix")).select("doc_id", "size", "source_size", "target", "taken")
