"""Order-dependent numbering that stays distributed.

A log or a roster file is an ordered sequence that can be far larger than
one task should hold.  Running totals are therefore computed in fixed-size
chunks of the ordering column: each chunk is scanned by a window within
its own partition, the per-chunk totals (one row per chunk) are turned into
offsets, and the offsets are joined back.  No partition ever holds more
than one chunk, however large a single log or file is.

Sequential ids over a global order use range partitioning: each range is
numbered locally and shifted by the sizes of the ranges before it (one row
per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.session import stage_table

# Lines per chunk.  Large enough that chunk tables stay tiny, small enough
# that one chunk always fits a task.
DEFAULT_CHUNK = 1 << 16


def add_chunk(df: DataFrame, keys: list[str], order: str,
              chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Tag rows with their chunk and cluster them by ``keys`` and chunk.

    Rows with a NULL key or order value are dropped explicitly, so every
    branch that reads the clustered rows shares one exchange.
    """
    not_null = F.col(order).isNotNull()
    for key in keys:
        not_null = not_null & F.col(key).isNotNull()
    return (df.filter(not_null)
              .withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_size)))
              .repartition(*keys, "_chunk"))


def chunk_offsets(chunk_totals: DataFrame, keys: list[str], total: str,
                  out: str) -> DataFrame:
    """Exclusive running sum of ``total`` over chunks in chunk order."""
    window = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    return chunk_totals.withColumn(out, F.coalesce(F.sum(total).over(window), F.lit(0)))


def running_sum(df: DataFrame, keys: list[str], order: str, value: Column | str,
                out: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Inclusive running sum of ``value`` per ``keys`` in ``order`` order.

    ``order`` must be numeric and unique within ``keys``.
    """
    value = F.col(value) if isinstance(value, str) else value
    chunked = add_chunk(df.withColumn("_value", value), keys, order, chunk_size)
    in_chunk = (Window.partitionBy(*keys, "_chunk").orderBy(order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_local", F.sum("_value").over(in_chunk))
    totals = chunked.groupBy(*keys, "_chunk").agg(F.sum("_value").alias("_chunk_total"))
    offsets = chunk_offsets(totals, keys, "_chunk_total", "_offset").drop("_chunk_total")
    return (local.join(offsets, [*keys, "_chunk"])
                 .withColumn(out, F.col("_local") + F.col("_offset"))
                 .drop("_chunk", "_local", "_offset", "_value"))


def sequential_ids(df: DataFrame, order: list[Column | str], start: Column | int,
                   out: str = "id", partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-task window.

    ``order`` must be a total order (no ties) for the ids to be stable.
    ``start`` may be a literal or a one-row aggregate column such as
    ``max(id) + 1`` computed by the caller as a literal value.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range limits are sampled anew for every shuffle, so the rows are stored with
    # their partition once, and both numbering and counting read that copy.
    ranged = stage_table(df.repartitionByRange(n, *order_cols)
                           .withColumn("_part", F.spark_partition_id()), "ordered-rows")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = F.lit(start) if isinstance(start, int) else start
    # One row per partition, so the broadcast is bounded by the partition count.
    return (local.join(F.broadcast(before.select("_part", "_before")), "_part")
                 .withColumn(out, (start_col + F.col("_before") + F.col("_local") - 1).cast("bigint"))
                 .drop("_part", "_local", "_before"))
