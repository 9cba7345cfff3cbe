"""Exact search for the largest inner products.

Vectors are visited in descending order of length.  A vector can be skipped when its
length times the query's is below the scores already found.  For the rest, the first
coordinates after a rotation onto the principal axes carry most of the product, and the
Cauchy-Schwarz inequality bounds what the other coordinates can add.  Only vectors whose
bound reaches the present results are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.session import stage_table

TOP = 5
# Vectors sent together, and queries compared with them at once.
PACK, QUERY_PACK = 2048, 128
# Queries for which one copy of all vectors is sent.  There are more copies only where
# tasks would otherwise be idle.
QUERIES = 4096
# The rotation is fitted on at most so many vectors; it affects speed, never results.
SAMPLE = 5000
FIRST_AXES = 0.25
PACKED = "part bigint, is_query boolean, longest double, size int, rows binary, ids binary, vectors binary"


@dataclass
class Pack:
    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    def turned(self, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lengths, leading coordinates, and lengths of the remaining ones."""
        rotated = self.vectors @ axes
        lead = max(1, int(axes.shape[1] * FIRST_AXES))
        return (np.linalg.norm(self.vectors, axis=1), rotated[:, :lead], np.linalg.norm(rotated[:, lead:], axis=1))


class Best:
    """The best ``top`` results so far of each query in a pack."""

    def __init__(self, queries: Pack, axes: np.ndarray, top: int):
        self.queries, self.axes, self.top = queries, axes, top
        self.length, self.lead, self.rest = queries.turned(axes)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(queries.ids), -np.inf)

    def add(self, pack: Pack) -> None:
        length, lead, rest = pack.turned(self.axes)
        slack = 1e-6 * (1 + self.length * length.max())
        able = np.flatnonzero(self.length * length.max() + slack >= self.least)
        if not len(able):
            return
        bound = self.lead[able] @ lead.T + np.outer(self.rest[able], rest) + slack[able, None]
        query, place = np.nonzero((bound >= self.least[able, None])
                                  & (self.queries.rows[able, None] != pack.rows[None]))
        query = able[query]
        score = np.concatenate([np.einsum("ij,ij->i", self.queries.vectors[query[i:i + 65536]],
                                          pack.vectors[place[i:i + 65536]]) for i in range(0, len(query), 65536)]
                               or [np.zeros(0)]).astype(np.int64)
        query, score, found = (np.concatenate(x) for x in (
            (self.query, query), (self.score, score), (self.id, pack.ids[place])))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < self.top
        self.query, self.score, self.id = query[kept], score[kept], found[kept]
        full = np.bincount(self.query, minlength=len(self.least)) == self.top
        ends = np.searchsorted(self.query, np.arange(len(self.least)), "right") - 1
        self.least = np.where(full, self.score[ends], -np.inf)

    def batch(self) -> pa.RecordBatch:
        rank = np.arange(len(self.query)) - np.searchsorted(self.query, self.query) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(self.queries.ids[self.query]), pa.array(rank.astype(np.int32)), pa.array(self.id),
             pa.array(self.score)], ["query_id", "rank", "vec_id", "score"])


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and floor(``scale`` * x) of each component; unusable vectors are left out."""
    fine = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.filter(fine & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def largest_products(vectors: DataFrame, is_query: str, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``top`` vectors for each query.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers of one dimension whose products
    stay below 2**53.  Queries are the rows that the condition ``is_query`` selects; a row is
    no result of its own.  Ties go to the smaller id.  A vector shorter than others counts
    as if zeros followed, an empty one as zeros.  Queries are dealt into parts, and each
    part meets all vectors once.
    """
    spark = vectors.sparkSession
    rows = stage_table(vectors.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))), "vectors")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").collect()])
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    axes = spark.sparkContext.broadcast(np.linalg.svd(sample, full_matrices=True)[2].T if len(sample) < 2
                                        else np.linalg.eigh(sample.T @ sample)[1][:, ::-1])
    n_queries = rows.filter(is_query).count()
    parts = max(1, -(-n_queries // QUERIES), min(spark.sparkContext.defaultParallelism, -(-n_queries // QUERY_PACK)))

    def pack(queries: bool, size: int):
        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                parts_of = whole["part"].to_numpy()
                borders = np.flatnonzero(np.diff(parts_of, prepend=-1, append=-1))
                for start, end in zip(borders[:-1], borders[1:], strict=True):
                    for at in range(start, end, size):
                        some = whole.slice(at, min(size, end - at))
                        vectors = np.array(some["vector"].to_pylist())
                        yield pa.RecordBatch.from_pylist([{
                            "part": int(parts_of[at]), "is_query": queries, "longest": max(some["length"].to_pylist()),
                            "size": len(vectors), "rows": some["row"].to_numpy().tobytes(),
                            "ids": some["vec_id"].to_numpy().tobytes(), "vectors": vectors.tobytes()}], schema=pa.schema([
                                ("part", pa.int64()), ("is_query", pa.bool_()), ("longest", pa.float64()),
                                ("size", pa.int32()), *[(n, pa.binary()) for n in ("rows", "ids", "vectors")]]))
        return convert

    queries = rows.filter(is_query).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts))).repartition(
        "part").sortWithinPartitions("part").mapInArrow(pack(True, QUERY_PACK), PACKED)
    candidates = rows.withColumn("part", F.lit(0).cast("bigint")).repartitionByRange(
        F.desc("length")).sortWithinPartitions(F.desc("length")).mapInArrow(pack(False, PACK), PACKED)
    dealt = candidates.withColumn("part", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, best = None, []
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                found = Pack(np.frombuffer(row["rows"], np.int64), np.frombuffer(row["ids"], np.int64),
                             np.frombuffer(row["vectors"]).reshape(row["size"], -1))
                if row["part"] != part:
                    yield from (b.batch() for b in best)
                    part, best = row["part"], []
                if row["is_query"]:
                    best.append(Best(found, axes.value, top))
                else:
                    for own in best:
                        own.add(found)
        yield from (b.batch() for b in best)

    return queries.union(dealt).repartition("part").sortWithinPartitions(
        "part", F.desc("is_query"), F.desc("longest")).mapInArrow(
        search, "query_id bigint, rank int, vec_id bigint, score bigint")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    return largest_products(whole_numbers(tables.read(spark, base_dir, "embeddings")), "vec_id % 50 = 0")
