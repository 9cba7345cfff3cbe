"""Numbering of many rows, and identity chains that need many rounds."""

from pyspark.sql import functions as F

from commitlake.operators import identity, ordering


def test_ids_of_many_rows_with_more_columns(spark):
    rows = spark.range(200_000, numPartitions=7).select(
        F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("more"), F.col("id").alias("other"))
    ids = ordering.sequential_ids(rows, ["key"], 5)
    placed = ids.withColumn("expected", F.col("id")).agg(
        F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(placed) == (200_000, 200_000, 5, 200_004)
    keys = [r.key for r in ids.orderBy("id").select("key").collect()]
    assert keys == sorted(keys)


def test_alias_chain_of_fifty_rounds(spark):
    """Made-up people: each shares a mail with the one before and a name with the next."""
    pairs = [(f"n{(i + 1) // 2}", f"m{i // 2}@x.test", i) for i in range(100)]
    frame = spark.createDataFrame(pairs, "name string, email string, rank int")
    accepted = identity.accept_greedily(frame, spark.createDataFrame([], "name string, email string"))
    assert sorted(r["rank"] for r in accepted.collect()) == list(range(0, 100, 2))
