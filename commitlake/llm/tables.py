"""Readers and columns shared by the training-data jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: everything else belongs to a word.
SPACE = r"\x20\x09-\x0D"
# Words of 64 bits that tell tasks which rows are wanted.
MARK_WORDS = 1 << 20


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids and whole texts of the documents; a missing text is an empty one."""
    return read(spark, base_dir, "documents").select("doc_id", whole_text("text").alias("text"))


def whole_text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the test fold of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _marks(wanted: DataFrame, column: str) -> tuple[Column, Column, DataFrame]:
    """Word and bit of a value, and for each word ``_word`` the bits ``_marks`` of all wanted values."""
    word = F.pmod(F.xxhash64(F.shiftrightunsigned(column, 6)), F.lit(MARK_WORDS)).cast("int")
    bit = F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")
    return word, bit, wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks"))


def wanted_rows(table: DataFrame, wanted: DataFrame, column: str = "row") -> DataFrame:
    """Rows of ``table`` whose ``column``, a whole number, is among those of ``wanted``.

    A table of wide rows would have to move for that, wanted or not.  So every task first
    gets a bit for each wanted value, in a bounded number of words.  That rules out nearly
    all others where they lie, and only the rest is matched exactly.  That is an inner
    join, since Spark would match a semi-join first and so move the whole table.
    """
    word, bit, marks = _marks(wanted, column)
    near = table.withColumn("_word", word).join(F.broadcast(marks), "_word").filter(F.col("_marks").bitwiseAND(bit) != 0)
    return near.select(*table.columns).join(wanted.select(column).distinct(), column).select(*table.columns)


def other_rows(table: DataFrame, unwanted: DataFrame, column: str = "row") -> DataFrame:
    """Rows of ``table`` that :func:`wanted_rows` leaves out, found in the same way."""
    word, bit, marks = _marks(unwanted, column)
    marked = table.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    near = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    found = unwanted.select(column).distinct().withColumn("_found", F.lit(True))
    unsure = marked.filter(near).select(*table.columns).join(found, column, "left").filter("_found is null")
    return marked.filter(~near).select(*table.columns).unionByName(unsure.select(*table.columns))
