"""Token counts with a digest cache.

A text's count depends on its content and on the tokenizer alone, so counts are
stored by the digests of both.  A run joins its documents with the store, encodes
one copy of every text that is missing there, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.llm.encoding import ROWS, codec, vocabulary_file
from commitlake.session import new_work_dir

# Setting that names a lasting store of counts; a run without it starts an empty one.
CACHE_SETTING = "commitlake.llm.token_cache"
CACHE = "content binary, n_tokens bigint"
CONTEXT = 1024


@lru_cache(maxsize=2)
def counter(data: bytes, kind: str) -> Callable[[Iterable[str]], list[int]]:
    """A function that counts the tokens of texts with the tokenizer in ``data``."""
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(x) for x in processor.encode(list(texts), num_threads=1)]
    try:
        own = codec(data.decode())
        return lambda texts: [len(x) // 4 for x in own.encode(texts)]
    except ValueError:  # not a plain byte-level vocabulary
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(data.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x.ids) for x in tokenizer.encode_batch(list(texts), add_special_tokens=False)]


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE).parquet(folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``, by way of the store in ``cache``.

    A missing text counts as an empty one.  Rows may repeat; each distinct text is
    encoded once, whole.  Content is compared as it is, since any change of case or
    white space could change the count.  One run at a time may append to a store.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        data = file.read()
    kind = os.path.splitext(tokenizer)[1]
    folder = f"{cache.rstrip('/')}/{hashlib.sha256(data).hexdigest()}"
    shared = spark.sparkContext.broadcast(data)

    whole = docs.select(F.col(key).alias("_key"), tables.whole_text(text).alias("_text")).withColumn(
        "content", F.unhex(F.sha2("_text", 256)))
    # Copies shrink to one row before anything is shuffled, and only missing texts move.
    missing = (whole.groupBy("content").agg(F.min("_key").alias("_first"))
                    .join(read_cache(spark, folder), "content", "left_anti")
                    .withColumnRenamed("content", "_content"))
    texts = whole.join(missing, (F.col("content") == F.col("_content")) & F.col("_key").eqNullSafe(F.col("_first")),
                       "left_semi").select("content", "_text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(shared.value, kind)
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, ROWS):
                batch = whole_batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [batch["content"], pa.array(own(batch["_text"].to_pylist()), pa.int64())], ["content", "n_tokens"])

    # Repeated rows share their key, too, so a text may have been counted twice.
    (texts.mapInArrow(count, CACHE).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
          .write.mode("append").parquet(folder))
    return (whole.select("_key", "content", F.octet_length("_text").cast("bigint").alias("n_bytes"))
                 .join(read_cache(spark, folder), "content")
                 .select(F.col("_key").alias(key), "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    cache = spark.conf.get(CACHE_SETTING, None) or new_work_dir(spark, "token-counts")
    return count_tokens(tables.documents(spark, base_dir), vocabulary_file(), cache).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT)
