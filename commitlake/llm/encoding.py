"""Documents to token ids and back, with a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.llm.bytepair import BytePairCodec

VOCABULARY = "byte_bpe_50k.json"
# Rows handled together, which bounds a Python worker's memory.
ROWS = 1000


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """Kept by a Python worker from task to task."""
    return BytePairCodec(spec)


def vocabulary_file(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text",
               ids: str = "token_ids", decoded: str | None = "decoded") -> DataFrame:
    """Add each text's token ids and, unless ``decoded`` is None, the text that they decode to.

    Texts of any length are encoded whole, a missing text as an empty one, which has
    no tokens.  Special tokens that are spelled out in a text count as such.  Columns
    that already have the names of new ones are replaced; all others are kept.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    new = [ids] + [decoded] * bool(decoded)
    kept = [c for c in docs.columns if c not in new]
    schema = docs.select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in zip(new, ("array<int>", "string"))]).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                found = [np.frombuffer(x, "<i4") for x in own.encode(t or "" for t in batch[text].to_pylist())]
                border = np.cumsum([0, *map(len, found)], dtype=np.int32)
                columns = [batch[c] for c in kept] + [pa.ListArray.from_arrays(border, np.concatenate(found))]
                if decoded:
                    columns.append(pa.array([own.decode(x.tolist()) for x in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, kept + new)

    return docs.mapInArrow(convert, schema)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each text's token ids; see :func:`round_trip`."""
    return round_trip(docs, vocabulary, text, ids, None)


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids; no ids give an empty text."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c != text]
    schema = docs.select(*kept, F.lit(None).cast("string").alias(text)).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        for batch in batches:
            found = pa.array([own.decode(x or ()) for x in batch[ids].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], found], [*kept, text])

    return docs.mapInArrow(convert, schema)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, of every document."""
    return round_trip(tables.documents(spark, base_dir), vocabulary_file()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
