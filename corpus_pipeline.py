"""From raw documents to a mixed, encoded training corpus.

Each stage takes the documents that the one before kept and stores what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlake.llm import encoding, exact_dedup, mixing, near_dedup, quality, tables
from commitlake.session import stage_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = tables.free_name(docs, "_score")
    scored = quality.score(docs, quality.training_model(spark, base_dir, docs), out=score)
    return scored.filter(scored[score] >= quality.THRESHOLD).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with equal texts, white space aside."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_by_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encoding.encode(docs, encoding.vocabulary_file())


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents in ``base_dir`` after all stages."""
    docs = tables.read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
