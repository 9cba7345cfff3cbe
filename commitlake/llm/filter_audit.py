"""What each filter of a cleaning job removes, in any order and by itself.

Filters overlap: what one of them removes depends on those that ran before.  For every
part of the data the documents are counted by the set of filters they fail.  From these
counts follows how many documents each coalition of filters removes, and from that the
potential of the removal game (Hart and Mas-Colell), computed from the empty coalition
up.  A filter's Shapley share is the potential of all filters less that of the others.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm import tables

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
SIGNS = "[#$%&*|]"
MEASURES = ["n", "good", "toxic"]
RESULT = ("part string, filter_order string, step int, filter string, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text alone: too short, repetitive, shouting, full of signs."""
    words = F.array_remove(F.split(text, f"[{tables.SPACE}]+"), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        "C": capitals * 100 > F.char_length(text) * MAX_CAPITALS_PERCENT,
        "D": text.rlike(SIGNS),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (a bit for each filter), ``n``, ``good`` and ``toxic`` documents.

    The last filter takes copies: of rows with equal texts, the one with the smallest id
    passes (a missing id comes last, and of repeated ids one row passes).  Copies are
    counted by text, part and label before they meet, so a text that a third of all
    documents share makes no large group.
    """
    text = tables.whole_text("text")
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), bits.alias("failed"))
    groups = (facts.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
                   .groupBy("digest", "part", "failed", "good", "toxic")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")))
    by_id = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    passes = (F.row_number().over(by_id) == 1).cast("bigint")
    split = groups.withColumn("passes", passes).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("passes").alias("n")),
        F.struct((F.col("failed") + (1 << 4)).alias("failed"), (F.col("n") - F.col("passes")).alias("n")))).alias("of"))
    n = F.col("of.n")
    return split.groupBy("part", "of.failed").agg(
        F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def potentials(removed: list[int]) -> list[int]:
    """Potential of each coalition times the factorial of its size, which is a whole number.

    ``removed`` holds what each coalition removes; a coalition is a number with a bit for
    each of its members.
    """
    found = [0] * len(removed)
    for coalition in range(1, len(removed)):  # parts of a coalition are smaller numbers
        size = coalition.bit_count()
        without = sum(found[coalition & ~(1 << i)] for i in range(size_of(removed)) if coalition >> i & 1)
        found[coalition] = math.factorial(size - 1) * removed[coalition] + without
    return found


def size_of(coalitions: list[int]) -> int:
    """How many members the coalitions are made of."""
    return len(coalitions).bit_length() - 1


def interactions(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every step of every order of the filters, for each part of ``counts``.

    ``counts`` is as :func:`failure_counts` gives it.  A part has one row for each set of
    failed filters at most, so one task holds a part with ease.  Without rows there is no
    result.
    """
    everyone = (1 << len(filters)) - 1

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, sets in zip(batch["part"], batch["sets"], strict=True):
                fails = [dict.fromkeys(MEASURES, 0) for _ in range(everyone + 1)]
                for row in sets:
                    fails[row["failed"]] = row
                removed = {m: [sum(int(fails[f][m]) for f in range(everyone + 1) if f & coalition)
                               for coalition in range(everyone + 1)] for m in MEASURES}
                total = sum(int(f["n"]) for f in fails)
                worth = potentials(removed["n"])
                shapley = [worth[everyone] - len(filters) * worth[everyone & ~(1 << i)] for i in range(len(filters))]
                rows = []
                for order in itertools.permutations(range(len(filters))):
                    before = 0
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        here = {m: removed[m][after] - removed[m][before] for m in MEASURES}
                        rows.append((part, "".join(filters[j] for j in order), step, filters[i],
                                     total - removed["n"][after], here["n"], removed["n"][1 << i] - here["n"],
                                     int(fails[1 << i]["n"]), here["good"], here["toxic"], shapley[i]))
                        before = after
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return counts.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("sets")).mapInPandas(
        audit, RESULT)


def document_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five filters on all documents, audited by source in every order."""
    return interactions(failure_counts(tables.read(spark, base_dir, "documents"), tables.read(spark, base_dir, "labels")))
