"""Removal of long passages that occur earlier in the corpus.

Every string of ``LENGTH`` bytes has an anchor: the smallest hash of the shorter strings
inside it.  Equal strings have equal anchors, and neighbouring strings mostly share
theirs, so a text is a short list of runs.  Only runs whose anchor occurs again are
looked at closely: they meet by anchor, in the order of the corpus, and a string that
was seen before is marked.  Where an anchor has very many strings, each string is
compared with its first place in the corpus instead, so that no task keeps them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.session import stage_table

LENGTH, INNER = 100, 32
# Strings that one anchor may have for one task to keep them in memory.
OFTEN = 1 << 18
SPANS = "array<struct<start:bigint,stop:bigint>>"


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    found, size = (data.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15), 1
    while size < length:
        step = min(size, length - size)
        found = (found[:-step] * np.uint64(0xBF58476D1CE4E5B9) ^ found[step:]) * np.uint64(0x94D049BB133111EB)
        found ^= found >> np.uint64(31)
        size += step
    return found


def anchors(inner: np.ndarray) -> np.ndarray:
    """The anchor of the string from each place on, given the hashes inside it."""
    found, size, wanted = inner, 1, LENGTH - INNER + 1
    if len(found) < wanted:
        return found[:0]
    while size < wanted:
        step = min(size, wanted - size)
        found = np.minimum(found[:-step], found[step:])
        size += step
    return found


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of strings with one anchor; ``size`` is the number of strings.

    ``twice`` tells that the text may have a run's anchor at more than one place.
    """
    for batch in batches:
        for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
            inner = string_hashes(np.frombuffer(text, np.uint8), INNER)
            found = anchors(inner)
            if len(found):
                ordered = np.sort(inner)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                start = np.append(0, np.flatnonzero(found[1:] != found[:-1]) + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(start), row)), pa.array(start.astype(np.int32)),
                    pa.array(np.diff(start, append=len(found)).astype(np.int32)),
                    pa.array(found[start].view(np.int64)), pa.array(np.isin(found[start], twice))],
                    ["row", "start", "size", "anchor", "twice"])


def met_again(batches: Iterator[pa.RecordBatch], most: int = OFTEN) -> Iterator[pa.RecordBatch]:
    """Runs, sorted by anchor, whose anchor occurs more than once.

    ``often`` tells that the anchor has more than ``most`` strings.  Only the last anchor's
    runs wait for the next batch, and only until they have so many.
    """
    names = ["row", "start", "size", "anchor"]
    waiting, frequent = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        anchor = batch["anchor"].to_numpy()
        first = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
        n = np.diff(first, append=len(anchor))
        often = np.add.reduceat(batch["size"].to_numpy().astype(np.int64), first) > most
        often[0] |= anchor[0] == frequent
        again = often | (n > 1) | np.logical_or.reduceat(batch["twice"].to_numpy(zero_copy_only=False), first)
        frequent = anchor[-1] if often[-1] else None
        end = len(anchor) if often[-1] else first[-1]
        waiting = None if often[-1] else batch.slice(end)
        yield (batch.select(names).append_column("often", pa.array(np.repeat(often, n)))
               .slice(0, end).filter(pa.array(np.repeat(again, n)[:end])))
    if waiting is not None and (waiting.num_rows > 1 or waiting["twice"][0].as_py()):
        yield waiting.select(names).append_column("often", pa.array([False] * waiting.num_rows))


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run."""
    for batch in batches:
        for key, row, text, spans in zip(*(batch[c].to_pylist() for c in ("key", "row", "text", "runs")), strict=True):
            yield pa.RecordBatch.from_arrays([
                pa.array([s["anchor"] for s in spans], pa.int64()), pa.array([s["often"] for s in spans], pa.bool_()),
                pa.array([key] * len(spans), pa.int64()),
                pa.array([row] * len(spans), pa.int64()), pa.array([s["start"] for s in spans], pa.int64()),
                pa.array([text[s["start"]:s["start"] + s["size"] + LENGTH - 1] for s in spans], pa.binary())],
                ["anchor", "often", "key", "row", "start", "bytes"])


def seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of each run that an earlier run with its anchor, or its own beginning, has."""
    last, seen = None, set()
    for batch in batches:
        pieces = batch["bytes"].to_pylist()
        hashes = string_hashes(np.frombuffer(b"".join(pieces), np.uint8), LENGTH).tolist()
        at, found = 0, []
        for anchor, row, start, piece in zip(
                batch["anchor"].to_pylist(), batch["row"].to_pylist(), batch["start"].to_pylist(), pieces, strict=True):
            if anchor != last:
                last, seen = anchor, set()
            begin = None
            for i, value in enumerate(hashes[at:at + len(piece) - LENGTH + 1]):
                if value in seen:
                    begin = i if begin is None else begin
                else:
                    seen.add(value)
                    if begin is not None:
                        found.append((row, start + begin, start + i + LENGTH - 1))
                        begin = None
            if begin is not None:
                found.append((row, start + begin, start + len(piece)))
            at += len(piece)
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                         ["row", "start", "stop"])


def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and first place of each different string of a run."""
    for batch in batches:
        for anchor, key, row, start, piece in zip(
                *(batch[c].to_pylist() for c in ("anchor", "key", "row", "start", "bytes")), strict=True):
            found, at = np.unique(string_hashes(np.frombuffer(piece, np.uint8), LENGTH), return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), anchor)), pa.array(found.view(np.int64)), pa.array([key] * len(at), pa.int64()),
                pa.array(np.full(len(at), row)), pa.array(start + at)], ["anchor", "string", "key", "row", "start"])


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of overlapping or adjacent strings, sorted by row and start."""
    for batch in batches:
        if batch.num_rows:
            row, start = batch["row"].to_numpy(), batch["start"].to_numpy()
            border = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) > LENGTH))
            first, last = np.append(0, border + 1), np.append(border, len(row) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[first]), pa.array(start[first]), pa.array(start[last] + LENGTH)], ["row", "start", "stop"])


def repeats_of_frequent(pieces: DataFrame) -> DataFrame:
    """Spans of ``pieces`` that occur earlier, found without bringing an anchor's runs together."""
    spans = "row bigint, start bigint, stop bigint"
    # Within a run, its own beginning is enough; the join splits strings that stand in many texts.
    own = pieces.withColumn("anchor", F.monotonically_increasing_id()).mapInArrow(seen_before, spans)
    found = pieces.mapInArrow(strings, "anchor bigint, string bigint, key bigint, row bigint, start bigint")
    first = stage_table(found.groupBy("anchor", "string").agg(
        F.min(F.struct("key", "row", "start")).alias("first"), F.count("row").alias("n")).filter("n > 1")
        .select("anchor", "string", F.col("first.row").alias("_row"), F.col("first.start").alias("_start")), "repeat-strings")
    later = found.join(first, ["anchor", "string"]).filter("row != _row or start != _start").select("row", "start")
    return own.union(later.repartition("row").sortWithinPartitions("row", "start").mapInArrow(joined, spans))


def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping or adjacent spans and leave their bytes out."""
    for batch in batches:
        merged, kept = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            own, rest, at = [], [], 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if own and start <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], stop)
                else:
                    own.append({"start": start, "stop": stop})
            for span in own:
                rest.append(text[at:span["start"]])
                at = span["stop"]
            merged.append(own)
            kept.append(b"".join([*rest, text[at:]]))
        yield pa.RecordBatch.from_arrays([
            batch["key"], pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64()),
            pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of every row.

    A byte goes if some string of ``LENGTH`` bytes around it starts earlier, too: in a row
    with a smaller key, or before in the same text.  Rows without a key come first.
    Shorter texts, and missing ones, which are empty, stay as they are.
    """
    numbered = stage_table(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("key"),
        tables.whole_text(text).cast("binary").alias("text")), "repeat-texts")
    found = numbered.select("row", "text").mapInArrow(
        runs, "row bigint, start int, size int, anchor bigint, twice boolean")
    open_runs = (found.repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(partial(met_again, most=OFTEN), "row bigint, start int, size int, anchor bigint, often boolean")
                 .groupBy("row").agg(F.collect_list(F.struct("start", "size", "anchor", "often")).alias("runs")))
    pieces = stage_table(numbered.join(open_runs, "row").mapInArrow(
        cut_out, "anchor bigint, often boolean, key bigint, row bigint, start bigint, bytes binary"), "repeat-pieces")
    spans = (pieces.filter("not often").repartition("anchor").sortWithinPartitions("anchor", "key", "row", "start")
             .mapInArrow(seen_before, "row bigint, start bigint, stop bigint")
             .union(repeats_of_frequent(pieces.filter("often")))
             .groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return numbered.join(stage_table(spans, "repeat-spans"), "row", "left").select("key", "text", "spans").mapInArrow(
        remove, f"key bigint, n_bytes bigint, spans {SPANS}, kept binary").withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without passages that occur earlier."""
    return drop_repeats(tables.documents(spark, base_dir)).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
        .alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
