"""Document likelihood over all segmentations into subwords.

The pieces are those of an existing vocabulary.  Their unigram probabilities come from
the words of the training texts.  A word's probability mixes its share of the training
words with the sum over all ways to spell it with these pieces, computed by a forward
recursion in log space; a document's is the product over its words and a final end token.
Every distinct word is scored once, and documents look their words up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.llm.encoding import codec, vocabulary_file
from commitlake.session import stage_table

# The most frequent words are known to every task; others are joined.  Results do not depend on it.
COMMON = 100_000
REMEMBERED = 400_000
# Bytes of new words that go through the recursion together.
AT_ONCE = 1 << 18
# Share of probability that goes to training words as a whole.
WHOLE_WORDS = 0.7
LN10 = math.log(10)


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with ASCII capitals lowered."""
    return text.lower().split()


class Lattice(dict):
    """Marginal log10 probabilities of words under unigram pieces, kept once they are known.

    Many words go through the recursion together, one place at a time.  Pieces are found by
    64-bit hashes, after a look into a small table that rules out most strings.
    """

    def __init__(self, pieces: dict[bytes, float]):
        super().__init__()
        names = list(pieces)
        found = np.zeros(len(names), np.uint64)
        sizes = np.array([len(name) for name in names])
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            letters = np.frombuffer(b"".join([names[i] for i in same]), np.uint8).reshape(-1, size)
            for column in letters.T:
                found[same] = longer(found[same], column)
        order = np.argsort(found)
        self._hashes, self._scores = found[order], np.array(list(pieces.values()), float)[order]
        self._longest = sizes.max()
        self._able = np.zeros(1 << 22, bool)
        self._able[found >> np.uint64(42)] = True

    def __missing__(self, word: bytes) -> float:
        self.learn([word])
        return self[word]

    def learn(self, words: Iterable[bytes]) -> None:
        """Make sure that all ``words`` are known; others may be forgotten."""
        words = set(words)
        if len(self) > REMEMBERED:
            self.clear()
        new, size = [], 0
        for word in words.difference(self):
            new.append(word)
            size += len(word) + 1
            if size > AT_ONCE:
                self.update(zip(new, self._forward(new), strict=True))
                new, size = [], 0
        if new:
            self.update(zip(new, self._forward(new), strict=True))

    def _spellings(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and score of each piece in ``data``; ``room`` is what its word has left."""
        at, found, hits = np.arange(len(data)), np.zeros(len(data), np.uint64), []
        for size in range(1, self._longest + 1):
            fits = room[at] >= size
            at, found = at[fits], found[fits]
            if not len(at):
                break
            found = longer(found, data[at + size - 1])
            able = np.flatnonzero(self._able[found >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self._hashes, found[able]), len(self._hashes) - 1)
            same = self._hashes[place] == found[able]
            hits.append((at[able[same]], np.full(same.sum(), size), self._scores[place[same]]))
        return tuple(np.concatenate(x) for x in zip(*hits, strict=True))

    def _forward(self, words: list[bytes]) -> list[float]:
        """Every single byte is a piece, so each place can be reached."""
        data = np.frombuffer(b" " + b" ".join(words), np.uint8)
        sizes = np.array([len(word) + 1 for word in words])
        ends = np.cumsum(sizes)
        start, size, score = self._spellings(data, np.repeat(ends, sizes) - np.arange(len(data)))
        # A word of n bytes has n + 1 places.
        which = np.repeat(np.arange(len(words)), sizes)[start]
        start = start + which
        stop = start + size
        depth = stop - (ends - sizes + np.arange(len(words)))[which]
        order = np.lexsort((stop, depth))
        start, stop, score, depth = start[order], stop[order], score[order], depth[order]
        total = np.zeros(len(data) + len(words))
        borders = np.flatnonzero(np.diff(depth, prepend=0, append=depth[-1] + 1))
        for low, high in zip(borders[:-1], borders[1:], strict=True):
            ways = total[start[low:high]] + score[low:high]
            first = np.flatnonzero(np.diff(stop[low:high], prepend=-1))
            best = np.maximum.reduceat(ways, first)
            shares = np.exp(ways - np.repeat(best, np.diff(first, append=len(ways))))
            total[stop[low:high][first]] = best + np.log(np.add.reduceat(shares, first))
        return (total[ends + np.arange(len(words))] / LN10).tolist()


def longer(found: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Hashes of strings that go on with one more byte."""
    found = (found ^ (byte.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29))


def count_words(texts: DataFrame) -> DataFrame:
    """Each ``word`` of the texts, how often it is ``seen``, and ``n``, how often in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter[bytes], Counter[bytes]] = Counter(), Counter()
            for text, trains in zip(batch["_text"].to_pylist(), batch["_trains"].to_pylist(), strict=True):
                found[trains].update(words_of(text))
            for trains, words in enumerate(found):
                n = pa.array(list(words.values()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(words), pa.binary()), n, n if trains else pa.array([0] * len(n), pa.int64())],
                    ["word", "seen", "n"])

    return (texts.select("_text", "_trains").mapInArrow(count, "word binary, seen bigint, n bigint")
                 .groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n")))


def piece_scores(counts: DataFrame, vocabulary: str, ends: int) -> tuple[dict[bytes, float], float]:
    """Natural log probabilities of the vocabulary's pieces, and of the end token.

    Each piece counts once more than it occurs in the encoded training words.
    """
    with open(vocabulary, encoding="utf-8") as file:
        data = file.read()
    spec = counts.sparkSession.sparkContext.broadcast(data)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        total = np.zeros(len(own.token_bytes))
        for batch in batches:
            words = [b" " + w for w in batch["word"].to_pylist()]
            if words:
                border = np.cumsum([0, *map(len, words)])
                which, tokens = own.encode_words(np.frombuffer(b"".join(words), np.uint8), border)
                total += np.bincount(tokens, batch["n"].to_numpy()[which], len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    # One row for each piece of a fixed vocabulary.
    found = counts.mapInArrow(count, "piece bigint, n double").groupBy("piece").agg(F.sum("n")).collect()
    own = codec(data)
    total = np.ones(len(own.token_bytes))
    for piece, n in found:
        total[piece] += n
    scores = np.log(total / (total.sum() + ends + 1))
    special = set(own.special.values())
    pieces = {piece: float(scores[i]) for i, piece in enumerate(own.token_bytes) if piece and i not in special}
    return pieces, math.log((ends + 1) / (total.sum() + ends + 1))


def score_words(counts: DataFrame, pieces: dict[bytes, float], total: int) -> DataFrame:
    """Add ``score``, the log10 probability of each word, to ``counts``; ``total`` is that of all training tokens."""
    shared = counts.sparkSession.sparkContext.broadcast(pieces)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            words = batch["word"].to_pylist()
            lattice.learn(words)
            spelled = np.array([lattice[word] for word in words], float) * LN10 + math.log(1 - WHOLE_WORDS)
            whole = np.full(len(words), -np.inf)
            n = batch["n"].to_numpy()
            whole[n > 0] = np.log(WHOLE_WORDS * n[n > 0] / total)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.logaddexp(whole, spelled) / LN10)], [*batch.schema.names, "score"])

    return counts.mapInArrow(score, "word binary, seen bigint, n bigint, score double")


def score_documents(docs: DataFrame, is_training: str, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to each row.

    Rows that the condition ``is_training`` selects train the model.  Tokens are the words
    and one end.  ``base_score`` is the log10 probability under word counts with one added;
    ``score`` is that under the lattice.  A missing text is an empty one and has its end only.
    Columns of ``docs`` with these names are replaced; the text itself is not returned.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c != text and c.lower() not in added]
    # The other columns travel as one, so that their names can't clash with those used here.
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("_others"),
                       tables.whole_text(text).cast("binary").alias("_text"),
                       F.coalesce(F.expr(is_training), F.lit(False)).alias("_trains"))
    counts = stage_table(count_words(rows), "word-counts")
    training = counts.filter("n > 0")
    ends = rows.filter("_trains").count()
    total, distinct = training.agg(F.sum("n"), F.count("n")).first()
    total, distinct = (total or 0) + ends, distinct + (ends > 0)
    pieces, end_score = piece_scores(training, vocabulary, ends)
    scored = stage_table(score_words(counts, pieces, total), "word-scores")
    shared = spark.sparkContext.broadcast([
        (bytes(r.word), r.n, r.score) for r in scored.orderBy(F.desc("seen"), "word").limit(COMMON).collect()])
    scale = math.log10(total + distinct + 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {word: i for i, (word, _, _) in enumerate(shared.value)}
        # The last row stands for words that are not here.
        n, scores = (np.array([*(r[i] for r in shared.value), 0], float) for i in (1, 2))
        known, base = n > 0, np.log10(n + 1)
        for batch in batches:
            found = []
            for content in batch["_text"].to_pylist():
                words = words_of(content)
                at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                found.append((len(words) + 1, int(known[at].sum()), float(base[at].sum()), float(scores[at].sum()),
                              [words[i] for i in np.flatnonzero(at < 0)]))
            columns = [*zip(*found, strict=True)] or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch["_others"], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["_others", "n_tokens", "_common", "_base", "_score", "_rare"])

    schema = rows.select("_others", F.lit(0).cast("bigint").alias("n_tokens"), F.lit(0).cast("bigint").alias("_common"),
                         F.lit(0.0).alias("_base"), F.lit(0.0).alias("_score"),
                         F.lit(None).cast("array<binary>").alias("_rare")).schema
    first = stage_table(rows.select("_others", "_text").mapInArrow(look_up, schema).withColumn(
        "_row", F.monotonically_increasing_id()), "lattice-scores")
    rare = (first.select("_row", F.explode("_rare").alias("word")).join(scored, "word")
                 .groupBy("_row").agg(F.count_if(F.col("n") > 0).alias("_more"), F.sum("score").alias("_more_score"),
                                      F.sum(F.log10(F.col("n") + 1)).alias("_more_base")))
    end_known = int(ends > 0)
    return first.join(rare, "_row", "left").select(
        *[F.col(f"_others.`{c}`") for c in kept], "n_tokens", (F.col("_common") + F.coalesce("_more", F.lit(0)) + end_known).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_more_base", F.lit(0.0)) + math.log10(ends + 1)
         - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("_score") + F.coalesce("_more_score", F.lit(0.0)) + end_score / LN10).alias("score"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of those outside the test fold."""
    docs = tables.documents(spark, base_dir).withColumn("held_out", tables.held_out(7, 2))
    return score_documents(docs, "not held_out", vocabulary_file())
