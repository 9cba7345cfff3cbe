"""Sets of word shingles, and the exact comparison of texts by them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import wanted_rows
from commitlake.session import stage_table

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x2545F4914F6CDD1B
PIECE = 1 << 20
SPACES = re.compile(rb"[\x20\x09-\x0D]")
IN_WORD = np.array([not SPACES.match(bytes([i])) for i in range(256)])
# A random value for each byte; capitals have that of their small letters.
SIGN_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[
    [i + 32 if 65 <= i <= 90 else i for i in range(256)]]
PARITY = [f"parity{i}" for i in range(8)]


class Shingles:
    """Sets of word shingles as sorted 64-bit hashes; ASCII capitals are lowered.

    A word's hash is a sum of its signs' values times powers of a base.  It comes from
    running sums over the text, so all words of a text are hashed at once.
    """

    def __init__(self, words: int):
        self.words = words
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def _words(self, text: bytes) -> np.ndarray:
        """The hash of every word in order."""
        if len(text) > len(self._powers):
            self._powers = np.cumprod(np.full(len(text), BASE, np.uint64))
            self._inverses = np.cumprod(np.full(len(text), pow(BASE, -1, 1 << 64), np.uint64))
        signs = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff(IN_WORD[signs], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.append(np.uint64(0), np.cumsum(SIGN_VALUES[signs] * self._powers[:len(signs)]))
        hashes = (sums[ends] - sums[starts]) * self._inverses[starts] ^ (ends - starts).astype(np.uint64)
        hashes *= MIX
        return hashes ^ hashes >> np.uint64(32)

    def of(self, text: bytes) -> np.ndarray:
        """A text with fewer words is one shingle; without words the set is empty."""
        pieces, at = [], 0
        while at < len(text):
            space = SPACES.search(text, at + PIECE)  # long texts go piece by piece
            end = space.start() if space else len(text)
            pieces.append(self._words(text[at:end]))
            at = end
        hashes = np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)
        size = min(self.words, len(hashes))
        if not size:
            return hashes
        total = np.zeros(len(hashes) - size + 1, np.uint64)
        for i in range(size):
            total = (total ^ hashes[i:len(hashes) - size + 1 + i]) * MIX
            total ^= total >> np.uint64(29)
        total.sort()
        return total[np.append(True, total[1:] != total[:-1])]


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 places, whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their places differ.
    """
    odd = np.bincount((shingles >> np.uint64(20) & np.uint64(511)).astype(np.int64), minlength=64 * len(PARITY)) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def may_match(percent: int, left: str = "{}", right: str = "_{}") -> Column:
    """Whether the parities of two sets leave room for them to be similar.

    ``left`` and ``right`` are the forms of the names that each set's columns have.
    """
    different = sum((F.bit_count(F.col(left.format(p)).bitwiseXOR(F.col(right.format(p)))) for p in PARITY), F.lit(0))
    return different * (100 + percent) <= (F.col(left.format("size")) + F.col(right.format("size"))) * (100 - percent)


def beside(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Pairs ``a``, ``b`` with columns of both rows, suffixed ``_a`` and ``_b``.

    Rows that are in no pair are dropped first, so that a few pairs don't move a large table.
    """
    paired = stage_table(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "paired-rows")
    rows = wanted_rows(rows, paired)
    for side in "ab":
        pairs = pairs.join(rows.select(F.col("row").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]),
                           side)
    return pairs


def similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` of rows in ``texts`` (``row``, ``text``) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            keep, last, left = [], None, None
            for a, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "_text_a", "_text_b")), strict=True):
                if a != last:
                    last, left = a, shingles.of(text_a)
                right = shingles.of(text_b)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    whole = texts.select("row", F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    return beside(pairs, whole, "_text").mapInArrow(compare, "a bigint, b bigint")
