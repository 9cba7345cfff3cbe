"""Byte-pair encoding by speculation and verification.

Exact merging replays every merge of every word.  This codec first *proposes*
tokens by greedy longest match, which is cheap and usually right.  A token
sequence is the exact encoding if and only if every adjacent pair would also
come out of encoding that pair alone, so one vectorised check over all pairs of
all new words verifies the proposals.  Only words with a broken pair are merged
step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import regex

# Words, numbers, other signs and white space, as byte-level tokenizers split them.
PIECES = regex.compile(
    r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space before a visible character always starts a piece.
CHUNKS = re.compile(r" (?=\S)")
NEVER = np.int64(1) << 40
# Bytes up to which words are proposed and merged in step with others.
LONG = 64
# Chunks remembered between batches; the memory is emptied when it is full.
REMEMBERED = 300_000
# Characters encoded together, which bounds the memory of one step.
STEP_CHARS = 4_000_000


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class IntegerTable:
    """Looks up many non-negative integers at once: a hash table with linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = max(4, int(len(keys) * 4).bit_length())
        self._shift, self._mask, self._missing = np.uint64(64 - bits), (1 << bits) - 1, missing
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.full(1 << bits, missing, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self._keys[slot] < 0)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self._keys[slot[placed]], self._values[slot[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        seen = self._keys[slot]
        result = np.where(seen == keys, self._values[slot], self._missing)
        rows = np.flatnonzero((seen != keys) & (seen >= 0))
        slot = slot[rows]
        while len(rows):
            slot = slot + 1 & self._mask
            wanted, seen = keys[rows], self._keys[slot]
            found = seen == wanted
            result[rows[found]] = self._values[slot[found]]
            go_on = ~found & (seen >= 0)
            rows, slot = rows[go_on], slot[go_on]
        return result


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in ``tokenizers`` JSON."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model, splitter = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or tokenizer["normalizer"] or splitter.get("type") != "ByteLevel"
                or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        signs = byte_signs()
        vocabulary = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *special.values()])

        self.token_bytes = [b""] * size
        for token, i in vocabulary.items():
            self.token_bytes[i] = token
        for text, i in special.items():
            self.token_bytes[i] = text.encode()
        self.special = special
        self._special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        self._size = size
        self._none = -size * size  # pairs with it are no merge
        self._left, self._right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self._rank = np.full(size, -1, np.int64)
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (model["vocab"][x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            made = vocabulary[self.token_bytes[a] + self.token_bytes[b]]
            self._merges[a, b] = rank, made
            if self._rank[made] < 0:
                self._left[made], self._right[made], self._rank[made] = a, b, rank
        keys = np.array([a * size + b for a, b in self._merges], np.int64)
        self._pair_ranks = IntegerTable(keys, np.arange(len(keys)), NEVER)

        self._made = np.array([made for _, made in self._merges.values()], np.int64)
        self._bytes = np.array([vocabulary[bytes([b])] for b in range(256)])
        self._build_trie(self._reachable(vocabulary))
        self._known: dict[object, bytes] = self._specials()

    def _specials(self) -> dict[object, bytes]:
        return {i: np.array(i, "<i4").tobytes() for i in self.special.values()}

    def _reachable(self, vocabulary: dict[bytes, int]) -> dict[bytes, int]:
        """Tokens that exact merging produces from their own bytes."""
        made = np.flatnonzero(self._rank >= 0)
        fine = self._rank < 0
        fine[made] = self.compatible(self._left[made], self._right[made], 2 * self._rank[made])
        for i in made[np.argsort(self._rank[made])]:
            fine[i] &= fine[self._left[i]] and fine[self._right[i]]
        return {token: i for token, i in vocabulary.items() if fine[i]}

    def compatible(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether exact merging keeps the border between each pair of tokens.

        Walks back through the merges that built both tokens, latest first.  The
        border breaks if the parts that touch it at some time have a merge of their
        own that comes before the next merge of either part.  Times are doubled
        ranks; of equal merges the left one comes first.
        """
        result = np.ones(len(left), bool)
        rows = np.arange(len(left))
        until = np.full(len(left), 2 * NEVER) if until is None else until
        while len(rows):
            crossing = 2 * self._ranks(left, right)
            broken = crossing < until
            result[rows[broken]] = False
            made_left, made_right = 2 * self._rank[left], 2 * self._rank[right] + 1
            until = np.maximum(made_left, made_right)
            go_on = ~broken & (until >= 0)
            undo_left = made_left > made_right
            left = np.where(undo_left, self._right[left], left)[go_on]
            right = np.where(undo_left, right, self._left[right])[go_on]
            rows, until = rows[go_on], until[go_on]
        return result

    def _build_trie(self, words: dict[bytes, int]) -> None:
        """Nodes are numbered as they appear; an edge's key is its node and byte."""
        edges: dict[int, int] = {}
        token_of = [-1]
        for word, token in words.items():
            node = 0
            for byte in word:
                key = node << 8 | byte
                if key not in edges:
                    edges[key] = len(token_of)
                    token_of.append(-1)
                node = edges[key]
            token_of[node] = token
        keys = np.fromiter(edges, np.int64, len(edges))
        self._edges = IntegerTable(keys, np.fromiter(edges.values(), np.int64, len(edges)), 0)
        self._token_of = np.array(token_of)

    def propose(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match of all words at once: (word, token) in text order."""
        word, at, node = np.arange(len(start)), start.copy(), np.zeros(len(start), np.int64)
        token, token_end = np.full(len(start), -1), start.copy()
        words, tokens = [word[:0]], [token[:0]]
        while len(word):
            node = np.where(at < end, self._edges.get(node << 8 | data[np.minimum(at, len(data) - 1)]), 0)
            go_on = node > 0
            at = np.where(go_on, at + 1, token_end)
            longer = go_on & (self._token_of[node] >= 0)
            words.append(word[~go_on])
            tokens.append(token[~go_on])
            token = np.where(longer, self._token_of[node], token)
            token_end = np.where(longer, at, token_end)
            left = go_on | (at < end)
            if not left.all():
                word, at, node, token, token_end, end = (x[left] for x in (word, at, node, token, token_end, end))
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        return self._pair_ranks.get(keys.ravel()).reshape(keys.shape)

    def merge_together(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of short words in step: (word, token) in text order."""
        place = start[:, None] + np.arange(max(2, (end - start).max()))
        tokens = np.where(place < end[:, None], self._bytes[data[np.minimum(place, len(data) - 1)]], self._none)
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        word, words, merged = np.arange(len(start)), [], []
        while len(word):
            rows, first = np.arange(len(word)), ranks.argmin(1)
            best = ranks[rows, first]
            open_ = best < NEVER
            if not open_.all():
                done, column = np.nonzero((tokens >= 0) & ~open_[:, None])
                words.append(word[done])
                merged.append(tokens[done, column])
                word, tokens, ranks, first, best = (x[open_] for x in (word, tokens, ranks, first, best))
                rows = np.arange(len(word))
            if not len(word):
                break
            # Close the gap that the merge leaves; only the two pairs beside it are new.
            column = np.arange(tokens.shape[1] - 1)
            shifted = column + (column > first[:, None])
            tokens[rows, first] = self._made[best]
            tokens = np.take_along_axis(tokens, shifted, 1)
            if tokens.shape[1] == 1:
                tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=self._none)
                ranks = np.full((len(word), 1), NEVER)
                continue
            ranks = np.take_along_axis(ranks, shifted[:, :-1], 1)
            for beside in (first - 1, first):
                fits = (beside >= 0) & (beside < ranks.shape[1])
                r, c = rows[fits], beside[fits]
                ranks[r, c] = self._ranks(tokens[r, c], tokens[r, c + 1])
        words, merged = np.concatenate(words), np.concatenate(merged)
        order = np.argsort(words, kind="stable")
        return words[order], merged[order]

    def merge(self, word: np.ndarray) -> list[int]:
        """Exact merging of one word of any length: the lowest rank first, the leftmost of equals."""
        tokens: list[int] = self._bytes[word].tolist()
        size, merges = len(tokens), self._merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(found[0], i, found[1], tokens[i], tokens[i + 1]) for i in range(size - 1)
                 if (found := merges.get((tokens[i], tokens[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, made, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= size or tokens[j] != b:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < size and (found := merges.get((tokens[k], tokens[after[k]]))):
                    heapq.heappush(queue, (found[0], k, found[1], tokens[k], tokens[after[k]]))
        return [t for t in tokens if t >= 0]

    def encode_words(self, data: np.ndarray, border: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words between borders: proposed, verified, merged where a pair is broken.

        Very long words are rare and are merged one by one.
        """
        start, end = border[:-1], border[1:]
        length = end - start
        short = np.flatnonzero(length <= LONG)
        at, token = self.propose(data, start[short], end[short])
        at = short[at]
        inside = np.flatnonzero(at[1:] == at[:-1])
        pairs, back = np.unique(token[inside] * self._size + token[inside + 1], return_inverse=True)
        kept = self.compatible(pairs // self._size, pairs % self._size)[back]
        broken = np.zeros(len(start), bool)
        broken[at[inside[~kept]]] = True
        fine = ~broken[at]
        words, tokens = [at[fine]], [token[fine]]
        for low, high in ((0, 12), (12, 24), (24, LONG)):
            group = np.flatnonzero(broken & (length > low) & (length <= high))
            if len(group):
                at, token = self.merge_together(data, start[group], end[group])
                words.append(group[at])
                tokens.append(token)
        for i in np.flatnonzero(length > LONG):
            tokens.append(np.array(self.merge(data[start[i]:end[i]])))
            words.append(np.full(len(tokens[-1]), i))
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def _learn(self, spaced: list[str], first: list[str]) -> list[bytes]:
        """Tokens of chunks as 32-bit ids; those that begin with a space can be split as one text."""
        text = "".join(spaced)
        pieces = PIECES.findall(text)
        for chunk in first:
            pieces += PIECES.findall(chunk)
        text += "".join(first)
        data = np.frombuffer(text.encode(), np.uint8)
        piece_end, chunk_end = (np.cumsum(np.fromiter(map(len, x), np.int64, len(x)))
                                for x in (pieces, spaced + first))
        if not text.isascii():  # from places of characters to places of bytes
            first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            piece_end, chunk_end = first_bytes[piece_end], first_bytes[chunk_end]
        words, tokens = self.encode_words(data, np.append(0, piece_end))
        borders = np.searchsorted(words, np.searchsorted(piece_end, chunk_end, "right")) * 4
        flat = tokens.astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *borders[:-1].tolist()], borders.tolist(), strict=True)]

    def _keys(self, text: str) -> list[object]:
        """Keys into the remembered chunks: a 1-tuple for one without its own space, an id for a special token."""
        special = self._special_pattern and self._special_pattern.search(text)
        keys: list[object] = []
        for part in self._special_pattern.split(text) if special else [text]:
            if part in self.special:
                keys.append(self.special[part])
            elif part:
                first, *rest = CHUNKS.split(part)
                if first:
                    keys.append((first,))
                keys += rest
        return keys

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit little-endian integers."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text)
            chars += len(text)
            if chars >= STEP_CHARS:
                yield from self._encode(waiting)
                waiting, chars = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> list[bytes]:
        keys = [self._keys(t) for t in texts]
        needed = set().union(*keys)
        if len(self._known) + len(needed) > REMEMBERED:
            # What is in use again is worth keeping; most of the rest never returns.
            self._known = self._specials() | {k: v for k in needed if (v := self._known.get(k))}
        new = [k for k in needed if k not in self._known]
        if new:
            spaced, first = [k for k in new if isinstance(k, str)], [k for k in new if isinstance(k, tuple)]
            self._known.update(zip(spaced + first, self._learn([" " + k for k in spaced], [k for k, in first]),
                                   strict=True))
        known = self._known.__getitem__
        return [b"".join(map(known, k)) for k in keys]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of tokens, special ones included; broken characters become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")
