"""The manifest against a plain Merkle tree, on made-up rows that include odd ones."""

import hashlib
import zlib

import pytest

from commitlake.llm import manifest

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars int, part string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root and, for each leaf, the (before, after) steps to it."""
    ways, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 2 * 2:place // 2 * 2 + 2]
            ways[i].append(("".join(run[:place % 2]), "".join(run[place % 2 + 1:])))
        at = [place // 2 for place in at]
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def expected(rows):
    parts = {}
    for i, text, source, lang, n, _ in rows:
        leaf = row_digest(i, source, lang, n, text)
        altered = i is not None and zlib.crc32(str(i).encode()) % 7 == 0 and n is not None
        parts.setdefault(lang, []).append((i is not None, i or 0, leaf, i,
                                           row_digest(i, source, lang, n + 1, text) if altered else leaf))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: (sorted(parts[p]), *tree([leaf[2] for leaf in sorted(parts[p])])) for p in names}
    root, tops = tree([trees[p][1] for p in names])
    for name, top in zip(names, tops):
        leaves, subroot, ways = trees[name]
        for (_, _, leaf, i, claimed), way in zip(leaves, ways):
            for before, after in way + top:
                claimed = digest(before, claimed, after)
            yield i, leaf, subroot, root, digest(*[b + a for b, a in way + top]), claimed, claimed == root


ODD = [(i, "x" * i, f"s{i % 3}", ["en", None, "", "漢", "de"][i % 5], None if i % 4 == 0 else i, "own") for i in range(60)]
ODD += [(7, "again", None, "en", 1, "own"), (7, "again", None, "en", 1, "own"), (None, None, None, None, None, None)]
LARGE = [(i, str(i), "s", "en" if i % 9 else "de", i, "own") for i in range(9001)]


@pytest.mark.parametrize("rows", [ODD, LARGE, [(1, None, None, None, None, None)], []])
def test_every_leaf_and_proof(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = manifest.document_manifest(spark, scratch)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows) if rows else [], key=str)
