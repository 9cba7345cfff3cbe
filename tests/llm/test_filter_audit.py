"""The filter audit against filters applied one after the other, on made-up documents."""

import itertools
import random
import re

from commitlake.llm import filter_audit


def documents():
    random.seed(3)
    rows = [(1, None, None), (2, "", "b"), (3, "", ""), (None, "", "b"), (4, "A" * 5000, "b")]
    for i in range(10, 90):
        words = [random.choice(["x", "Yes", f"w{random.randrange(400)}", "日本"]) for _ in range(random.choice([3, 150, 260]))]
        if random.random() < 0.3:
            words = [f"w{j}" for j in range(230)] + words[:9]
        rows.append((i, random.choice([" ", "\n\t"]).join(words) + random.choice(["", "", " $5"]), random.choice("ab")))
    return rows + [(i + 100, text, random.choice("ab")) for i, text, _ in rows[5:60:2]]


def audited(rows, labels):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    failed = {}
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i != first[text]}
        failed.setdefault(part or "", []).append((fails, *labels.get(i, (0, 0))))
    for part, docs in failed.items():
        steps, shares = [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                shares[name] += len(gone)
                steps.append((part, "".join(order), step, name, len(left), len(gone),
                              sum(d[0][name] for d in docs) - len(gone),
                              sum(d[0][name] and sum(d[0].values()) == 1 for d in docs),
                              sum(d[1] for d in gone), sum(d[2] for d in gone)))
        yield from ((*s, shares[s[3]]) for s in steps)


def test_every_order(spark, scratch):
    rows = documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i, _, _ in rows if i is not None and i % 3}
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3).write.parquet(
        f"{scratch}/documents.parquet")
    marked = [(i, *m) for i, m in labels.items()]
    spark.createDataFrame(marked + marked[:4] + [(None, 1, 1), (-5, None, None)], "doc_id bigint, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    found = filter_audit.document_filters(spark, scratch)
    assert sorted(map(tuple, found.collect())) == sorted(audited(rows, labels))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failure_counts(docs, labels)).isEmpty()
