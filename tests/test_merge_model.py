"""The merge equals a plain Python replay of the facts in processing order."""

import pytest

from commitlake.operators import merge
from commitlake.plans import loading
from commitlake.sources import tables
from tests.compare import normalise
from tests.conftest import data_dir

VALUES = ["author_id", "reviewer_id", "dt", "files", "inserts", "deletes"]


def replay(stored_rows, fact_rows):
    touched = {}
    for f in sorted(fact_rows, key=lambda r: (r.delivered_at, r.repo_path, r.log_id, r.seq)):
        touched[(f.repo_id, f.hash)] = tuple(getattr(f, c) for c in VALUES)
    kept = [tuple(r) for r in stored_rows if (r.repo_id, r.hash) not in touched]
    return kept + [k + v for k, v in touched.items()], touched


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_and_changes(spark, folder):
    base = data_dir(folder)
    facts = loading.refresh(spark, base).facts
    stored = tables.read_table(spark, base, "commits")
    stored_rows, fact_rows = stored.collect(), facts.collect()
    want, touched = replay(stored_rows, fact_rows)
    assert normalise(merge.commit_upsert(stored, facts).collect()) == normalise(want)

    changes = {(r.repo_id, r.hash): (r.change, r.old_rows, r.deliveries)
               for r in merge.upsert_changes(stored, facts).collect()}
    deliveries = {}
    for f in fact_rows:
        deliveries[(f.repo_id, f.hash)] = deliveries.get((f.repo_id, f.hash), 0) + 1
    expected = {}
    for key, final in touched.items():
        old = [tuple(getattr(r, c) for c in VALUES) for r in stored_rows
               if (r.repo_id, r.hash) == key]
        if not old:
            change = "insert"
        elif len(old) > 1 or any(o != final for o in old):
            change = "update"
        else:
            change = "same"
        expected[key] = (change, len(old), deliveries[key])
    assert changes == expected
