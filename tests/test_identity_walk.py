"""The parallel identity rounds equal a plain sequential walk over the uses."""

import random

import pytest

from commitlake import schemas
from commitlake.operators import identity, load
from commitlake.sources import tables
from tests.conftest import data_dir


def sequential_walk(uses, stored):
    """The load's first-come walk, one use at a time, as plain Python."""
    by_email, by_name = {}, {}
    for pid, name, email in sorted(stored, key=lambda p: p[0]):
        if email:
            by_email.setdefault(email, pid)
        if name is not None:
            by_name.setdefault(name, pid)
    next_id = max([p[0] for p in stored], default=0) + 1
    created, resolved = {}, {}
    for key, name, email in sorted(uses, key=lambda u: u[0]):
        if email and email in by_email:
            resolved[key] = (by_email[email], "email")
        elif name in by_name:
            resolved[key] = (by_name[name], "name")
        else:
            pid, next_id = next_id, next_id + 1
            created[pid] = (name, email)
            if email:
                by_email[email] = pid
            by_name[name] = pid
            resolved[key] = (pid, "created")
    return created, resolved


def _check(uses_df, stored_df):
    res = identity.resolve(uses_df, stored_df, stored_df.sparkSession.createDataFrame(
        [], schemas.COMPANIES))
    uses = [(tuple(r.rank), r.name, r.email) for r in uses_df.collect()]
    stored = [(r.id, r.name, r.email) for r in stored_df.collect()]
    created, resolved = sequential_walk(uses, stored)
    got_created = {r.person_id: (r.name, r.email) for r in res.created.collect()}
    assert got_created == created
    got = {tuple(r.rank): (r.person_id, r.matched_by) for r in res.lookup.collect()}
    assert got == resolved


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_walk_over_real_uses(spark, folder):
    base = data_dir(folder)
    parsed = load.parse_logs(tables.read_log_lines(spark, base))
    uses = identity.log_uses(parsed, identity.canonical_names(identity.good_mentions(parsed)))
    _check(uses, tables.read_table(spark, base, "committers"))


def _uses_frame(spark, pairs):
    rows = [("log", 1, i, 0, (1, 1, i, 0), name, email, None)
            for i, (name, email) in enumerate(pairs)]
    schema = ("source string, log_id bigint, seq bigint, role int, "
              "rank struct<src:int,log_pos:bigint,seq:bigint,role:int>, "
              "name string, email string, company string")
    return spark.createDataFrame(rows, schema)


def test_alias_chain_needs_many_rounds(spark):
    # (n0,e0), (n0,e1), (n1,e1), (n1,e2), ... : every other pair is created.
    pairs = []
    for i in range(12):
        pairs += [(f"n{i}", f"e{i}"), (f"n{i}", f"e{i + 1}")]
    _check(_uses_frame(spark, pairs), spark.createDataFrame([], schemas.COMMITTERS))


def test_random_small_alphabets(spark):
    rng = random.Random(7)
    pairs = [(rng.choice("ABCDE"), rng.choice(["a", "b", "c", "d", None, ""]))
             for _ in range(60)]
    stored = spark.createDataFrame([(5, "C", "x", None), (2, "Z", "b", 1), (2, "Z", "q", 1)],
                                   schemas.COMMITTERS)
    _check(_uses_frame(spark, pairs), stored)
