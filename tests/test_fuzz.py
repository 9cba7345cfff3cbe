"""Generated inputs: roster parsing and identity resolution against plain models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commitlake import schemas
from commitlake.operators import identity, roster
from tests.test_identity_walk import _uses_frame, sequential_walk
from tests.test_roster import python_rows

FEW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up roster fields: commas, quotes, spaces and line breaks inside values.
field = st.text(alphabet='ab ,"\n', max_size=6)


def csv_line(fields):
    out = []
    for f in fields:
        if any(ch in f for ch in ',"\n') or f == "":
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


@FEW
@given(st.lists(st.lists(field, min_size=0, max_size=5), min_size=1, max_size=12))
def test_roster_rows_match_csv_module(spark, records):
    text = "\n".join(csv_line(r) if r else "" for r in records)
    lines = text.split("\n")
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                               schemas.ROSTER_LINES)
    got = [(r.company, r.name, r.email, r.n_fields)
           for r in roster.roster_rows(df, chunk_size=2).orderBy("row_no").collect()]
    assert got == python_rows(lines)


names = st.sampled_from(["A", "B", "C", "D"])
mails = st.sampled_from(["a", "b", "c", "", None])


@FEW
@given(st.lists(st.tuples(names, mails), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(1, 5), names, mails), max_size=4))
def test_resolution_matches_the_walk(spark, pairs, stored):
    stored_df = spark.createDataFrame([(i, n, m, None) for i, n, m in stored], schemas.COMMITTERS)
    uses = _uses_frame(spark, pairs)
    res = identity.resolve(uses, stored_df, spark.createDataFrame([], schemas.COMPANIES))
    created, resolved = sequential_walk([(tuple(r.rank), r.name, r.email) for r in uses.collect()],
                                        [(i, n, m) for i, n, m in stored])
    assert {r.person_id: (r.name, r.email) for r in res.created.collect()} == created
    assert {tuple(r.rank): (r.person_id, r.matched_by) for r in res.lookup.collect()} == resolved
