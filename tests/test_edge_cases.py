"""Edge cases of parsing, identity resolution and merging, on made-up logs."""

import datetime as dt

from commitlake import schemas
from commitlake.operators import load, records, reports
from commitlake.sources import tables
from tests.logs import commit, log_frame, roster_frame


def run(spark, logs, roster=None, compat=False, start=None):
    roster_df = roster_frame(spark, roster) if roster is not None else None
    return load.load(log_frame(spark, logs), roster_df, start or tables.empty_warehouse(spark),
                     compat=compat)


def people(result):
    return sorted((r.name, r.email) for r in result.warehouse.committers.collect())


def test_one_commit_log_is_kept_but_lost_in_compat(spark):
    logs = [(1, "/r", 1, [commit("a", "A <a@x>", stat="1 file changed, 1 insertion(+)")])]
    assert run(spark, logs).warehouse.commits.count() == 1
    assert run(spark, logs, compat=True).warehouse.commits.count() == 0


def test_empty_mails_are_separate_people_unless_compat(spark):
    logs = [(1, "/r", 1, [commit("a", "A <>"), commit("b", "B <>"), commit("c", "C <c@x>")])]
    assert people(run(spark, logs)) == [("A", None), ("B", None), ("C", "c@x")]
    # compat drops the last record and lets '' collapse both into A.
    compat = run(spark, logs, compat=True)
    assert people(compat) == [("A", "")]


def test_message_authors_pick_author_and_reviewer(spark):
    logs = [(1, "/r", 1, [commit("a", "A <a@x>", body=["Author: B <b@x>", "Author: C <c@x>"]),
                          commit("f", "Z <z@x>")])]
    result = run(spark, logs)
    assert people(result) == [("A", "a@x"), ("C", "c@x"), ("Z", "z@x")]
    row = result.facts.filter("hash like 'a%'").first()
    ids = {r.id: r.name for r in result.warehouse.committers.collect()}
    assert (ids[row.author_id], ids[row.reviewer_id]) == ("C", "A")


def test_summary_edge_cases(spark):
    logs = [(1, "/r", 1, [
        commit("a", "A <a@x>", stat="1 file changed, 0 insertions(+), 0 deletions(-)"),
        commit("b", "A <a@x>", body=["Merge: the docs say 3 files changed"]),
        commit("c", "A <a@x>", body=["9 files changed, 9 deletions(-)"],
               stat="1 file changed, 5 insertions(+)"),
        commit("d", "A <a@x>", stat="99999999999 files changed, 2 insertions(+)"),
    ])]
    parsed = records.parsed_records(log_frame(spark, logs))
    got = {r.hash[0]: (r.files, r.inserts, r.deletes) for r in parsed.collect()}
    assert got == {"a": (1, 0, 0), "b": (3, None, None), "c": (1, 5, None), "d": (None, 2, None)}


def test_identity_is_first_come_and_not_transitive(spark):
    logs = [
        (1, "/r1", 1, [commit("a", "A <a@x>"), commit("b", "A <b@x>")]),
        (2, "/r2", 2, [commit("c", "B <b@x>")]),
        (3, "/r3", 3, [commit("d", "A <b@x>")]),
    ]
    # Log order is newest first, so within /r1 the use order is a, then b.
    result = run(spark, logs)
    ids = {r.id: r.name for r in result.warehouse.committers.collect()}
    got = {r.hash[0]: ids[r.author_id] for r in result.facts.collect()}
    assert got == {"a": "A", "b": "A", "c": "B", "d": "B"}


def test_first_seen_name_merges_within_a_log(spark):
    logs = [(1, "/r", 1, [commit("a", "A <a@x>"), commit("b", "A <b@x>"), commit("c", "B <b@x>")])]
    assert people(run(spark, logs)) == [("A", "a@x")]


def test_bad_records_are_quarantined(spark):
    logs = [(1, "/r", 1, [["junk before the first commit"],
                          commit("a", "A<a@x>"),
                          commit("b", "B <b@x>", date="Tue Feb 30 10:00:00 2020 +0000"),
                          commit("c", "C <c@x>", date="Tue Mar 3 10:00:00 2020 +2500"),
                          commit("d", "D <d@x>", date="Tue Mar 3 10:00:00 2020 +1900"),
                          ["commit 12345"],
                          commit("e", "E <e@x>")])]
    parsed = records.parsed_records(log_frame(spark, logs))
    reasons = sorted((r.seq, r.reason) for r in parsed.collect())
    assert reasons == [(1, "leading_text"), (2, "bad_author"), (3, "bad_date"), (4, "bad_date"),
                       (5, None), (6, "bad_hash"), (7, None)]
    d = parsed.filter("seq = 5").first()
    assert d.dt == dt.datetime(2020, 3, 2, 15, 0) and d.offset_minutes == 1140


def test_two_people_on_one_line_and_names_that_look_like_mails(spark):
    logs = [(1, "/r", 1, [commit("a", "A <a@x>, B <b@x>"), commit("b", "root <x@x>"),
                          commit("c", "B <root>")])]
    assert people(run(spark, logs)) == [("A", "a@x>, B"), ("B", "root"), ("root", "x@x")]


def test_roster_never_changes_stored_people(spark):
    start = tables.Warehouse(
        committers=spark.createDataFrame([(7, "Ada", "ada@x", 1)], schemas.COMMITTERS),
        companies=spark.createDataFrame([(1, "Acme")], schemas.COMPANIES),
        repositories=spark.createDataFrame([], schemas.REPOSITORIES),
        commits=spark.createDataFrame([], schemas.COMMITS))
    result = run(spark, [], roster=["Initech,Ada,ada@x", ",Bo,", "Globex,,z@x"], start=start)
    rows = sorted((r.id, r.name, r.email, r.company_id)
                  for r in result.warehouse.committers.collect())
    assert rows == [(7, "Ada", "ada@x", 1), (8, "Bo", None, 2)]
    companies = sorted((r.id, r.name) for r in result.warehouse.companies.collect())
    assert companies == [(1, "Acme"), (2, "Other")]


def test_hashes_repeat_across_repositories_and_deliveries(spark):
    first = [(1, "/r1", 1, [commit("a", "A <a@x>", stat="1 file changed, 3 insertions(+)"),
                            commit("f", "A <a@x>")]),
             (2, "/r2", 1, [commit("a", "A <a@x>", stat="1 file changed, 3 insertions(+)"),
                            commit("f", "A <a@x>")])]
    again = [(3, "/r1", 2, [commit("a", "A <a@x>"), commit("f", "A <a@x>")])]
    result = run(spark, first + again)
    rows = sorted((r.repo_id, r.hash[0], r.files, r.inserts)
                  for r in result.warehouse.commits.collect())
    assert rows == [(1, "a", None, None), (1, "f", None, None), (2, "a", 1, 3), (2, "f", None, None)]


def test_records_without_author_or_date_count_in_sums_only(spark):
    logs = [(1, "/r", 1, [commit("a", None, date=None, stat="1 file changed, 4 insertions(+)"),
                          commit("b", "A <a@x>", stat="2 files changed, 1 insertion(+)")])]
    wh = run(spark, logs).warehouse
    got = sorted(((r.year or 0), r.total_inserts, r.commits)
                 for r in reports.repo_velocity(wh).collect())
    assert got == [(0, 4, 0), (2020, 1, 1)]
