"""Text of selected records, read back from the raw lines."""

from pyspark.sql import functions as F

from commitlake.operators import records


def test_text_of_every_record_over_chunk_borders(spark):
    # Made-up log lines; the second record is repeated, and line 6 is missing.
    lines = ["junk", "commit x", "  a ", "commit y", "", "b", None, "c", "commit z"]
    rows = [(1, i, line) for i, line in enumerate(lines) if line is not None]
    frame = spark.createDataFrame(rows + rows[1:3] + [(2, 0, "other")], "log_id bigint, line_no int, line string")
    spans = spark.createDataFrame([(1, 0, 0, 0), (1, 1, 1, 2), (1, 2, 3, 7)],
                                  "log_id bigint, seq int, first_line_no int, last_line_no int")
    for size in (2, 3, 100):
        found = records.record_text(frame, spans, chunk_size=size).collect()
        assert sorted(tuple(r) for r in found) == [(1, 0, "junk"), (1, 1, "commit x\n  a"), (1, 2, "commit y\n\nb\nc")]


def test_few_wanted_records_leave_other_lines_in_place(spark):
    # Made-up lines; the planner takes the spans for many, until it sees how few there are.
    lines = spark.createDataFrame([(1, 1, "commit x"), (1, 2, "a")], "log_id bigint, line_no int, line string")
    spans = spark.range(10 ** 7).filter("id = 1").selectExpr("id log_id", "1 seq", "1 first_line_no", "2 last_line_no")
    plan = records.record_text(lines, spans)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_records_from_telling_lines_equal_those_from_all(spark):
    # Made-up logs: text before the first commit with and without telling lines, a log of such text alone, bad hashes.
    good = "commit " + "a" * 40
    logs = {1: ["junk", "more", good, "Author: A <a@b>", "", "text"], 2: ["Date:   never", "junk", "commit x", "y", good],
            3: ["only", "text"], 4: [good, "Date:   bad", "tail", " "], 5: ["commit ", "z", "commit x"]}
    lines = spark.createDataFrame(
        [(log, "r", i + 3, line) for log, text in logs.items() for i, line in enumerate(text)] * 2,
        "log_id bigint, repo_path string, line_no int, line string").withColumn("delivered_at", F.current_date().cast("timestamp"))
    full, lean = records.parsed_records(lines), records.telling_records(lines)
    for lost in (False, True):
        if lost:
            full, lean = records.drop_last_record(full), records.drop_last_record(lean)
        found = [sorted(map(str, df.select("log_id", "seq", "reason", "hash", "author_name", "first_line_no").collect()))
                       for df in (full, lean)]
        assert found[0] == found[1]
        texts = [sorted(map(str, df.collect())) for df in (
            records.log_quarantine(full), records.quarantine(lines, lean, last_lost=lost))]
        assert texts[0] == texts[1] and texts[0]
