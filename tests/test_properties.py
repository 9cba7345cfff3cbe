"""Results do not depend on chunk size, partitioning or the session time zone."""

import pytest

from commitlake.operators import records, roster
from commitlake.sources import tables
from tests import golden
from tests.compare import normalise
from tests.conftest import data_dir


def rows(df):
    return normalise(df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_record_numbering_across_chunks(spark, folder):
    """Tiny chunks force every log across many chunk boundaries."""
    log_lines = tables.read_log_lines(spark, data_dir(folder))
    cols = ["log_id", "seq", "first_line", "n_lines", "raw", "hash", "reason", "dt", "files",
            "inserts", "deletes", "author_name", "author_email", "reviewer_name"]
    whole = records.parsed_records(log_lines).select(*cols)
    chunked = records.parsed_records(log_lines, chunk_size=7).select(*cols)
    assert rows(chunked) == rows(whole)


def test_record_text_across_chunks(spark):
    log_lines = tables.read_log_lines(spark, data_dir("odd"))
    parsed = records.parsed_records(log_lines)
    spans = parsed.select("log_id", "seq", "first_line_no", "last_line_no")
    fetched = records.record_text(log_lines, spans, chunk_size=5)
    assert rows(fetched) == rows(parsed.select("log_id", "seq", "raw"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_roster_across_chunks(spark, folder):
    lines = tables.read_roster_lines(spark, data_dir(folder))
    assert rows(roster.roster_rows(lines, chunk_size=3)) == rows(roster.roster_rows(lines))


def test_partition_count_does_not_matter(spark):
    log_lines = tables.read_log_lines(spark, data_dir("sf0.001"))
    spread = log_lines.repartition(23)
    single = log_lines.coalesce(1)
    cols = ["log_id", "seq", "raw", "reason"]
    assert (rows(records.parsed_records(spread).select(*cols))
            == rows(records.parsed_records(single).select(*cols)))


def test_dates_do_not_depend_on_session_time_zone(spark):
    log_lines, _ = golden.frames(spark)
    before = rows(records.parsed_records(log_lines).select("seq", "dt", "offset_minutes"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = rows(records.parsed_records(log_lines).select("seq", "dt", "offset_minutes"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
