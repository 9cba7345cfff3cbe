"""Parsing the headerless roster CSV from its physical lines.

The roster arrives as one row per physical line.  Only a quote at the start of
a field opens a quoted one, so a line leaves a field open depending on its text
and on whether it began inside one.  Most lines end the same way in either case;
from the last such line on, it suffices to count the lines that turn the state
over.  All counts are chunked running sums, so the file is never gathered into
one task.  Fields are then split with one regular
expression per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators import ordering

# One field after a separator: a quoted field (with doubled quotes inside)
# or a run of characters up to the next comma.  What follows a closing quote
# belongs to the field.
QUOTED = '"(?:[^"]++|"")*+"'
FIELD_PATTERN = f',({QUOTED}[^,]*+|[^,]*+)'
# A text whose last field is quoted and not closed.
OPEN_PATTERN = f'^(?:(?:{QUOTED}[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+$'


def _unquote(field):
    quoted = field.rlike(f"^{QUOTED}")
    closed = F.regexp_extract(field, f"(?s)^({QUOTED})(.*)$", 1)
    inner = F.replace(F.substring(closed, F.lit(2), F.length(closed) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, F.concat(inner, F.substring(field, F.length(closed) + 1, F.length(field)))).otherwise(field)


def _open_lines(roster_lines: DataFrame, chunk_size: int) -> DataFrame:
    """Adds ``_open``: 1 where a quoted field goes on in the next line."""
    line = F.coalesce("line", F.lit(""))
    after = roster_lines.withColumn("_outside", line.rlike(OPEN_PATTERN).cast("int")).withColumn(
        "_inside", F.concat(F.lit('"'), line).rlike(OPEN_PATTERN).cast("int"))
    sure = F.col("_outside") == F.col("_inside")
    after = ordering.running_sum(after, [], "line_no", sure.cast("int"), "_sure", chunk_size)
    after = ordering.running_sum(after, [], "line_no", (F.col("_outside") > F.col("_inside")).cast("int"),
                                 "_turns", chunk_size)
    start = after.filter(sure).select("_sure", F.col("_outside").alias("_start"), F.col("_turns").alias("_before"))
    state = F.coalesce("_start", F.lit(0)) + F.col("_turns") - F.coalesce("_before", F.lit(0))
    return after.join(start, "_sure", "left").select(*roster_lines.columns, (state % 2).alias("_open"))


def roster_records(roster_lines: DataFrame,
                   chunk_size: int = ordering.DEFAULT_CHUNK) -> DataFrame:
    """One row per CSV record: row_no, line_no of its first line, text."""
    counted = _open_lines(roster_lines, chunk_size)
    numbered = ordering.running_sum(counted.withColumn("_end", 1 - F.col("_open")), [], "line_no", "_end",
                                    "_ends", chunk_size)
    record = F.col("_ends") - F.col("_end") + 1
    return (numbered.groupBy(record.alias("row_no"))
                    .agg(F.min("line_no").alias("line_no"),
                         F.array_join(F.transform(F.array_sort(F.collect_list(
                             F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
                          .alias("text")))


def roster_rows(roster_lines: DataFrame, chunk_size: int = ordering.DEFAULT_CHUNK) -> DataFrame:
    """Company, name and email of every record, NULL when missing.

    An empty field, quoted or not, is ``''``; a blank line has no fields.
    """
    recs = roster_records(roster_lines, chunk_size)
    fields = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("text")),
                                         F.lit(FIELD_PATTERN), 1), _unquote))
    return (recs.withColumn("_fields", fields)
                .select(F.col("row_no").cast("bigint").alias("row_no"), "line_no",
                        F.try_element_at("_fields", F.lit(1)).alias("company"),
                        F.try_element_at("_fields", F.lit(2)).alias("name"),
                        F.try_element_at("_fields", F.lit(3)).alias("email"),
                        F.size("_fields").cast("int").alias("n_fields"),
                        "text"))


def with_roster_reason(rows: DataFrame) -> DataFrame:
    """Adds ``reason``: blank, too_few_fields, no_name, or NULL for a good row."""
    reason = (F.when(F.col("n_fields") == 0, F.lit("blank"))
               .when(F.col("n_fields") == 1, F.lit("too_few_fields"))
               .when(F.col("name") == "", F.lit("no_name")))
    return rows.withColumn("reason", reason)


def roster_quarantine(rows: DataFrame) -> DataFrame:
    return (with_roster_reason(rows).filter(F.col("reason").isNotNull())
            .select("row_no", "line_no", "reason", "text"))


def good_roster_rows(rows: DataFrame, keep_empty_email: bool = False) -> DataFrame:
    """Good rows ready to load: empty company becomes ``Other``, empty email NULL."""
    email = F.col("email") if keep_empty_email else F.when(F.col("email") != "", F.col("email"))
    company = F.when(F.coalesce(F.col("company"), F.lit("")) == "", F.lit("Other")) \
               .otherwise(F.col("company"))
    return (with_roster_reason(rows).filter(F.col("reason").isNull())
            .select("row_no", "line_no", "name", email.alias("email"), company.alias("company")))
