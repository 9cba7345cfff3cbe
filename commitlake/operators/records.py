"""Cutting delivered logs into commit records, and per-record extraction.

A log is the text of one ``git log --stat`` run (one ``log_id``).  Its rows
arrive unordered and sometimes repeated, so the lines are first made unique
per ``(log_id, line_no)``.  A record starts at every line beginning with
``commit ``; lines before a log's first such line form one leading record.

The lines cross one shuffle, clustered by (log_id, chunk of line numbers),
so a huge log is spread over many tasks.  Within a chunk a window drops
repeated rows and counts record starts; a small per-chunk offset table,
built from map-side aggregates of the raw rows, turns the count into the
record's position in the whole log.  Everything the parser needs is then
classified per line and folded into one row per record by a single
aggregation.  The raw record text is only assembled where it is part of the
result: loads fetch it for quarantined records alone (:func:`record_text`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions import dates, identity, stats, text
from commitlake.operators import ordering
from commitlake.session import stage_table

# Processing order of records: logs by delivery time, then path, then id;
# records by position within their log.
ORDER_COLUMNS = ["delivered_at", "repo_path", "log_id", "seq"]


def processing_rank(prefix: str = "") -> F.Column:
    """A sortable struct giving the processing order of a record."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ORDER_COLUMNS])


def dated_lines(lines: DataFrame) -> DataFrame:
    """Adds ``t``, the line without trailing white space, and the date of ``Date: `` lines."""
    df = lines.withColumn("t", text.rstrip(F.col("line"))).withColumn("is_date", F.col("t").startswith("Date: "))
    date_text = text.lstrip(F.substring(F.col("t"), 6, 1 << 30))
    return (df.withColumn("date_text", F.when(F.col("is_date"), date_text))
              .withColumn("date_parts", F.when(F.col("is_date"), dates.date_fields(F.col("date_text"))))
              .withColumn("date_local", dates.local_time(F.col("date_parts")))
              .withColumn("date", F.when(F.col("is_date"), dates.parse_fields(F.col("date_parts"), F.col("date_local"))))
              .drop("date_parts", "date_local"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Per-line flags and extractions used to build records, for :func:`dated_lines`.

    ``s`` is the line stripped on both sides.  A mention is an ``Author: `` line (after
    stripping) that is neither a ``commit `` nor a ``Date: `` line; summary
    candidates are all other lines.  Intermediate values are materialised
    as columns so each line is trimmed and matched only once.
    """
    df = lines.withColumn("s", text.lstrip(F.col("t")))
    is_start = F.col("t").startswith("commit ")
    is_date = F.col("is_date")
    author_like = F.col("s").startswith("Author: ")
    df = (df.withColumn("is_start", is_start)
            .withColumn("is_mention", ~is_start & ~is_date & author_like)
            .withColumn("is_candidate", ~is_start & ~is_date & ~author_like))
    df = df.withColumn("mention_text",
                       F.when(F.col("is_mention"), F.substring(F.col("s"), 9, 1 << 30)))
    df = df.withColumn("who", F.when(F.col("is_mention"), identity.split_identity(
        F.col("mention_text"), keep_empty_email=True)))
    df = df.withColumn("mention", F.when(F.col("is_mention"), F.struct(
        F.col("line_no").alias("pos_line"), F.col("mention_text").alias("text"),
        F.col("who").alias("who"))))
    # The cheap substring test skips the regular expression on most lines.
    hit = (F.col("is_candidate") & F.col("t").contains(" changed")
           & stats.has_summary(F.col("t")))
    df = (df.withColumn("stats_hit", hit)
            .withColumn("stats", F.when(F.col("stats_hit"), stats.summary_counts(F.col("t")))))
    return df


def unique_lines(log_lines: DataFrame, chunk_size: int = ordering.DEFAULT_CHUNK) -> DataFrame:
    """One row per ``(log_id, line_no)``, clustered by log and line chunk.

    Repeated rows are exact copies, so any copy may be kept.  The copies are
    dropped with a ``lag`` over the same partitioning and order that the
    record numbering uses, so one sort serves both.
    """
    chunked = ordering.add_chunk(log_lines, ["log_id"], "line_no", chunk_size)
    in_chunk = Window.partitionBy("log_id", "_chunk").orderBy("line_no")
    previous = F.lag("line_no").over(in_chunk)
    return (chunked.withColumn("_repeat", F.coalesce(previous == F.col("line_no"), F.lit(False)))
                   .filter(~F.col("_repeat")).drop("_repeat"))


def line_spans(log_lines: DataFrame, chunk_size: int = ordering.DEFAULT_CHUNK) -> DataFrame:
    """One row per log and chunk: its first and last line, first telling line and last record start.

    Stored, it answers all that a load asks about whole logs, with one reading of the lines.
    """
    line_no = F.col("line_no")
    is_start = F.col("line").startswith("commit ") & text.rstrip(F.col("line")).startswith("commit ")
    return log_lines.groupBy(
        "log_id", "repo_path", "delivered_at", F.floor(line_no / F.lit(chunk_size)).alias("_chunk")).agg(
            F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
            F.min(F.when(is_telling(), line_no)).alias("first_telling"),
            F.max(F.when(is_start, line_no)).alias("last_start"))


def chunk_offsets(log_lines: DataFrame, chunk_size: int = ordering.DEFAULT_CHUNK,
                  spans: DataFrame | None = None) -> DataFrame:
    """Per (log_id, chunk): record starts before the chunk, and whether the log
    begins with a leading non-commit record.

    Computed straight from the raw rows with map-side aggregation: every
    chunk contributes one row, and only the (few) ``commit`` lines are
    shuffled, de-duplicated by line number.  The result has one row per
    chunk, far smaller than the lines.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_size))
    rows = log_lines.filter(F.col("log_id").isNotNull() & F.col("line_no").isNotNull())
    if spans is None:
        chunks = rows.groupBy("log_id", chunk.alias("_chunk")).agg(F.min("line_no").alias("_first_line"))
    else:
        chunks = spans.filter(F.col("log_id").isNotNull() & F.col("_chunk").isNotNull()).groupBy("log_id", "_chunk").agg(
            F.min("first_line_no").alias("_first_line"))
    # The raw prefix test is pushed to the Parquet reader; the trimmed test
    # is the exact rule (a bare "commit   " line starts nothing).
    starts = (rows.filter(F.col("line").startswith("commit "))
                  .filter(text.rstrip(F.col("line")).startswith("commit "))
                  .select("log_id", chunk.alias("_chunk"), "line_no").distinct()
                  .groupBy("log_id", "_chunk")
                  .agg(F.count(F.lit(1)).alias("_starts"),
                       F.min("line_no").alias("_first_start")))
    per_chunk = (chunks.join(starts, ["log_id", "_chunk"], "left")
                       .withColumn("_starts", F.coalesce("_starts", F.lit(0))))
    first_chunk = Window.partitionBy("log_id").orderBy("_chunk")
    first_start = F.first("_first_start").over(first_chunk)
    leading = (first_start.isNull() | (first_start > F.first("_first_line").over(first_chunk)))
    return (ordering.chunk_offsets(per_chunk, ["log_id"], "_starts", "_before")
            .withColumn("_leading", leading.cast("int"))
            .select("log_id", "_chunk", "_before", "_leading"))


def is_telling() -> F.Column:
    """Whether hash, date, mentions or change counts can come from a line.

    The tests on the raw line let some others through, which do no harm.
    """
    line = F.col("line")
    return (line.startswith("commit ") | line.startswith("Date: ")
            | line.contains("Author: ") | line.contains(" changed"))


def telling_lines(log_lines: DataFrame, also: F.Column | None = None) -> DataFrame:
    """The telling lines, and those that ``also`` holds for."""
    return log_lines.filter(is_telling() if also is None else is_telling() | also)


def silent_beginnings(spans: DataFrame) -> DataFrame:
    """An empty line in place of each log's first line, unless that is a telling one.

    It stands for text before the first commit, which is a record without telling lines.
    """
    return (spans.groupBy("log_id", "repo_path", "delivered_at")
                 .agg(F.min("first_line_no").alias("line_no"), F.min("first_telling").alias("_telling"))
                 .filter(F.col("_telling").isNull() | (F.col("_telling") > F.col("line_no")))
                 .withColumn("line", F.lit("")).drop("_telling"))


def numbered_lines(log_lines: DataFrame, chunk_size: int = ordering.DEFAULT_CHUNK,
                   telling_only: bool = False, also: F.Column | None = None,
                   beginnings: DataFrame | None = None, spans: DataFrame | None = None) -> DataFrame:
    """Unique, classified lines with the ``seq`` of the record they belong to.

    Lines are clustered by (log_id, chunk) once; within a chunk a running
    count of record starts numbers them, and the small per-chunk offsets
    shift the count to the position within the whole log.  With
    ``telling_only``, message text and file lines stay out of the shuffle, but for
    those that ``also`` holds for.  ``beginnings`` are further lines, which stand for text
    before a log's first commit.  ``spans`` are the stored :func:`line_spans`, if there are any.
    """
    lines = telling_lines(log_lines, also) if telling_only else log_lines
    if beginnings is not None:
        lines = lines.unionByName(beginnings, allowMissingColumns=True)
    base = unique_lines(lines, chunk_size)
    starts = F.col("t").startswith("commit ").cast("int")
    in_chunk = (Window.partitionBy("log_id", "_chunk").orderBy("line_no")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Dates are read ahead of the count and the rest after it: in one go, the generated
    # code is longer than what the JVM compiles.
    local = dated_lines(base).withColumn("_local", F.sum(starts).over(in_chunk))
    seq = F.col("_local") + F.col("_before") + F.col("_leading")
    numbered = (local.join(chunk_offsets(log_lines, chunk_size, spans), ["log_id", "_chunk"])
                     .withColumn("seq", seq.cast("int"))
                     .drop("_local", "_before", "_leading"))
    return classify_lines(numbered)


def _raw_text(lines: DataFrame) -> F.Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "t"))),
                                    lambda x: x["t"]), "\n")


def summarise(lines: DataFrame, with_raw: bool = True, details: F.Column | None = None) -> DataFrame:
    """Fold numbered lines into one row per record.

    Columns: log_id, repo_path, delivered_at, seq, first_line, n_lines,
    [raw,] date_text, date (struct dt/offset_minutes/ok), dates_ok, stats
    (struct files/inserts/deletes), has_summary, mentions (array of structs
    in line order), mentions_ok.  Without ``raw`` only small per-record
    values cross the shuffle.  ``details`` adds a column of that name: a list of its
    values on the record's lines, NULLs left out.
    """
    date_order = F.when(F.col("is_date"), F.col("line_no"))
    stats_order = F.when(F.col("stats_hit"), F.col("line_no"))
    measures = [
        F.first("repo_path").alias("repo_path"),
        F.first("delivered_at").alias("delivered_at"),
        F.min_by("t", "line_no").alias("first_line"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.max_by("date_text", date_order).alias("date_text"),
        F.max_by("date", date_order).alias("date"),
        F.bool_and(F.when(F.col("is_date"), F.col("date.ok"))).alias("_dates_ok"),
        F.max_by("stats", stats_order).alias("stats"),
        F.bool_or("stats_hit").alias("has_summary"),
        F.collect_list("mention").alias("_mentions"),
        F.bool_and(F.when(F.col("is_mention"), F.col("mention.who.ok"))).alias("_mentions_ok"),
    ]
    if with_raw:
        measures.append(_raw_text(lines).alias("raw"))
    if details is not None:
        measures.append(F.collect_list(details).alias("details"))
    agg = lines.groupBy("log_id", "seq").agg(*measures)
    return (agg.withColumn("dates_ok", F.coalesce("_dates_ok", F.lit(True)))
               .withColumn("mentions", F.array_sort("_mentions"))
               .withColumn("mentions_ok", F.coalesce("_mentions_ok", F.lit(True)))
               .drop("_dates_ok", "_mentions", "_mentions_ok"))


def records(log_lines: DataFrame, chunk_size: int = ordering.DEFAULT_CHUNK) -> DataFrame:
    """One row per record with its raw text (see :func:`summarise`)."""
    return summarise(numbered_lines(log_lines, chunk_size), with_raw=True)


def record_text(log_lines: DataFrame, spans: DataFrame,
                chunk_size: int = ordering.DEFAULT_CHUNK) -> DataFrame:
    """Raw text of selected records, read back from the raw lines.

    ``spans`` holds log_id, seq, first_line_no and last_line_no of the
    records wanted (typically the few quarantined ones).  Only chunks that
    hold such records are shuffled.  There, each line takes the last span
    that begins at or before it, so lines and spans are never paired.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_size))
    # Stored, so that the planner knows how few chunks there are and need not move the other lines.
    starts = stage_table(spans.withColumn("_chunk", F.explode(F.sequence(
        F.floor(F.col("first_line_no") / F.lit(chunk_size)),
        F.floor(F.col("last_line_no") / F.lit(chunk_size))))).select(
            "log_id", "_chunk",
            F.greatest(F.col("first_line_no"), F.col("_chunk") * chunk_size).alias("line_no"),
            F.struct("seq", "last_line_no").alias("_span")), "record-spans")
    lines = (log_lines.filter(F.col("log_id").isNotNull() & F.col("line_no").isNotNull())
                      .select("log_id", "line_no", "line", chunk.alias("_chunk"),
                              F.lit(True).alias("_is_line"))
                      .join(starts.select("log_id", "_chunk").distinct(), ["log_id", "_chunk"],
                            "left_semi"))
    so_far = (Window.partitionBy("log_id", "_chunk").orderBy("line_no", F.col("_span").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hits = (lines.unionByName(starts, allowMissingColumns=True)
                 .withColumn("_span", F.last("_span", ignorenulls=True).over(so_far))
                 .filter(F.col("_is_line") & (F.col("line_no") <= F.col("_span.last_line_no")))
                 .select("log_id", "_span.seq", "line_no", text.rstrip(F.col("line")).alias("t")))
    # Repeated rows are exact copies, so distinct (line_no, t) pairs drop them.
    return hits.groupBy("log_id", "seq").agg(F.array_join(F.transform(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("line_no", "t")))),
        lambda x: x["t"]), "\n").alias("raw"))


def log_records(recs: DataFrame) -> DataFrame:
    """The public shape of a record."""
    return recs.select("log_id", "repo_path", "delivered_at", "seq", "first_line",
                       "n_lines", "raw")


HASH_PATTERN = "\\A([0-9a-f]{40}|[0-9a-f]{64})\\z"


def with_hash(recs: DataFrame) -> DataFrame:
    """Adds ``hash``, ``valid`` and ``decorated`` from the first line."""
    first = F.col("first_line")
    starts = first.startswith("commit ")
    rest = F.substring(first, 8, 1 << 30)
    h = F.when(starts, F.substring_index(rest, " ", 1))
    return (recs.withColumn("hash", h)
                .withColumn("valid", F.coalesce(h.rlike(HASH_PATTERN), F.lit(False)))
                .withColumn("decorated", F.coalesce(F.length(first) > F.length(h) + 7,
                                                    F.lit(False))))


def with_roles(recs: DataFrame, keep_empty_email: bool = False) -> DataFrame:
    """Adds author and reviewer names and mails from the record's mentions.

    The last mention is the author; with two or more, the first is the
    reviewer.  Mentions in between get no role.
    """
    def mail(m):
        email = m["who"]["email"]
        return email if keep_empty_email else F.when(email != "", email)

    last = F.try_element_at("mentions", F.lit(-1))
    first = F.when(F.size("mentions") >= 2, F.try_element_at("mentions", F.lit(1)))
    return (recs.withColumn("author_name", last["who"]["name"])
                .withColumn("author_email", mail(last))
                .withColumn("reviewer_name", first["who"]["name"])
                .withColumn("reviewer_email", mail(first)))


def with_quarantine_reason(recs: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a good record, else the first failing check."""
    reason = (F.when(~F.col("first_line").startswith("commit "), F.lit("leading_text"))
               .when(~F.col("valid"), F.lit("bad_hash"))
               .when(~F.col("dates_ok"), F.lit("bad_date"))
               .when(~F.col("mentions_ok"), F.lit("bad_author")))
    return recs.withColumn("reason", reason)


def _derive(recs: DataFrame, keep_empty_email: bool) -> DataFrame:
    recs = with_quarantine_reason(with_roles(with_hash(recs), keep_empty_email))
    ok = F.col("dates_ok")
    return (recs.withColumn("dt", F.when(ok, F.col("date.dt")))
                .withColumn("offset_minutes", F.when(ok, F.col("date.offset_minutes")))
                .withColumn("files", F.col("stats.files"))
                .withColumn("inserts", F.col("stats.inserts"))
                .withColumn("deletes", F.col("stats.deletes"))
                .withColumn("has_summary", F.coalesce("has_summary", F.lit(False))))


def parsed_records(log_lines: DataFrame, keep_empty_email: bool = False,
                   chunk_size: int = ordering.DEFAULT_CHUNK, with_raw: bool = True) -> DataFrame:
    """All records with hash, roles, date, change counts and quarantine reason.

    Without ``with_raw`` the text of records never crosses a shuffle; use
    :func:`record_text` to fetch it for the few records that need it.
    """
    recs = summarise(numbered_lines(log_lines, chunk_size), with_raw=with_raw)
    if not with_raw:
        recs = recs.withColumn("raw", F.lit(None).cast("string"))
    return _derive(recs, keep_empty_email)


def telling_records(log_lines: DataFrame, keep_empty_email: bool = False, spans: DataFrame | None = None) -> DataFrame:
    """As :func:`parsed_records`, from telling lines alone.

    What only the other lines know is left out: text, first line, number of lines and end.
    """
    beginnings = silent_beginnings(line_spans(log_lines) if spans is None else spans)
    lines = numbered_lines(log_lines, telling_only=True, beginnings=beginnings, spans=spans)
    return _derive(summarise(lines, with_raw=False), keep_empty_email).drop("first_line", "n_lines", "last_line_no")


PARSED_COLUMNS = ["log_id", "seq", "repo_path", "delivered_at", "hash", "author_name",
                  "author_email", "reviewer_name", "reviewer_email", "dt", "files",
                  "inserts", "deletes"]


def parse_commits(parsed: DataFrame) -> DataFrame:
    """Good records as typed commit rows."""
    return parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def good_commits(log_lines: DataFrame, lose_last: bool = False) -> DataFrame:
    """Good records as commit rows, from the lines that matter for them alone.

    ``lose_last`` leaves out each log's last record.
    """
    parsed = _derive(summarise(numbered_lines(log_lines, telling_only=True), with_raw=False), False)
    return parse_commits(drop_last_record(parsed) if lose_last else parsed)


def detailed_commits(log_lines: DataFrame, lines: F.Column, details: F.Column) -> DataFrame:
    """Good records with ``details`` of the lines that ``lines`` lets through.

    ``lines`` is a test on the raw ``line``; ``details`` is NULL or a value for each line,
    from ``t`` and ``s``, the line without white space at its end and at both ends.
    Of several records of one hash in a repository, the last in processing order counts.
    """
    parsed = _derive(summarise(numbered_lines(log_lines, telling_only=True, also=lines), with_raw=False,
                               details=details), False)
    good = parsed.filter(F.col("reason").isNull())
    kept = F.max_by(F.struct("author_name", "author_email", "dt", "details"), processing_rank())
    return good.groupBy("repo_path", "hash").agg(kept.alias("_kept")).select("repo_path", "hash", "_kept.*")


def log_quarantine(parsed: DataFrame) -> DataFrame:
    """Bad records with their raw text and one reason each."""
    return (parsed.filter(F.col("reason").isNotNull())
                  .select("log_id", "seq", "repo_path", "reason", "raw"))


def quarantine(log_lines: DataFrame, parsed: DataFrame, last_lost: bool = False,
               spans: DataFrame | None = None) -> DataFrame:
    """Bad records of :func:`telling_records`, a stored table, with their text.

    A record ends before the next one starts, the last one with its log.  ``last_lost`` says
    that ``parsed`` lacks each log's last record.  ``spans`` are the stored :func:`line_spans`.
    """
    bad = parsed.filter(F.col("reason").isNotNull()).select(
        "log_id", "seq", "repo_path", "reason", "first_line_no")
    following = parsed.select("log_id", (F.col("seq") - 1).alias("seq"), (F.col("first_line_no") - 1).alias("_until"))
    spans = line_spans(log_lines) if spans is None else spans
    end = F.max("last_start") - 1 if last_lost else F.max("last_line_no")
    wanted = (bad.join(following, ["log_id", "seq"], "left")
                 .join(spans.groupBy("log_id").agg(end.alias("_end")), "log_id")
                 .select("log_id", "seq", "first_line_no", F.coalesce("_until", "_end").alias("last_line_no")))
    return (bad.join(record_text(log_lines, wanted), ["log_id", "seq"], "left")
               .select("log_id", "seq", "repo_path", "reason", "raw"))


def drop_last_record(parsed: DataFrame) -> DataFrame:
    """Drops each log's highest-seq record, as the replaced single-machine loader lost it.

    The maximum is an aggregate per log joined back, not a window, so a
    very large log is not gathered into one task.
    """
    last = parsed.groupBy("log_id").agg(F.max("seq").alias("_last_seq"))
    return (parsed.join(last, "log_id")
                  .filter(F.col("seq") < F.col("_last_seq"))
                  .drop("_last_seq"))
