"""DuckDB reference SQL for the log-parsing jobs, used by the tests.

The SQL restates each job's rules directly over the raw ``log_lines``
table (one window per log, plain string functions), so it shares no code
with the Spark plans it checks.
"""

from commitlake.functions.text import WHITESPACE_CHARS

# The white-space set as a DuckDB string expression.
_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)

_SUMMARY = (r" *([0-9]+) files? changed,?( *([0-9]+) insertions?\(\+\))?,?"
            r"( *([0-9]+) deletions?\(-\))?")
_DATE = (r"^([A-Za-z]{3})\s+([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{2}):([0-9]{2}):([0-9]{2})"
         r"\s+([0-9]{4})\s+([+-])([0-9]{2})([0-9]{2})$")

_LINES = f"""
u AS (
  SELECT log_id, line_no, any_value(repo_path) AS repo_path,
         any_value(delivered_at) AS delivered_at, rtrim(any_value(line), {_WS}) AS t
  FROM log_lines GROUP BY log_id, line_no
), n AS (
  SELECT *, starts_with(t, 'commit ') AS is_start,
         sum(CASE WHEN starts_with(t, 'commit ') THEN 1 ELSE 0 END)
           OVER (PARTITION BY log_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS cs,
         first_value(starts_with(t, 'commit '))
           OVER (PARTITION BY log_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS first_start
  FROM u
), c AS (
  SELECT *, CAST(cs + CASE WHEN first_start THEN 0 ELSE 1 END AS INTEGER) AS seq,
         starts_with(t, 'Date: ') AS is_date, ltrim(t, {_WS}) AS s
  FROM n
), lines AS (
  SELECT *, NOT is_start AND NOT is_date AND starts_with(s, 'Author: ') AS is_mention,
         NOT is_start AND NOT is_date AND NOT starts_with(s, 'Author: ') AS is_cand
  FROM c
)"""

_RECORDS = _LINES + """, rec AS (
  SELECT log_id, seq, any_value(repo_path) AS repo_path, any_value(delivered_at) AS delivered_at,
         arg_min(t, line_no) AS first_line, CAST(count(*) AS INTEGER) AS n_lines,
         string_agg(t, chr(10) ORDER BY line_no) AS raw
  FROM lines GROUP BY log_id, seq
), hashes AS (
  SELECT log_id, seq, h AS hash,
         coalesce(regexp_full_match(h, '[0-9a-f]{40}|[0-9a-f]{64}'), false) AS valid,
         coalesce(length(first_line) > length(h) + 7, false) AS decorated
  FROM (SELECT *, CASE WHEN starts_with(first_line, 'commit ')
                       THEN split_part(substr(first_line, 8), ' ', 1) END AS h FROM rec)
), date_lines AS (
  SELECT log_id, seq, line_no, date_text, f,
         CASE lower(f.mo) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
           WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
           WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS mon
  FROM (SELECT log_id, seq, line_no, ltrim(substr(t, 6), """ + _WS + """) AS date_text FROM lines
        WHERE is_date) d,
       LATERAL (SELECT regexp_extract(d.date_text, '""" + _DATE + """',
                ['wd', 'mo', 'd', 'hh', 'mi', 'ss', 'y', 'sg', 'oh', 'om']) AS f)
), date_vals AS (
  SELECT *, try_cast(f.y || '-' || lpad(CAST(mon AS VARCHAR), 2, '0') || '-'
                     || lpad(f.d, 2, '0') || ' ' || f.hh || ':' || f.mi || ':' || f.ss
                     AS TIMESTAMP) AS local_ts,
         (CASE WHEN f.sg = '-' THEN -1 ELSE 1 END)
           * (try_cast(f.oh AS INTEGER) * 60 + try_cast(f.om AS INTEGER)) AS off
  FROM date_lines
), date_ok AS (
  SELECT *, coalesce(f.wd <> '' AND lower(f.wd) IN ('mon','tue','wed','thu','fri','sat','sun')
                     AND mon IS NOT NULL AND try_cast(f.hh AS INTEGER) <= 23
                     AND try_cast(f.mi AS INTEGER) <= 59 AND try_cast(f.ss AS INTEGER) <= 59
                     AND try_cast(f.oh AS INTEGER) <= 23 AND try_cast(f.om AS INTEGER) <= 59
                     AND local_ts IS NOT NULL, false) AS ok
  FROM date_vals
), dates AS (
  SELECT log_id, seq, arg_max(date_text, line_no) AS date_text, bool_and(ok) AS ok,
         arg_max(local_ts - to_minutes(CAST(off AS BIGINT)), line_no) AS dt,
         arg_max(off, line_no) AS off
  FROM date_ok GROUP BY log_id, seq
), mentions AS (
  SELECT log_id, seq, line_no, text,
         CAST(row_number() OVER (PARTITION BY log_id, seq ORDER BY line_no) AS INTEGER) AS pos,
         CAST(count(*) OVER (PARTITION BY log_id, seq) AS INTEGER) AS n_mentions,
         contains(text, '<') AS has_lt, contains(text, ' <') AS has_sp
  FROM (SELECT log_id, seq, line_no, substr(s, 9) AS text FROM lines WHERE is_mention)
), split AS (
  SELECT *, NOT (has_lt AND NOT has_sp) AND name0 <> '' AS ok
  FROM (SELECT *, CASE WHEN has_lt THEN split_part(text, ' <', 1) ELSE text END AS name0,
               CASE WHEN has_lt THEN nullif(regexp_replace(split_part(text, ' <', 2), '>$', ''), '')
               END AS mail0
        FROM mentions)
), roles AS (
  SELECT log_id, seq, a.n AS author_name, a.e AS author_email,
         CASE WHEN cnt >= 2 THEN r.n END AS reviewer_name,
         CASE WHEN cnt >= 2 THEN r.e END AS reviewer_email, ok
  FROM (SELECT log_id, seq, count(*) AS cnt, bool_and(ok) AS ok,
               arg_max({'n': CASE WHEN ok THEN name0 END, 'e': CASE WHEN ok THEN mail0 END}, pos) AS a,
               arg_min({'n': CASE WHEN ok THEN name0 END, 'e': CASE WHEN ok THEN mail0 END}, pos) AS r
        FROM split GROUP BY log_id, seq)
), stat_lines AS (
  SELECT log_id, seq, line_no,
         regexp_extract(t, '""" + _SUMMARY + """', ['f', 'g2', 'i', 'g4', 'd']) AS g
  FROM lines WHERE is_cand AND regexp_matches(t, '""" + _SUMMARY + """')
), stats AS (
  SELECT log_id, seq, try_cast(nullif(g.f, '') AS INTEGER) AS files,
         try_cast(nullif(g.i, '') AS INTEGER) AS inserts,
         try_cast(nullif(g.d, '') AS INTEGER) AS deletes
  FROM (SELECT log_id, seq, arg_max(g, line_no) AS g FROM stat_lines GROUP BY log_id, seq)
), parsed AS (
  SELECT r.*, h.hash, h.valid, h.decorated, d.date_text,
         CASE WHEN coalesce(d.ok, true) THEN d.dt END AS dt,
         CASE WHEN coalesce(d.ok, true) THEN CAST(d.off AS INTEGER) END AS offset_minutes,
         coalesce(d.ok, true) AS date_ok,
         ro.author_name, ro.author_email, ro.reviewer_name, ro.reviewer_email,
         coalesce(ro.ok, true) AS mentions_ok,
         s.files, s.inserts, s.deletes, s.log_id IS NOT NULL AS has_summary,
         CASE WHEN NOT starts_with(r.first_line, 'commit ') THEN 'leading_text'
              WHEN NOT h.valid THEN 'bad_hash'
              WHEN NOT coalesce(d.ok, true) THEN 'bad_date'
              WHEN NOT coalesce(ro.ok, true) THEN 'bad_author' END AS reason
  FROM rec r
  JOIN hashes h USING (log_id, seq)
  LEFT JOIN dates d USING (log_id, seq)
  LEFT JOIN roles ro USING (log_id, seq)
  LEFT JOIN stats s USING (log_id, seq)
)"""


def _with(body: str) -> str:
    return "WITH" + _RECORDS + "\n" + body


LOG_RECORDS_SQL = _with(
    "SELECT log_id, repo_path, delivered_at, seq, first_line, n_lines, raw FROM rec")

COMMIT_HASH_SQL = _with("SELECT log_id, seq, hash, valid, decorated FROM hashes")

COMMIT_TIMESTAMP_SQL = _with(
    "SELECT log_id, seq, date_text, dt, offset_minutes, date_ok AS ok FROM parsed")

AUTHOR_MENTIONS_SQL = _with("SELECT log_id, seq, pos, text, n_mentions FROM mentions")

SPLIT_IDENTITY_SQL = _with(
    "SELECT log_id, seq, pos, CASE WHEN ok THEN name0 END AS name, "
    "CASE WHEN ok THEN mail0 END AS email, ok FROM split")

AUTHOR_REVIEWER_SQL = _with(
    "SELECT log_id, seq, author_name, author_email, reviewer_name, reviewer_email, "
    "mentions_ok AS ok FROM parsed")

CHANGE_STATS_SQL = _with(
    "SELECT log_id, seq, files, inserts, deletes, has_summary FROM parsed")

PARSE_COMMITS_SQL = _with(
    "SELECT log_id, seq, repo_path, delivered_at, hash, author_name, author_email, "
    "reviewer_name, reviewer_email, dt, files, inserts, deletes FROM parsed "
    "WHERE reason IS NULL")

LOG_QUARANTINE_SQL = _with(
    "SELECT log_id, seq, repo_path, reason, raw FROM parsed WHERE reason IS NOT NULL")

LOG_FILE_AUDIT_SQL = _with("""
SELECT a.log_id, a.repo_path, a.delivered_at, a.rows, a.lines, a.rows - a.lines AS repeated_rows,
       a.max_line_no, a.max_line_no <> a.lines AS gap, b.records, b.bad_records, b.commits
FROM (SELECT log_id, any_value(repo_path) AS repo_path, any_value(delivered_at) AS delivered_at,
             CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
             max(line_no) AS max_line_no
      FROM log_lines GROUP BY log_id) a
JOIN (SELECT log_id, CAST(count(*) AS BIGINT) AS records,
             CAST(count(reason) AS BIGINT) AS bad_records,
             CAST(count(*) FILTER (WHERE starts_with(first_line, 'commit ')) AS BIGINT) AS commits
      FROM parsed GROUP BY log_id) b USING (log_id)""")

_VELOCITY = """
SELECT CAST(year(dt) AS INTEGER) AS year, repo_path AS path,
       CAST(sum(inserts) AS BIGINT) AS total_inserts, CAST(sum(deletes) AS BIGINT) AS total_deletes,
       CAST(sum(files) AS BIGINT) AS total_files, CAST(count(author_name) AS BIGINT) AS commits
FROM (SELECT *, row_number() OVER (PARTITION BY repo_path, hash
                                   ORDER BY delivered_at DESC, log_id DESC, seq DESC) AS rn
      FROM parsed WHERE reason IS NULL {extra})
WHERE rn = 1
GROUP BY year(dt), repo_path
ORDER BY year DESC NULLS FIRST, path"""

REPO_VELOCITY_FROM_LOGS_SQL = _with(_VELOCITY.format(extra=""))

REPO_VELOCITY_FROM_LOGS_COMPAT_SQL = _with(_VELOCITY.format(
    extra="AND seq < (SELECT max(seq) FROM rec r2 WHERE r2.log_id = parsed.log_id)"))

LATE_DELIVERIES_SQL = _with("""
SELECT repo_path, CAST(count(*) AS BIGINT) AS commits,
       quantile_cont(delay_days, 0.5) AS median_delay_days,
       max(delay_days) AS max_delay_days,
       CAST(count(*) FILTER (WHERE delay_days > 365) AS BIGINT) AS older_than_a_year,
       CAST(count(*) FILTER (WHERE delay_days < 0) AS BIGINT) AS dated_after_delivery
FROM (SELECT repo_path,
             CAST(date_diff('day', CAST(dt AS DATE), CAST(CAST(delivered_at AS TIMESTAMP) AS DATE))
                  AS INTEGER) AS delay_days
      FROM parsed WHERE reason IS NULL AND dt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY repo_path, hash ORDER BY delivered_at, log_id, seq) = 1)
GROUP BY repo_path
ORDER BY max_delay_days DESC, repo_path""")

SQL = {
    "log_records": LOG_RECORDS_SQL,
    "commit_hash": COMMIT_HASH_SQL,
    "commit_timestamp": COMMIT_TIMESTAMP_SQL,
    "author_mentions": AUTHOR_MENTIONS_SQL,
    "split_identity": SPLIT_IDENTITY_SQL,
    "author_reviewer": AUTHOR_REVIEWER_SQL,
    "change_stats": CHANGE_STATS_SQL,
    "parse_commits": PARSE_COMMITS_SQL,
    "log_quarantine": LOG_QUARANTINE_SQL,
    "log_file_audit": LOG_FILE_AUDIT_SQL,
    "repo_velocity_from_logs": REPO_VELOCITY_FROM_LOGS_SQL,
    "repo_velocity_from_logs_compat": REPO_VELOCITY_FROM_LOGS_COMPAT_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
}
