"""DuckDB reference SQL for loading jobs whose result plain SQL can state.

Built on the raw-line record CTEs of :mod:`commitlake.plans.parsing_sql`.
"""

from commitlake.plans.parsing_sql import _with

# Mentions of good records, keyed by a sortable (seq, pos) position.
_NAMING = """, good_mentions AS (
  SELECT s.log_id, s.seq, s.pos, s.name0 AS name, s.mail0 AS email,
         CAST(s.seq AS BIGINT) * 1000000 + s.pos AS pos_key
  FROM split s JOIN parsed p USING (log_id, seq)
  WHERE p.reason IS NULL AND s.mail0 IS NOT NULL
)"""

FIRST_SEEN_NAME_SQL = _with("""
SELECT g.log_id, g.email, g.name, c.canonical_name,
       CAST(g.first_at // 1000000 AS INTEGER) AS first_seq,
       CAST(g.first_at % 1000000 AS INTEGER) AS first_pos, g.mentions
FROM (SELECT log_id, email, name, min(pos_key) AS first_at, CAST(count(*) AS BIGINT) AS mentions
      FROM good_mentions GROUP BY log_id, email, name) g
JOIN (SELECT log_id, email, arg_min(name, pos_key) AS canonical_name
      FROM good_mentions GROUP BY log_id, email) c USING (log_id, email)""").replace(
    "\nSELECT g.log_id", _NAMING + "\nSELECT g.log_id", 1)

_REPOS = """, firsts AS (
  SELECT repo_path, min(delivered_at) AS d FROM parsed WHERE reason IS NULL GROUP BY repo_path
), repo_dim AS (
  SELECT id, path, false AS is_new FROM repositories
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM repositories)
           + row_number() OVER (ORDER BY d, repo_path) AS id, repo_path AS path, true AS is_new
  FROM firsts WHERE repo_path NOT IN (SELECT path FROM repositories WHERE path IS NOT NULL)
)"""

REPOSITORY_DIM_SQL = _with("SELECT CAST(id AS BIGINT) AS id, path, is_new FROM repo_dim").replace(
    "\nSELECT CAST(id", _REPOS + "\nSELECT CAST(id", 1)

INGEST_COUNTS_SQL = _with("""
SELECT a.repo_path, a.logs, a.records, CAST(coalesce(i.n, 0) AS BIGINT) AS inserted,
       CAST(a.records - coalesce(i.n, 0) AS BIGINT) AS updated, a.quarantined
FROM (SELECT repo_path, CAST(count(DISTINCT log_id) AS BIGINT) AS logs,
             CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS records,
             CAST(count(reason) AS BIGINT) AS quarantined
      FROM parsed GROUP BY repo_path) a
LEFT JOIN (SELECT k.repo_path, count(*) AS n
           FROM (SELECT DISTINCT p.repo_path, r.id AS repo_id, p.hash
                 FROM parsed p
                 JOIN (SELECT path, min(id) AS id FROM repo_dim GROUP BY path) r
                   ON p.repo_path = r.path
                 WHERE p.reason IS NULL) k
           WHERE NOT EXISTS (SELECT 1 FROM commits c
                             WHERE c.repo_id = k.repo_id AND c.hash = k.hash)
           GROUP BY k.repo_path) i USING (repo_path)""").replace(
    "\nSELECT a.repo_path", _REPOS + "\nSELECT a.repo_path", 1)

SQL = {
    "first_seen_name": FIRST_SEEN_NAME_SQL,
    "repository_dim": REPOSITORY_DIM_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
}
