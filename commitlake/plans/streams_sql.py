"""DuckDB reference SQL for jobs whose result equals a raw-log statement.

A drained stream ends with the batch results, and a build's yearly
repository report keeps the last delivery of each (path, hash) exactly as
the raw-log report does, so the raw-line SQL states all of them.
"""

from commitlake.plans.parsing_sql import (LOG_QUARANTINE_SQL, REPO_VELOCITY_FROM_LOGS_COMPAT_SQL,
                                          REPO_VELOCITY_FROM_LOGS_SQL, _with)

STREAM_INGEST_COUNTS_SQL = _with("""
SELECT repo_path, CAST(count(DISTINCT log_id) AS BIGINT) AS logs,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS records,
       CAST(count(reason) AS BIGINT) AS quarantined
FROM parsed GROUP BY repo_path""")

SQL = {
    "stream_quarantine": LOG_QUARANTINE_SQL,
    "stream_repo_velocity": REPO_VELOCITY_FROM_LOGS_SQL,
    "stream_ingest_counts": STREAM_INGEST_COUNTS_SQL,
    "fresh_repo_velocity": REPO_VELOCITY_FROM_LOGS_SQL,
    "compat_repo_velocity": REPO_VELOCITY_FROM_LOGS_COMPAT_SQL,
}
