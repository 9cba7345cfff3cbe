"""Explicit schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred, so a stored
version reads back with the same types it was written with
(``timestamp_ntz`` stays zoneless).
"""

from __future__ import annotations

# Raw inputs.
LOG_LINES = "log_id bigint, repo_path string, delivered_at timestamp, line_no int, line string"
ROSTER_LINES = "line_no bigint, line string"

# The four warehouse tables.
COMPANIES = "id bigint, name string"
COMMITTERS = "id bigint, name string, email string, company_id bigint"
REPOSITORIES = "id bigint, path string"
COMMITS = (
    "repo_id bigint, hash string, author_id bigint, reviewer_id bigint, "
    "dt timestamp_ntz, files int, inserts int, deletes int"
)

WAREHOUSE_TABLES = {
    "committers": COMMITTERS,
    "companies": COMPANIES,
    "repositories": REPOSITORIES,
    "commits": COMMITS,
}

INPUT_TABLES = {
    "log_lines": LOG_LINES,
    "roster_lines": ROSTER_LINES,
    **WAREHOUSE_TABLES,
}

# Report measures shared by all four contribution reports.
MEASURES = "total_inserts bigint, total_deletes bigint, total_files bigint, commits bigint"
