"""Builders for small made-up logs used by the edge-case tests."""

import datetime as dt

from commitlake import schemas


def commit(hash_char, author=None, date="Mon Jun 1 12:00:00 2020 +0000", body=(), stat=None):
    lines = [f"commit {hash_char * 40}"]
    if author is not None:
        lines.append(f"Author: {author}")
    if date is not None:
        lines.append(f"Date:   {date}")
    lines.append("")
    lines += [f"    {b}" for b in body]
    if stat is not None:
        lines += ["", f" a.c | 1 +", f" {stat}"]
    lines.append("")
    return lines


def log_frame(spark, logs):
    """``logs`` is a list of (log_id, repo_path, delivered day, list of commit line lists)."""
    rows = []
    for log_id, path, day, commits in logs:
        lines = [line for c in commits for line in c]
        when = dt.datetime(2021, 1, day)
        rows += [(log_id, path, when, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def roster_frame(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                                 schemas.ROSTER_LINES)
