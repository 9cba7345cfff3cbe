"""DuckDB reference SQL for the jobs whose result SQL can state.

Each ``.sql`` file beside the jobs in ``commitlake/plans``, and each
constant of the ``*_sql.py`` modules there, is named after the job it checks
and reads the input tables as views of the same names.  Tests run both
sides on small tables and compare them.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    from commitlake.plans import loading_sql, parsing_sql, streams_sql

    folder = resources.files("commitlake") / "plans"
    out = {**parsing_sql.SQL, **loading_sql.SQL, **streams_sql.SQL}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
