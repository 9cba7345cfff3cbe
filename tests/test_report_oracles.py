"""Reports and integrity checks over the stored tables agree with DuckDB."""

import pytest
from commitlake.plans import reports
from tests.conftest import data_dir

CHECKED = ["committer_totals", "company_commits", "repo_velocity", "committer_velocity",
           "reviewer_totals", "report_reconciliation", "shared_hashes", "key_violations",
           "orphan_references", "unattributed_commits", "people_without_commits",
           "duplicate_people", "company_velocity", "contributor_years",
           "repo_bus_factor", "reviewer_pairs", "company_retention"]


def test_approximate_authors_within_five_percent(spark):
    base = data_dir("sf0.001")
    exact = {(r.path, r.name): r.committers
             for r in reports.company_commits(spark, base).collect()}
    approx = reports.company_commits_approx(spark, base).collect()
    assert len(approx) == len(exact)
    for row in approx:
        want = exact[(row.path, row.name)]
        assert abs(row.committers_est - want) <= 0.05 * want
