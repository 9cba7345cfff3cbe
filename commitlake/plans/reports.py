"""Reports and integrity checks over the stored warehouse in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import quality, reports
from commitlake.sources import tables


def _stored(spark: SparkSession, base_dir: str) -> tables.Warehouse:
    return tables.read_stored_warehouse(spark, base_dir)


def committer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime totals per person and company across all repositories."""
    return reports.committer_totals(_stored(spark, base_dir))


def company_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and distinct authors per repository and company."""
    return reports.company_commits(_stored(spark, base_dir))


def company_commits_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As company_commits, with a HyperLogLog estimate of distinct authors."""
    return reports.company_commits(_stored(spark, base_dir), approximate=True)


def repo_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly totals per repository."""
    return reports.repo_velocity(_stored(spark, base_dir))


def committer_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly totals per repository and person."""
    return reports.committer_velocity(_stored(spark, base_dir))


def reviewer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits each person reviewed."""
    return reports.reviewer_totals(_stored(spark, base_dir))


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository, all activity against what the company report attributes."""
    return reports.report_reconciliation(_stored(spark, base_dir))


def shared_hashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashes stored under several repositories, such as forks."""
    return reports.shared_hashes(_stored(spark, base_dir))


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the stored tables."""
    return quality.key_violations(_stored(spark, base_dir))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that point to no parent row."""
    return quality.orphan_references(_stored(spark, base_dir))


def unattributed_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored commits that reach no company, with the reason."""
    return quality.unattributed_commits(_stored(spark, base_dir))


def people_without_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored people who authored no stored commit."""
    return quality.people_without_commits(_stored(spark, base_dir))


def duplicate_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored people sharing a name or an email, as merge candidates."""
    return quality.duplicate_people(_stored(spark, base_dir).committers)


def company_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly totals and distinct authors per company across repositories."""
    return reports.company_velocity(_stored(spark, base_dir))


def contributor_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and year: activity span, repositories, commits and reviews."""
    return reports.contributor_years(_stored(spark, base_dir))


def repo_bus_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository, the fewest authors covering half of its insertions."""
    return reports.repo_bus_factor(_stored(spark, base_dir))


def reviewer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who reviews whom: commits per reviewer and author person."""
    return reports.reviewer_pairs(_stored(spark, base_dir))


def company_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and year: active, retained and new authors."""
    return reports.company_retention(_stored(spark, base_dir))
