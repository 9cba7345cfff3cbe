"""Readers for the input tables, always with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


def read_roster_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "roster_lines")


@dataclass(frozen=True)
class Warehouse:
    """The four warehouse tables of one version, as DataFrames."""

    committers: DataFrame
    companies: DataFrame
    repositories: DataFrame
    commits: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "committers": self.committers,
            "companies": self.companies,
            "repositories": self.repositories,
            "commits": self.commits,
        }


def read_stored_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """The warehouse that earlier loads left in ``base_dir``."""
    return Warehouse(
        committers=read_table(spark, base_dir, "committers"),
        companies=read_table(spark, base_dir, "companies"),
        repositories=read_table(spark, base_dir, "repositories"),
        commits=read_table(spark, base_dir, "commits"),
    )


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse, for builds that start from scratch (ids from 1).

    The planner knows that these tables are empty, so it leaves out joins with them.
    """
    def empty(schema: str) -> DataFrame:
        return spark.range(1).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*").limit(0)
    return Warehouse(**{name: empty(schema) for name, schema in schemas.WAREHOUSE_TABLES.items()})
