"""Versioned warehouse storage on Parquet.

Parquet has no multi-table transactions, so each load writes all four tables as a new
version that becomes visible when it is complete (see :mod:`commitlake.sources.versions`).
The version being read is never touched.

Commits lie in buckets by repository and hash.  A version lists the folder of each of its
buckets, so a load writes only the buckets that its commits fall into and shares the
others with the version it started from.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import schemas
from commitlake.operators import merge
from commitlake.session import run_together, shared_folder
from commitlake.sources.tables import Warehouse
from commitlake.sources.versions import Versions

ROOT_SETTING = "commitlake.warehouse.root"
BUCKET_LIST = "bucket int, folder string"


class WarehouseStore(Versions):
    """A folder of warehouse versions.

    A repository's commits fall into ``parts`` buckets, so one repository may hold a
    large share of all commits, and a load of few repositories touches few buckets.
    Both counts stay fixed for the life of a store.
    """

    def __init__(self, spark: SparkSession, root: str, repositories: int = 16, parts: int = 4):
        super().__init__(spark, root)
        self.repositories, self.parts = repositories, parts
        self._listed: dict[str, dict[int, str]] = {}  # versions never change, so a list is read once

    def bucket(self) -> Column:
        return (F.pmod(F.xxhash64("repo_id"), F.lit(self.repositories)) * self.parts
                + F.pmod(F.xxhash64("hash"), F.lit(self.parts))).cast("int")

    def buckets(self, folder: str) -> dict[int, str]:
        """The folder of each bucket of a version's commits."""
        if folder not in self._listed:
            rows = self.spark.read.schema(BUCKET_LIST).json(f"{self.root}/{folder}/buckets").collect()
            self._listed[folder] = {row.bucket: row.folder for row in rows}
        return dict(self._listed[folder])

    def _commits(self, buckets: dict[int, str]) -> DataFrame:
        if not buckets:
            return self.spark.createDataFrame([], schemas.COMMITS)
        return self.spark.read.schema(schemas.COMMITS).parquet(
            *[f"{self.root}/{folder}/commits/bucket={bucket}" for bucket, folder in sorted(buckets.items())])

    def read(self, folder: str) -> Warehouse:
        def table(name: str) -> DataFrame:
            return self.spark.read.schema(schemas.WAREHOUSE_TABLES[name]).parquet(f"{self.root}/{folder}/{name}")
        return Warehouse(committers=table("committers"), companies=table("companies"),
                         repositories=table("repositories"), commits=self._commits(self.buckets(folder)))

    def changed_commits(self, before: str, after: str) -> tuple[DataFrame, DataFrame]:
        """Commits of two versions in those buckets that the later one does not share with the earlier."""
        old, new = self.buckets(before), self.buckets(after)
        changed = {b for b in old.keys() | new.keys() if old.get(b) != new.get(b)}
        return tuple(self._commits({b: folder for b, folder in buckets.items() if b in changed}) for buckets in (old, new))

    def write(self, wh: Warehouse, label: str | None = None, base: str | None = None,
              facts: DataFrame | None = None, beside: list[Callable] | None = None) -> tuple[str, str]:
        """Write all four tables, then mark the version complete.

        ``beside`` holds jobs that belong to the version; it isn't complete before they are.

        With ``base``, the folder of the version that the load started from, and ``facts``,
        its new commits, only the buckets of these commits are written.
        """
        folder = self.new_folder(label or self.claim())

        def write_table(name: str) -> None:
            columns = [c.split()[0] for c in schemas.WAREHOUSE_TABLES[name].split(", ")]
            wh.tables()[name].select(*columns).write.parquet(f"{self.root}/{folder}/{name}")

        kept, commits = {}, wh.commits
        if base is not None and facts is not None:
            kept = self.buckets(base)
            touched = {row.bucket for row in facts.select(self.bucket().alias("bucket")).distinct().collect()}
            commits = merge.commit_upsert(self._commits({b: kept.pop(b) for b in touched if b in kept}), facts)
        commits = commits.select(*merge.COMMIT_COLUMNS).withColumn("bucket", self.bucket())
        run_together(
            lambda: commits.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{folder}/commits"),
            *[partial(write_table, name) for name in ("committers", "companies", "repositories")], *beside or [])
        for name in self._names(f"{folder}/commits"):
            if name.startswith("bucket="):
                kept[int(name.split("=")[1])] = folder
        listed = "\n".join(json.dumps({"bucket": bucket, "folder": held}) for bucket, held in sorted(kept.items()))
        self.spark.range(0, 1, 1, 1).select(F.lit(listed)).write.text(f"{self.root}/{folder}/buckets")
        self._listed[folder] = kept
        self.publish(folder)
        return folder.rsplit("-", 1)[0], folder


def warehouse_store(spark: SparkSession) -> WarehouseStore:
    """The store that all loads share: ``commitlake.warehouse.root``, else a folder
    below the shared checkpoint folder."""
    return WarehouseStore(spark, spark.conf.get(ROOT_SETTING, None) or shared_folder(spark, "warehouse"))


def write_counts(store: WarehouseStore, folder: str, label: str) -> DataFrame:
    """Rows per table of a written version, read back with explicit schemas."""
    wh = store.read(folder)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
                 F.lit(name).alias("table_name"), "rows", F.lit(label).alias("version"))
             for name, df in wh.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
