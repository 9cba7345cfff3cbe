"""Session helpers: a tuned local session and the shared work folder.

Jobs that persist intermediate tables or cut lineage write below the folder
the cluster names in ``spark.checkpoint.dir``.  It is read from the session
and never invented by library code; tests and the command line set it only
when it is unset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins at run time,
# coalesces small shuffle partitions and splits skewed join partitions,
# which matters because one repository or one person can hold a large share
# of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the recommended settings, for tests and local runs."""
    builder = SparkSession.builder.master(master).appName("commitlake")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Both the configuration key and a directory set through
    ``SparkContext.setCheckpointDir`` are honoured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        # SparkContext appends a random subfolder; its parent is the shared root.
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist tables need a "
            "shared folder visible to every executor")
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder below the shared checkpoint root that every run finds under the same name."""
    return f"{checkpoint_root(spark).rstrip('/')}/commitlake/{name}"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint root."""
    return shared_folder(spark, f"{purpose}-{uuid.uuid4().hex[:12]}")


def run_together(*jobs: Callable) -> list:
    """Results of independent jobs that share the cluster; small ones mostly wait."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]


def stage_table(df, purpose: str, by: str | None = None):
    """Write ``df`` as Parquet below the shared checkpoint root and read it back.

    With ``by``, each value of that column has files of its own, for readers of one value.

    This cuts the lineage of expensive intermediate results (such as parsed
    logs) so that later stages, retries and lost executors read the stored
    copy instead of recomputing it, and it computes ``df`` exactly once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    if by is not None:
        df = df.select(*[c for c in df.columns if c != by], by).hint("rebalance", by)
    df.write.option("compression", "zstd").partitionBy(*[by] if by else []).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
