"""Session helpers: shared work folders and session settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Outputs that must outlive a task (checkpoints, written intermediate tables, streaming state) go there,
    because on a cluster every executor must see them. When the setting is absent and Spark runs in local
    mode, a fresh private folder is created and registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="sparkfeat-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/sparkfeat/{purpose}/{uuid.uuid4().hex}"


def stage_table(spark: SparkSession, df, purpose: str):
    """Write ``df`` as Parquet to a new folder under :func:`shared_dir` and return a reader of it.

    Used where one intermediate result feeds several branches of a job: the rows are computed once, the
    lineage is cut (a lost executor re-reads files instead of recomputing shuffles), every branch scans
    only the columns it needs, and later plans stay small.
    """
    return _staged(spark, df, f"{run_dir(spark, purpose)}/table")


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    with _released_shuffles(spark):
        df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that ends inside the block, instead of when its plan is garbage collected.

    A job of many staged steps would else hold the shuffles of most of them on the executors' disks. A plan that is run
    again computes its shuffles again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a function that stages a table like :func:`stage_table` until the block ends, then remove these tables.

    For steps that read a lot and leave little: what outlives the block must be computed and written inside it.
    """
    folder = run_dir(spark, purpose)
    try:
        yield lambda df: _staged(spark, df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)  # made above, under a name of its own
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
