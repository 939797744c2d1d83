"""Explicit partitioning of click rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, n: int = 8, key: str = "user_id") -> DataFrame:
    """Hash-partition into ``n`` partitions so that all rows of one key share a partition.

    Adds ``partition``, the 0-based partition id. Adaptive execution does not coalesce a repartition with
    an explicit partition count, so the ids stay in 0..n-1.
    """
    return df.repartition(n, key).withColumn("partition", F.spark_partition_id())


def rebalance(df: DataFrame, n: int = 8) -> DataFrame:
    """Round-robin ``n`` partitions of near-equal size, regardless of keys; adds ``partition``."""
    return df.repartition(n).withColumn("partition", F.spark_partition_id())
