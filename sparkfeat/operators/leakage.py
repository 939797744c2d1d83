"""Test samples that a model has already seen in training under another id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.schemas import MEASUREMENTS


def split_leakage(scores: DataFrame, samples: DataFrame, run: str = "run_id") -> DataFrame:
    """Per run, how many test rows repeat a train row's measurements and label, and the accuracy with and without them.

    Rows are counted by measurements and label first, so that train and test rows meet without joining them: a value that
    many rows share stays one count. Rows with a missing measurement, or without a sample, repeat nothing.
    """
    measured = samples.select("sample_id", *MEASUREMENTS).dropDuplicates(["sample_id"])
    test = F.col("split") == "test"
    alike = scores.join(measured, "sample_id", "left").groupBy(run, "label", *MEASUREMENTS).agg(
        F.max((F.col("split") == "train")).alias("trained"),
        F.count_if(test).alias("tested"),
        F.count_if(test & (F.col("label") == F.col("prediction"))).alias("right"),
    )
    leaked = F.col("trained")
    for m in MEASUREMENTS:
        leaked = leaked & F.col(m).isNotNull() & ~F.isnan(m)
    parts = alike.select(run, "tested", "right", F.coalesce(leaked, F.lit(False)).alias("leaked"))

    def total(column: str, leaked: bool):
        return F.sum(F.when(F.col("leaked") == leaked, F.col(column)).otherwise(0))

    return parts.groupBy(run).agg(
        F.sum("tested").alias("test_rows"),
        total("tested", True).alias("leaked_rows"),
        F.try_divide(total("right", True), total("tested", True)).alias("leaked_accuracy"),
        F.try_divide(total("right", False), total("tested", False)).alias("clean_accuracy"),
    )
