"""Queries over the labelled measurement table ``flower_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfeat.operators import clean as cl
from sparkfeat.operators import labelled as lb
from sparkfeat.operators.splits import exact_split
from sparkfeat.operators.versions import version_diff
from sparkfeat.schemas import MEASUREMENTS
from sparkfeat.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flower_samples")


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cl.drop_missing(_samples(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cl.distinct_rows(_samples(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return lb.assemble_features(cl.drop_missing(_samples(spark, folder)))


def latest_version_scan(spark: SparkSession, folder: str) -> DataFrame:
    return lb.latest_version_rows(_samples(spark, folder))


def version_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return lb.version_manifest(_samples(spark, folder))


def column_moments(spark: SparkSession, folder: str) -> DataFrame:
    return lb.column_moments(lb.prepared_rows(_samples(spark, folder)))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    prepared = lb.prepared_rows(_samples(spark, folder))
    return lb.standard_scale(prepared).select("sample_id", *MEASUREMENTS, "target")


def train_test_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    scaled = standard_scale(spark, folder)
    return lb.train_test_split(scaled, seed).select("sample_id", "split")


def exact_train_test_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A split whose test set has exactly a fifth of the prepared rows, rounded up."""
    return exact_split(lb.prepared_rows(_samples(spark, folder)), seed).select("sample_id", "split")


def dataset_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the labelled data from each version to the next."""
    return version_diff(_samples(spark, folder))


# ---------------------------------------------------------------- DuckDB statements of the same results

COMPLETE_SQL = (
    "sample_id IS NOT NULL AND data_version IS NOT NULL AND target IS NOT NULL"
    " AND sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)"
    " AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_width IS NOT NULL AND NOT isnan(petal_width)"
)

DROP_MISSING_SQL = f"SELECT * FROM flower_samples WHERE {COMPLETE_SQL}"

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM flower_samples"

ASSEMBLE_FEATURES_SQL = f"""
SELECT sample_id, [sepal_length, sepal_width, petal_length, petal_width] AS features, CAST(target AS DOUBLE) AS label
FROM flower_samples WHERE {COMPLETE_SQL}
"""

LATEST_VERSION_SCAN_SQL = (
    "SELECT * FROM flower_samples WHERE data_version = (SELECT max(data_version) FROM flower_samples)"
)

VERSION_MANIFEST_SQL = f"""
SELECT data_version, count(*) AS rows, count(*) FILTER (WHERE {COMPLETE_SQL}) AS complete_rows,
       data_version = (SELECT max(data_version) FROM flower_samples) AS latest
FROM flower_samples GROUP BY data_version
"""

PREPARED_SQL = f"SELECT DISTINCT * FROM ({LATEST_VERSION_SCAN_SQL}) WHERE {COMPLETE_SQL}"

COLUMN_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg({c}) AS mean, stddev_pop({c}) AS sd FROM ({PREPARED_SQL})" for c in MEASUREMENTS
)

STANDARD_SCALE_SQL = f"""
WITH p AS ({PREPARED_SQL}),
m AS (SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in MEASUREMENTS)} FROM p)
SELECT sample_id, {", ".join(f"({c} - {c}_m) / CASE WHEN {c}_s = 0 THEN 1.0 ELSE {c}_s END AS {c}" for c in MEASUREMENTS)}, target
FROM p CROSS JOIN m
"""

DATASET_VERSION_DIFF_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) data_version, sepal_length, sepal_width, petal_length, petal_width, target FROM flower_samples),
v AS (SELECT data_version, lag(data_version) OVER (ORDER BY data_version) AS previous_version FROM (SELECT DISTINCT data_version FROM s)),
u AS (SELECT v.*, s.* EXCLUDE (data_version), 0 AS b, 1 AS a FROM v JOIN s ON s.data_version = v.data_version WHERE previous_version IS NOT NULL
      UNION ALL SELECT v.*, s.* EXCLUDE (data_version), 1, 0 FROM v JOIN s ON s.data_version = v.previous_version)
SELECT * EXCLUDE (a, b), CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after FROM u GROUP BY ALL HAVING sum(a) <> sum(b)
"""
