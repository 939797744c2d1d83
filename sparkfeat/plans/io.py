"""Reading and writing: guarded scans, Parquet and CSV round trips, versioned datasets, table counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sparkfeat.operators import stats as st
from sparkfeat.schemas import CLICK_LOG, FLOWER_SAMPLES, TABLES
from sparkfeat.session import run_dir
from sparkfeat.sources import files
from sparkfeat.sources.tables import read_table, scan_parquet, table_path

log = logging.getLogger("sparkfeat")


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw click table read with its declared schema; a missing or empty table is an error."""
    df, rows = scan_parquet(spark, table_path(folder, "click_log"), CLICK_LOG)
    log.info("click_log rows: %d", rows)
    return df


def parquet_sink_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the click table as Snappy Parquet (replacing the output folder) and read it back."""
    output = output or f"{run_dir(spark, 'parquet-sink')}/click_log"
    files.write_parquet(read_table(spark, folder, "click_log"), output)
    return spark.read.schema(CLICK_LOG).parquet(output)


def csv_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the labelled table as CSV with a header and read it back with the declared types."""
    output = output or f"{run_dir(spark, 'csv')}/flower_samples"
    files.write_csv(read_table(spark, folder, "flower_samples"), output)
    return files.read_csv(spark, output, FLOWER_SAMPLES)


def versioned_sink(spark: SparkSession, folder: str, version: str | None = None, store: str | None = None) -> DataFrame:
    """Save the labelled table as a new immutable version ``version`` (default: now, UTC) and read it back."""
    store = store or run_dir(spark, "dataset-store")
    version = version or files.new_version_name()
    files.write_version(spark, read_table(spark, folder, "flower_samples"), store, version)
    return files.read_version(spark, store, FLOWER_SAMPLES, version)


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every input table."""
    return st.row_counts({name: read_table(spark, folder, name) for name in TABLES})


TABLE_STATS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS row_count FROM {t}" for t in TABLES)

PARQUET_SCAN_SQL = "SELECT * FROM click_log"
PARQUET_SINK_ROUNDTRIP_SQL = "SELECT * FROM click_log"
CSV_ROUNDTRIP_SQL = "SELECT * FROM flower_samples"
