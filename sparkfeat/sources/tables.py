"""Reading the input tables with declared schemas."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkfeat.schemas import TABLES

log = logging.getLogger("sparkfeat")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, int]:
    """Read Parquet at ``path`` with ``schema``; fail on a missing path or an empty table.

    Returns the DataFrame and its row count. Counting a Parquet scan that needs no columns reads only
    the file footers, so the guard is cheap even on a large table.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"input not found: {path}") from err
    rows = df.count()
    if rows == 0:
        raise ValueError(f"input table is empty: {path}")
    log.info("loaded %s: %d rows", path, rows)
    return df, rows
