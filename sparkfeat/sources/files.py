"""Parquet and CSV sinks, and a store of immutable dataset versions.

A versioned store is a folder holding one ``data_version=<v>`` sub-folder per version and a ``_manifest``
table with one row per write. Reading the store with a filter on ``data_version`` prunes the other
version folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("sparkfeat")

VERSION_PATTERN = re.compile(r"^\d{8}_\d{6}$")
"""Dataset version names are the UTC write time as yyyyMMdd_HHmmss, so the greatest name is the newest."""

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("data_version", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_ts", T.TimestampType()),
    ]
)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p)).rstrip("/")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Snappy Parquet, without directory partitioning."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line; NaN is written as ``NaN`` and null as an empty field."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header and the declared types."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def new_version_name(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def version_path(store: str, version: str) -> str:
    return f"{store.rstrip('/')}/data_version={version}"


def write_version(spark: SparkSession, df: DataFrame, store: str, version: str) -> str:
    """Write ``df`` as a new immutable version of ``store``; an existing version is an error.

    The rows are stored without a ``data_version`` column (the folder name carries it). After the data
    files are committed, the version and its row count are appended to the store's manifest.
    """
    if not VERSION_PATTERN.match(version):
        raise ValueError(f"version must look like yyyyMMdd_HHmmss: {version!r}")
    target = version_path(store, version)
    if path_exists(spark, target):
        raise FileExistsError(f"dataset version already exists: {target}")
    body = df.drop("data_version") if "data_version" in df.columns else df
    counter = F.count(F.lit(1)).alias("rows")
    from pyspark.sql import Observation

    observed = Observation("version_rows")
    body.observe(observed, counter).write.mode("errorifexists").option("compression", "snappy").parquet(target)
    rows = observed.get["rows"]
    manifest = spark.createDataFrame(
        [(version, rows, dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/_manifest")
    log.info("wrote dataset version %s with %d rows", version, rows)
    return version


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store.rstrip('/')}/_manifest")


def latest_version(spark: SparkSession, store: str) -> str:
    """Name of the newest version recorded in the manifest (one small aggregate)."""
    row = read_manifest(spark, store).agg(F.max("data_version").alias("v")).first()
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"no dataset version in {store}")
    return row["v"]


def read_version(spark: SparkSession, store: str, schema: T.StructType, version: str | None = None) -> DataFrame:
    """Read one version (the newest by default), with ``data_version`` as a column.

    The filter on the partition column prunes every other version folder at planning time.
    """
    version = version or latest_version(spark, store)
    fields = [f for f in schema.fields if f.name != "data_version"]
    read_schema = T.StructType(fields + [T.StructField("data_version", T.StringType())])
    df = spark.read.schema(read_schema).parquet(store).where(F.col("data_version") == F.lit(version))
    return df.select(*schema.fieldNames())
