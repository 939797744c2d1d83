"""Labelled measurement tables: version selection, cleaning, standardisation, feature vectors, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.functions.scalars import scalars
from sparkfeat.operators.clean import distinct_rows, drop_missing
from sparkfeat.schemas import MEASUREMENTS


def latest_version_rows(df: DataFrame, version_col: str = "data_version") -> DataFrame:
    """Rows of the greatest ``data_version`` (names are yyyyMMdd_HHmmss, so the greatest is the newest).

    The newest name is a scalar subquery evaluated once; on a store laid out by version folders the same
    filter prunes the other folders.
    """
    return df.where(F.col(version_col) == df.agg(F.max(version_col)).scalar())


def prepared_rows(df: DataFrame) -> DataFrame:
    """Newest version, then complete rows only, then distinct rows: the input of standardisation."""
    return distinct_rows(drop_missing(latest_version_rows(df)))


def version_manifest(df: DataFrame) -> DataFrame:
    """Per data_version: rows, complete rows (no null or NaN), and whether it is the newest."""
    complete = F.lit(True)
    for c, t in df.dtypes:
        cond = F.col(c).isNotNull()
        if t in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        complete = complete & cond
    per_version = df.groupBy("data_version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows")
    )
    newest = df.agg(F.max("data_version")).scalar()
    return per_version.select(
        "data_version", "rows", "complete_rows", F.coalesce(F.col("data_version") == newest, F.lit(False)).alias("latest")
    )


def column_moments_wide(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``<c>_mean`` and ``<c>_sd`` (population standard deviation) of each column."""
    columns = columns or MEASUREMENTS
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return df.agg(*aggs)


def column_moments(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: (column, mean, sd)."""
    columns = columns or MEASUREMENTS
    wide = column_moments_wide(df, columns)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_sd").alias("sd")) for c in columns]
    )
    return wide.select(F.inline(entries))


def standard_scale(df: DataFrame, moments: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Replace each column by ``(x - mean) / sd``; a zero ``sd`` divides by 1.

    ``moments`` is the one-row output of :func:`column_moments_wide`; pass a fitted one to scale new data
    the same way. Its values are read as scalar subqueries.
    """
    columns = columns or MEASUREMENTS
    moments = scalars(moments if moments is not None else column_moments_wide(df, columns))

    def z(c: str):
        sd = moments[f"{c}_sd"]
        return ((F.col(c) - moments[f"{c}_mean"]) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias(c)

    return df.select(*[z(c) if c in columns else F.col(c) for c in df.columns])


def assemble_features(df: DataFrame, columns: list[str] | None = None, label: str = "target") -> DataFrame:
    """``sample_id``, ``features`` (the measurements as an ordered array) and ``label`` as a double."""
    columns = columns or MEASUREMENTS
    return df.select("sample_id", F.array(*[F.col(c) for c in columns]).alias("features"), F.col(label).cast("double").alias("label"))


def uniform_from_key(seed: int, key) -> F.Column:
    """A reproducible draw in [0, 1) from a hash of (seed, key), independent of partitioning."""
    bits = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def train_test_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2, key: str = "sample_id") -> DataFrame:
    """Add ``split``: 'test' for about ``test_fraction`` of the keys, else 'train'; unstratified.

    Membership depends only on the seed and the key, so it is the same on any partitioning or row order.
    """
    u = uniform_from_key(seed, F.col(key))
    return df.withColumn("split", F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))
