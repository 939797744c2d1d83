"""Counts and reports: cleaning report, per-table row counts, key skew, a repeatable preview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cleaning_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: rows_in, rows_out, rows_removed and pct_removed (2 places, half away from zero)."""
    rows_out = clean.agg(F.count(F.lit(1))).scalar()
    both = raw.agg(F.count(F.lit(1)).alias("rows_in")).select("rows_in", rows_out.alias("rows_out"))
    removed = F.col("rows_in") - F.col("rows_out")
    return both.select(
        "rows_in",
        "rows_out",
        removed.alias("rows_removed"),
        F.round(F.try_divide(removed * F.lit(100.0), F.col("rows_in")), 2).alias("pct_removed"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row_count) for each named DataFrame, repeated rows counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def key_skew_report(df: DataFrame, key: str = "user_id", top: int = 10) -> DataFrame:
    """The ``top`` keys with the most rows (ties to the smaller key) and their share of all rows.

    The per-key counts are combined map-side, and ``orderBy(...).limit`` plans as a distributed top-k.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("clicks"))
    leaders = per_key.orderBy(F.col("clicks").desc(), F.col(key).asc_nulls_first()).limit(top)
    total = df.agg(F.count(F.lit(1))).scalar()
    return leaders.select(key, "clicks", (F.col("clicks") / total).alias("share")).orderBy(
        F.col("clicks").desc(), F.col(key).asc_nulls_first()
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, nulls first: the same rows every time."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
