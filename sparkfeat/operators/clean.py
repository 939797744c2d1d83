"""Cleaning of raw click rows.

The three steps run in a fixed order: positive amounts and durations, one row per click key, then
non-negative page views. The page-view filter must stay above the de-duplication: a key whose chosen
survivor has bad views loses the key instead of falling back to another copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLICK_KEY = ["user_id", "product_id", "click_ts"]
"""A click is identified by user, product and timestamp; null timestamps compare equal."""

SURVIVOR_ORDER = ["click_duration", "page_views", "purchase_amt", "device_type", "product_category"]
"""Columns that pick the surviving copy of a key: the smallest tuple, ascending, nulls first."""


def filter_positive(df: DataFrame) -> DataFrame:
    """Keep rows with ``purchase_amt > 0`` and ``click_duration > 0``.

    A null fails. NaN sorts above every number in Spark, so it passes; -0.0 does not.
    """
    return df.where((F.col("purchase_amt") > 0) & (F.col("click_duration") > 0))


def filter_non_negative(df: DataFrame) -> DataFrame:
    """Keep rows with ``page_views >= 0``; a null fails."""
    return df.where(F.col("page_views") >= 0)


def dedup_by_key(df: DataFrame, key: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (nulls equal), the survivor being the smallest row by ``order``.

    Implemented as a grouped ``min`` over a struct, so Spark combines copies map-side before the shuffle
    and the result does not depend on partitioning or arrival order. Struct comparison puts nulls first
    and compares strings by UTF-8 bytes. Columns outside ``key`` and ``order`` break remaining ties.
    """
    key = key or CLICK_KEY
    order = order or SURVIVOR_ORDER
    rest = order + [c for c in df.columns if c not in key and c not in order]
    survivor = F.min(F.struct(*rest)).alias("_survivor")
    return df.groupBy(*key).agg(survivor).select(*key, "_survivor.*").select(*df.columns)


def clean_clicks(df: DataFrame) -> DataFrame:
    """The click cleaning chain: positive values, one row per click key, non-negative views."""
    return df.transform(filter_positive).transform(dedup_by_key).transform(filter_non_negative)


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or a NaN in any floating-point column."""
    return df.dropna(how="any")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN."""
    return df.distinct()
