"""Click features: group aggregates, ordinal encodings, min-max scaling and ratios.

The feature table has one row per distinct 18-column tuple computed over cleaned clicks. Group aggregates
use every cleaned row of the group, past and future, so the features are not point-in-time.

Two strategies give identical rows:

* ``window``: ``agg.over(Window.partitionBy(keys))`` on the click rows. Simple, but every row of a group
  goes to one task, so one hot user or product becomes one long task.
* ``join``: ``groupBy(keys).agg(...)`` with map-side partial aggregation, joined back to the rows on the
  group key (null-safe). Per-user totals are rolled up from the (user, month) aggregate, so the click rows
  take part in only two joins. Adaptive execution splits a skewed join partition across tasks and turns
  the join into a broadcast when the aggregate is small at run time.

Device and category values are few, so both strategies derive the category counts, device-category counts,
ordinal dictionaries and global ranges from one aggregate by (device_type, product_category), joined back
once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sparkfeat.functions.ranking import dense_indexes
from sparkfeat.functions.scalars import scalars
from sparkfeat.functions.time import utc_wall_clock
from sparkfeat.session import stage_table

MEASURES = ["click_duration", "page_views", "purchase_amt"]
"""Click measures that are min-max scaled."""

FEATURE_COLUMNS = [
    "user_id",
    "product_id",
    "device_type_idx",
    "product_category_idx",
    "click_duration_norm",
    "page_views_norm",
    "purchase_amt_norm",
    "user_total_views",
    "user_avg_purchase",
    "user_click_count",
    "user_month_views",
    "user_month_purchase",
    "product_avg_purchase",
    "product_click_count",
    "category_click_count",
    "device_cat_click_count",
    "click_views_product",
    "purchase_views_ratio",
]
"""The 18 columns of the feature table, in output order."""

ENCODED_COLUMNS = ["device_type", "product_category"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match null keys; the key columns appear once, from ``left``."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------------------- row-level transforms


def calendar_features(df: DataFrame, ts: str = "click_ts") -> DataFrame:
    """Add ``click_hour`` (0..23), ``click_weekday`` (1 = Sunday .. 7) and ``click_month`` (1..12), in UTC."""
    utc = utc_wall_clock(F.col(ts))
    return df.select(
        "*",
        F.hour(utc).alias("click_hour"),
        F.dayofweek(utc).alias("click_weekday"),
        F.month(utc).alias("click_month"),
    )


def interaction_expressions() -> list[Column]:
    return [
        (F.col("click_duration") * F.col("page_views")).alias("click_views_product"),
        F.try_divide(F.col("purchase_amt"), F.col("page_views").cast("double") + F.lit(1.0)).alias(
            "purchase_views_ratio"
        ),
    ]


def interaction_features(df: DataFrame) -> DataFrame:
    """Add ``click_views_product`` and ``purchase_views_ratio`` from unscaled values."""
    return df.select("*", *interaction_expressions())


# ---------------------------------------------------------------- ranges and scaling


def column_ranges(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row: ``<m>_min`` and ``<m>_max`` of each measure over all rows, nulls ignored."""
    measures = measures or MEASURES
    aggs = []
    for m in measures:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    return df.agg(*aggs)


def scaled(m: str, ranges: dict[str, Column]) -> Column:
    """``(x - min) / (max - min)``, and 0.0 when the column is constant."""
    lo, hi = ranges[f"{m}_min"], ranges[f"{m}_max"]
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(m) - lo) / (hi - lo)).alias(f"{m}_norm")


def minmax_scale(df: DataFrame, ranges: DataFrame | None = None, measures: list[str] | None = None) -> DataFrame:
    """Add ``<m>_norm`` for each measure, scaled by the global range.

    ``ranges`` (one row, as from :func:`column_ranges`) can be passed to reuse a fitted range on new data,
    a stream included. Its values are read as scalar subqueries.
    """
    measures = measures or MEASURES
    r = scalars(ranges if ranges is not None else column_ranges(df, measures))
    return df.select(*df.columns, *[scaled(m, r) for m in measures])


# ---------------------------------------------------------------- device and category dimension


def device_category_counts(clean: DataFrame) -> DataFrame:
    """Rows with a non-null ``click_ts`` per (device_type, product_category) pair of stored values."""
    return clean.groupBy("device_type", "product_category").agg(
        F.count("click_ts").alias("device_cat_click_count")
    )


def category_click_counts(clean: DataFrame) -> DataFrame:
    """Rows with a non-null ``click_ts`` per stored ``product_category`` value."""
    return clean.groupBy("product_category").agg(F.count("click_ts").alias("category_click_count"))


def ordinal_dictionary(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, value, idx): zero-based index of each distinct value in UTF-8 byte order, null first."""
    return dense_indexes(clean, columns or ENCODED_COLUMNS)


def click_dimensions(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Everything keyed by (device_type, product_category), from one aggregate over the cleaned rows.

    Returns the dimension table (device_type, product_category, device_cat_click_count,
    category_click_count, device_type_idx, product_category_idx) and the one-row global ranges
    (``<m>_min``/``<m>_max`` of every measure), both derived from that aggregate. It is written to the
    shared folder once: the clicks are read once for it, and Spark plans the joins by its real size.
    """
    range_aggs = []
    for m in MEASURES:
        range_aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    pairs = clean.groupBy("device_type", "product_category").agg(
        F.count("click_ts").alias("device_cat_click_count"), *range_aggs
    )
    pairs = stage_table(clean.sparkSession, pairs, "click-dimensions")
    ranges = pairs.agg(
        *[F.min(f"{m}_min").alias(f"{m}_min") for m in MEASURES],
        *[F.max(f"{m}_max").alias(f"{m}_max") for m in MEASURES],
    )
    dictionary = dense_indexes(pairs, ENCODED_COLUMNS)
    devices_idx = dictionary.where(F.col("column") == "device_type").select(
        F.col("value").alias("device_type"), F.col("idx").alias("device_type_idx")
    )
    categories_idx = dictionary.where(F.col("column") == "product_category").select(
        F.col("value").alias("product_category"), F.col("idx").alias("product_category_idx")
    )
    per_category = Window.partitionBy("product_category")
    dims = pairs.select(
        "device_type",
        "product_category",
        "device_cat_click_count",
        F.sum("device_cat_click_count").over(per_category).alias("category_click_count"),
    )
    dims = null_safe_join(dims, devices_idx, ["device_type"])
    dims = null_safe_join(dims, categories_idx, ["product_category"])
    return dims, ranges


# ---------------------------------------------------------------- user and product aggregates


def user_month_totals(clean: DataFrame) -> DataFrame:
    """(user_id, click_month): sum of page_views and mean purchase_amt; month of year in UTC, null a group."""
    return (
        clean.select("user_id", F.month(utc_wall_clock(F.col("click_ts"))).alias("click_month"), "page_views", "purchase_amt")
        .groupBy("user_id", "click_month")
        .agg(F.sum("page_views").alias("user_month_views"), F.avg("purchase_amt").alias("user_month_purchase"))
    )


def user_totals(clean: DataFrame) -> DataFrame:
    """Per user: total page views, mean purchase amount and count of rows with a timestamp."""
    return clean.groupBy("user_id").agg(
        F.sum("page_views").alias("user_total_views"),
        F.avg("purchase_amt").alias("user_avg_purchase"),
        F.count("click_ts").alias("user_click_count"),
    )


def product_totals(clean: DataFrame) -> DataFrame:
    """Per product: mean purchase amount and count of rows with a timestamp."""
    return clean.groupBy("product_id").agg(
        F.avg("purchase_amt").alias("product_avg_purchase"), F.count("click_ts").alias("product_click_count")
    )


def _user_month_rollup(rows: DataFrame) -> DataFrame:
    """(user, month) partial sums, then user totals rolled up from them with a window of at most 13 rows."""
    partial = rows.groupBy("user_id", "click_month").agg(
        F.sum("page_views").alias("user_month_views"),
        F.sum("purchase_amt").alias("_amt_sum"),
        F.count("purchase_amt").alias("_amt_n"),
        F.count("click_ts").alias("_ts_n"),
    )
    per_user = Window.partitionBy("user_id")
    return partial.select(
        "user_id",
        "click_month",
        "user_month_views",
        F.try_divide(F.col("_amt_sum"), F.col("_amt_n")).alias("user_month_purchase"),
        F.sum("user_month_views").over(per_user).alias("user_total_views"),
        F.try_divide(F.sum("_amt_sum").over(per_user), F.sum("_amt_n").over(per_user)).alias("user_avg_purchase"),
        F.sum("_ts_n").over(per_user).alias("user_click_count"),
    )


def _with_group_aggregates(rows: DataFrame, strategy: str) -> DataFrame:
    if strategy == "window":
        user = Window.partitionBy("user_id")
        user_month = Window.partitionBy("user_id", "click_month")
        product = Window.partitionBy("product_id")
        return rows.select(
            "*",
            F.sum("page_views").over(user).alias("user_total_views"),
            F.avg("purchase_amt").over(user).alias("user_avg_purchase"),
            F.count("click_ts").over(user).alias("user_click_count"),
            F.sum("page_views").over(user_month).alias("user_month_views"),
            F.avg("purchase_amt").over(user_month).alias("user_month_purchase"),
            F.avg("purchase_amt").over(product).alias("product_avg_purchase"),
            F.count("click_ts").over(product).alias("product_click_count"),
        )
    if strategy == "join":
        with_user = null_safe_join(rows, _user_month_rollup(rows), ["user_id", "click_month"])
        return with_user.join(product_totals(rows), "product_id")
    raise ValueError(f"unknown strategy {strategy!r}; use 'window' or 'join'")


def click_features(
    clean: DataFrame, strategy: str = "join", distinct: bool = True, observation: Observation | None = None
) -> DataFrame:
    """The 18-column feature table over cleaned clicks; see the module docstring for ``strategy``.

    With ``distinct`` (the default) each distinct feature row is returned once, so separate clicks with
    equal features merge. Pass ``distinct=False`` to keep one row per click. An ``observation`` receives
    ``rows``, the number of cleaned clicks, when the result is computed.
    """
    rows = clean.select(
        "user_id",
        "product_id",
        "click_ts",
        F.month(utc_wall_clock(F.col("click_ts"))).alias("click_month"),
        *MEASURES,
        *ENCODED_COLUMNS,
    )
    rows = _with_group_aggregates(rows, strategy)
    dims, ranges = click_dimensions(clean)
    r = scalars(ranges)
    rows = null_safe_join(rows, dims, ENCODED_COLUMNS)
    out = rows.select(
        "user_id",
        "product_id",
        "device_type_idx",
        "product_category_idx",
        *[scaled(m, r) for m in MEASURES],
        "user_total_views",
        "user_avg_purchase",
        "user_click_count",
        "user_month_views",
        "user_month_purchase",
        "product_avg_purchase",
        "product_click_count",
        "category_click_count",
        "device_cat_click_count",
        *interaction_expressions(),
    )
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    return out.distinct() if distinct else out
