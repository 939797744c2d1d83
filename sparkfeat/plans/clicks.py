"""Batch click queries over ``click_log``: cleaning, group aggregates, encodings, scaling, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfeat.operators import clean as cl
from sparkfeat.operators import features as ft
from sparkfeat.operators import history as hs
from sparkfeat.operators import partitioning as pt
from sparkfeat.operators import stats as st
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import read_table


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_clicks(_clicks(spark, folder))


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with positive purchase amount and duration."""
    return cl.filter_positive(_clicks(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One click per (user, product, timestamp) with a fixed survivor."""
    return cl.dedup_by_key(_clicks(spark, folder))


def filter_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with a non-negative page-view count."""
    return cl.filter_non_negative(_clicks(spark, folder))


def clean_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned clicks: positive values, one row per click key, non-negative views."""
    return _clean(spark, folder)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many click rows cleaning kept and removed."""
    raw = _clicks(spark, folder)
    return st.cleaning_report(raw, cl.clean_clicks(raw))


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Global minimum and maximum of the three scaled measures after cleaning."""
    return ft.column_ranges(_clean(spark, folder))


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ft.user_totals(_clean(spark, folder))


def user_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ft.user_month_totals(_clean(spark, folder))


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ft.product_totals(_clean(spark, folder))


def category_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ft.category_click_counts(_clean(spark, folder))


def device_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ft.device_category_counts(_clean(spark, folder))


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    return ft.ordinal_dictionary(_clean(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.calendar_features(_clicks(spark, folder))


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.interaction_features(_clean(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return ft.minmax_scale(_clean(spark, folder))


def _staged_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned clicks written once to the shared folder; the feature branches all read this table."""
    return stage_table(spark, _clean(spark, folder), "clean-clicks")


def click_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 18-column feature table: totals of users and products are aggregated, then joined to their clicks."""
    return ft.click_features(_staged_clean(spark, folder))


def click_features_by_join(spark: SparkSession, folder: str) -> DataFrame:
    """The same feature table with group aggregates joined back to rows (skew-tolerant)."""
    return ft.click_features(_staged_clean(spark, folder), strategy="join")


def click_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about each click's user and product just before the click."""
    return hs.click_history_features(_clean(spark, folder))


def click_preview(spark: SparkSession, folder: str) -> DataFrame:
    return st.preview(_clicks(spark, folder), 5)


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    return st.key_skew_report(_clicks(spark, folder), "user_id", 10)


def repartition_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    return pt.repartition_by_key(_clicks(spark, folder), n, "user_id")


def rebalance(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    return pt.rebalance(_clicks(spark, folder), n)


# ---------------------------------------------------------------- DuckDB statements of the same results

CLICK_COLUMNS_SQL = (
    "user_id, product_id, click_ts, click_duration, page_views, purchase_amt, device_type, product_category"
)

DEDUP_BY_KEY_SQL = f"""
SELECT {CLICK_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, product_id, click_ts
    ORDER BY click_duration ASC NULLS FIRST, page_views ASC NULLS FIRST, purchase_amt ASC NULLS FIRST,
             device_type ASC NULLS FIRST, product_category ASC NULLS FIRST) AS rn
  FROM click_log) WHERE rn = 1
"""

FILTER_POSITIVE_SQL = "SELECT * FROM click_log WHERE purchase_amt > 0 AND click_duration > 0"

FILTER_NON_NEGATIVE_SQL = "SELECT * FROM click_log WHERE page_views >= 0"

CLEAN_CLICKS_SQL = f"""
SELECT {CLICK_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, product_id, click_ts
    ORDER BY click_duration ASC NULLS FIRST, page_views ASC NULLS FIRST, purchase_amt ASC NULLS FIRST,
             device_type ASC NULLS FIRST, product_category ASC NULLS FIRST) AS rn
  FROM click_log WHERE purchase_amt > 0 AND click_duration > 0)
WHERE rn = 1 AND page_views >= 0
"""

CLEANING_REPORT_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT (SELECT count(*) FROM click_log) AS rows_in,
       (SELECT count(*) FROM c) AS rows_out,
       (SELECT count(*) FROM click_log) - (SELECT count(*) FROM c) AS rows_removed,
       round(100.0 * ((SELECT count(*) FROM click_log) - (SELECT count(*) FROM c)) / (SELECT count(*) FROM click_log), 2)
         AS pct_removed
"""

COLUMN_RANGES_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT min(click_duration) AS click_duration_min, max(click_duration) AS click_duration_max,
       min(page_views) AS page_views_min, max(page_views) AS page_views_max,
       min(purchase_amt) AS purchase_amt_min, max(purchase_amt) AS purchase_amt_max FROM c
"""

USER_TOTALS_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT user_id, CAST(sum(page_views) AS BIGINT) AS user_total_views, avg(purchase_amt) AS user_avg_purchase,
       count(click_ts) AS user_click_count FROM c GROUP BY user_id
"""

USER_MONTH_TOTALS_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT user_id, CAST(month(click_ts AT TIME ZONE 'UTC') AS INTEGER) AS click_month,
       CAST(sum(page_views) AS BIGINT) AS user_month_views, avg(purchase_amt) AS user_month_purchase
FROM c GROUP BY 1, 2
"""

PRODUCT_TOTALS_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT product_id, avg(purchase_amt) AS product_avg_purchase, count(click_ts) AS product_click_count
FROM c GROUP BY product_id
"""

CATEGORY_CLICK_COUNTS_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT product_category, count(click_ts) AS category_click_count FROM c GROUP BY product_category
"""

DEVICE_CATEGORY_COUNTS_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT device_type, product_category, count(click_ts) AS device_cat_click_count
FROM c GROUP BY device_type, product_category
"""

ORDINAL_ENCODE_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT 'device_type' AS "column", device_type AS value,
       CAST(row_number() OVER (ORDER BY device_type ASC NULLS FIRST) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT device_type FROM c)
UNION ALL
SELECT 'product_category', product_category,
       CAST(row_number() OVER (ORDER BY product_category ASC NULLS FIRST) - 1 AS INTEGER)
FROM (SELECT DISTINCT product_category FROM c)
"""

CALENDAR_FEATURES_SQL = """
SELECT *, CAST(hour(click_ts AT TIME ZONE 'UTC') AS INTEGER) AS click_hour,
       CAST(dayofweek(click_ts AT TIME ZONE 'UTC') + 1 AS INTEGER) AS click_weekday,
       CAST(month(click_ts AT TIME ZONE 'UTC') AS INTEGER) AS click_month
FROM click_log
"""

INTERACTION_FEATURES_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT *, click_duration * page_views AS click_views_product,
       purchase_amt / (page_views + 1.0) AS purchase_views_ratio FROM c
"""

MINMAX_SCALE_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL}),
r AS (SELECT min(click_duration) dmin, max(click_duration) dmax, min(page_views) vmin, max(page_views) vmax,
             min(purchase_amt) amin, max(purchase_amt) amax FROM c)
SELECT c.*,
  CASE WHEN dmax = dmin THEN 0.0 ELSE (click_duration - dmin) / (dmax - dmin) END AS click_duration_norm,
  CASE WHEN vmax = vmin THEN 0.0 ELSE CAST(page_views - vmin AS DOUBLE) / (vmax - vmin) END AS page_views_norm,
  CASE WHEN amax = amin THEN 0.0 ELSE (purchase_amt - amin) / (amax - amin) END AS purchase_amt_norm
FROM c CROSS JOIN r
"""

CLICK_FEATURES_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL}),
rw AS (SELECT *, month(click_ts AT TIME ZONE 'UTC') AS click_month FROM c),
r AS (SELECT min(click_duration) dmin, max(click_duration) dmax, min(page_views) vmin, max(page_views) vmax,
             min(purchase_amt) amin, max(purchase_amt) amax FROM c),
dev AS (SELECT device_type, row_number() OVER (ORDER BY device_type ASC NULLS FIRST) - 1 AS idx
        FROM (SELECT DISTINCT device_type FROM c)),
cat AS (SELECT product_category, row_number() OVER (ORDER BY product_category ASC NULLS FIRST) - 1 AS idx
        FROM (SELECT DISTINCT product_category FROM c)),
f AS (
  SELECT rw.user_id, rw.product_id,
    CAST(dev.idx AS INTEGER) AS device_type_idx, CAST(cat.idx AS INTEGER) AS product_category_idx,
    CASE WHEN dmax = dmin THEN 0.0 ELSE (click_duration - dmin) / (dmax - dmin) END AS click_duration_norm,
    CASE WHEN vmax = vmin THEN 0.0 ELSE CAST(page_views - vmin AS DOUBLE) / (vmax - vmin) END AS page_views_norm,
    CASE WHEN amax = amin THEN 0.0 ELSE (purchase_amt - amin) / (amax - amin) END AS purchase_amt_norm,
    CAST(sum(page_views) OVER (PARTITION BY rw.user_id) AS BIGINT) AS user_total_views,
    avg(purchase_amt) OVER (PARTITION BY rw.user_id) AS user_avg_purchase,
    count(click_ts) OVER (PARTITION BY rw.user_id) AS user_click_count,
    CAST(sum(page_views) OVER (PARTITION BY rw.user_id, click_month) AS BIGINT) AS user_month_views,
    avg(purchase_amt) OVER (PARTITION BY rw.user_id, click_month) AS user_month_purchase,
    avg(purchase_amt) OVER (PARTITION BY rw.product_id) AS product_avg_purchase,
    count(click_ts) OVER (PARTITION BY rw.product_id) AS product_click_count,
    count(click_ts) OVER (PARTITION BY rw.product_category) AS category_click_count,
    count(click_ts) OVER (PARTITION BY rw.device_type, rw.product_category) AS device_cat_click_count,
    click_duration * page_views AS click_views_product,
    purchase_amt / (page_views + 1.0) AS purchase_views_ratio
  FROM rw CROSS JOIN r
  LEFT JOIN dev ON rw.device_type IS NOT DISTINCT FROM dev.device_type
  LEFT JOIN cat ON rw.product_category IS NOT DISTINCT FROM cat.product_category)
SELECT DISTINCT * FROM f
"""

CLICK_FEATURES_BY_JOIN_SQL = CLICK_FEATURES_SQL

CLICK_PREVIEW_SQL = f"""
SELECT * FROM click_log ORDER BY user_id ASC NULLS FIRST, product_id ASC NULLS FIRST, click_ts ASC NULLS FIRST,
  click_duration ASC NULLS FIRST, page_views ASC NULLS FIRST, purchase_amt ASC NULLS FIRST,
  device_type ASC NULLS FIRST, product_category ASC NULLS FIRST LIMIT 5
"""

KEY_SKEW_REPORT_SQL = """
SELECT user_id, count(*) AS clicks, count(*) / (SELECT count(*) FROM click_log) AS share
FROM click_log GROUP BY user_id ORDER BY clicks DESC, user_id ASC LIMIT 10
"""

CLICK_HISTORY_FEATURES_SQL = f"""
SELECT user_id, product_id, click_ts, count(*) OVER u AS user_clicks_before, CAST(coalesce(sum(page_views) OVER u, 0) AS BIGINT) AS user_views_before,
  avg(purchase_amt) OVER u AS user_avg_purchase_before, (epoch_us(click_ts) - epoch_us(max(click_ts) OVER u)) / 1e6 AS seconds_since_last_click,
  count(*) OVER p AS product_clicks_before, avg(purchase_amt) OVER p AS product_avg_purchase_before
FROM ({CLEAN_CLICKS_SQL}) WHERE click_ts IS NOT NULL
WINDOW u AS (PARTITION BY user_id ORDER BY epoch_us(click_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  p AS (PARTITION BY product_id ORDER BY epoch_us(click_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
