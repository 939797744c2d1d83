"""Batch queries over the landed event messages (``stream_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.operators import clean as cl
from sparkfeat.operators import features as ft
from sparkfeat.plans.clicks import CLICK_FEATURES_SQL
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import read_table
from sparkfeat.streaming import events as ev


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_events")


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.decode_events(_messages(spark, folder))


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.encode_events(ev.decode_events(_messages(spark, folder)).where(F.col("valid")))


def event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_dedup(ev.decode_events(_messages(spark, folder), keep_raw=True))


def event_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.reject_report(ev.decode_events(_messages(spark, folder)))


def event_click_features(spark: SparkSession, folder: str) -> DataFrame:
    """The click feature table built from de-duplicated stream events instead of batch clicks."""
    clicks = ev.events_as_clicks(event_dedup(spark, folder))
    cleaned = stage_table(spark, cl.clean_clicks(clicks), "event-clicks")
    return ft.click_features(cleaned, strategy="join")


def stream_user_totals_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user event totals computed in one batch pass; the streaming job must reach the same table."""
    return ev.user_totals(event_dedup(spark, folder))


# ---------------------------------------------------------------- DuckDB statements of the same results

_WHOLE = r"^\s*([+-]?\d+)\s*$"
_DEC = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"
_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _whole(f: str, t: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_matches(r_{f}, '{_WHOLE}') THEN regexp_extract(r_{f}, '{_WHOLE}', 1) END AS {t})"


def _double(f: str) -> str:
    v = f"TRY_CAST(CASE WHEN regexp_matches(r_{f}, '{_DEC}') THEN regexp_extract(r_{f}, '{_DEC}', 1) END AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _clock(f: str) -> str:
    return (f"CASE WHEN regexp_matches(r_{f}, '{_CLOCK}') THEN "
            f"try_strptime(r_{f}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END")


_FIELDS = ev.EVENT_FIELDS
_TYPED = {
    "event_id": _whole("event_id", "BIGINT"),
    "user_id": _whole("user_id", "INTEGER"),
    "product_id": _whole("product_id", "INTEGER"),
    "product_category": "r_product_category",
    "device_type": "r_device_type",
    "click_duration": _double("click_duration"),
    "page_views": _whole("page_views", "INTEGER"),
    "purchase_amt": _double("purchase_amt"),
    "business_ts": _clock("business_ts"),
    "producer_ts": _clock("producer_ts"),
}
_REQ = ["event_id", "user_id", "product_id", "business_ts"]

DECODED_RAW_SQL = f"""
SELECT kafka_partition, kafka_offset,
  {", ".join(f"CASE WHEN reason IS NULL THEN t_{f} END AS {f}" for f in _FIELDS)},
  broker_ts, reason IS NULL AS valid, reason, msg_key, msg_value
FROM (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN {" OR ".join(f"r_{f} IS NULL" for f in _REQ)} THEN 'missing_field'
                 WHEN {" OR ".join(f"t_{f} IS NULL" for f in _REQ)} THEN 'bad_type' END AS reason
  FROM (
    SELECT *, {", ".join(f"{_TYPED[f]} AS t_{f}" for f in _FIELDS)}
    FROM (
      SELECT *, {", ".join(f"CASE WHEN r0 IS NULL THEN json_extract_string(msg_value, '$.\"{f}\"') END AS r_{f}" for f in _FIELDS)}
      FROM (
        SELECT *, CASE WHEN msg_value IS NULL OR regexp_matches(msg_value, '^\\s*$') THEN 'empty'
                       WHEN NOT coalesce(json_valid(msg_value), false) THEN 'malformed'
                       WHEN json_type(msg_value) <> 'OBJECT' THEN 'malformed' END AS r0
        FROM stream_events))))
"""

DECODE_EVENTS_SQL = f"""
SELECT kafka_partition, kafka_offset, {", ".join(_FIELDS)}, broker_ts, valid, reason FROM ({DECODED_RAW_SQL})
"""

EVENT_DEDUP_SQL = f"""
SELECT kafka_partition, kafka_offset, {", ".join(_FIELDS)}, broker_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_key, msg_value
                               ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn
  FROM ({DECODED_RAW_SQL}) WHERE valid)
WHERE rn = 1
"""

EVENT_REJECT_REPORT_SQL = f"""
SELECT reason, count(*) AS messages FROM ({DECODED_RAW_SQL}) WHERE NOT valid GROUP BY reason
"""

STREAM_USER_TOTALS_SQL = f"""
SELECT user_id, count(*) AS events, CAST(sum(page_views) AS BIGINT) AS total_page_views,
       avg(purchase_amt) AS avg_purchase, max(business_ts) AS last_business_ts
FROM ({EVENT_DEDUP_SQL}) GROUP BY user_id
"""

EVENT_INGEST_STREAM_SQL = f"""
SELECT kafka_partition, kafka_offset, {", ".join(_FIELDS)}, broker_ts FROM ({DECODED_RAW_SQL}) WHERE valid
"""

EVENTS_AS_CLICKS_SQL = f"""
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(product_id AS BIGINT) AS product_id, business_ts AS click_ts,
       click_duration, page_views, purchase_amt, device_type, product_category
FROM ({EVENT_DEDUP_SQL})
"""

EVENT_CLICK_FEATURES_SQL = CLICK_FEATURES_SQL.replace("FROM click_log", f"FROM ({EVENTS_AS_CLICKS_SQL})")


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be used, with their raw key and value and the reason, as the ingest job
    quarantines them."""
    decoded = ev.decode_events(_messages(spark, folder), keep_raw=True)
    return decoded.where(~F.col("valid")).select("kafka_partition", "kafka_offset", "msg_key", "msg_value", "broker_ts", "reason")


EVENT_QUARANTINE_SQL = f"""
SELECT kafka_partition, kafka_offset, msg_key, msg_value, broker_ts, reason FROM ({DECODED_RAW_SQL}) WHERE NOT valid
"""

STREAM_HEALTH_BY_MINUTE_SQL = f"""
SELECT date_trunc('minute', broker_ts) AS minute_start, count(*) AS messages, count(*) FILTER (WHERE NOT valid) AS rejected,
  avg(d) AS avg_delay_seconds, max(d) AS max_delay_seconds
FROM (SELECT *, CASE WHEN valid THEN (epoch_us(broker_ts) - epoch_us(producer_ts)) / 1e6 END AS d FROM ({DECODED_RAW_SQL})) GROUP BY 1
"""
