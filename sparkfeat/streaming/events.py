"""Typing, validating, encoding and de-duplicating click event messages.

A message has ``msg_key`` (the user id as text) and ``msg_value`` (a JSON object with event_id, user_id,
product_id, product_category, device_type, click_duration, page_views, purchase_amt, business_ts and
producer_ts). Messages are located by (kafka_partition, kafka_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.functions import json_values as jv
from sparkfeat.functions.fence import fence
from sparkfeat.functions.time import format_utc, parse_utc

EVENT_FIELDS = [
    "event_id", "user_id", "product_id", "product_category", "device_type",
    "click_duration", "page_views", "purchase_amt", "business_ts", "producer_ts",
]
"""The ten fields of an event, in wire order."""

DECODED_COLUMNS = ["kafka_partition", "kafka_offset"] + EVENT_FIELDS + ["broker_ts"]

REJECT_REASONS = ["empty", "malformed", "missing_field", "bad_type"]
"""Why a message cannot be used, tested in this order."""


def decode_events(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type each message; ``valid`` and ``reason`` tell whether it can be used.

    Valid messages are JSON objects whose event_id, user_id and product_id are whole numbers (JSON numbers
    or strings holding one) and whose business_ts is ``yyyy-MM-dd HH:mm:ss`` text. The reason is the first
    of 'empty' (null or blank value), 'malformed' (not a JSON object), 'missing_field' (a required field
    absent or null) and 'bad_type'. Other numeric fields take numbers or numeric strings, else null;
    times are UTC. Invalid rows have null event fields. ``keep_raw`` also returns msg_key and msg_value.
    """
    passthrough = ["kafka_partition", "kafka_offset", "broker_ts", "msg_key", "msg_value"]
    # Parse once, then read fields from the parsed map in later projections: a parsed value referenced
    # many times would otherwise be re-parsed inside every conditional branch that uses it.
    parsed = messages.select(*passthrough, jv.parse_object(F.col("msg_value")).alias("_obj"))
    raw = parsed.select(*passthrough, "_obj", *[jv.field(F.col("_obj"), f).alias(f"_raw_{f}") for f in EVENT_FIELDS])
    r = {f: F.col(f"_raw_{f}") for f in EVENT_FIELDS}
    typed = {
        "event_id": jv.as_whole(r["event_id"], "long"),
        "user_id": jv.as_whole(r["user_id"], "int"),
        "product_id": jv.as_whole(r["product_id"], "int"),
        "product_category": r["product_category"],
        "device_type": r["device_type"],
        "click_duration": jv.as_double(r["click_duration"]),
        "page_views": jv.as_whole(r["page_views"], "int"),
        "purchase_amt": jv.as_double(r["purchase_amt"]),
        "business_ts": F.when(r["business_ts"].rlike(jv.WALL_CLOCK_TEXT), parse_utc(r["business_ts"])),
        "producer_ts": F.when(r["producer_ts"].rlike(jv.WALL_CLOCK_TEXT), parse_utc(r["producer_ts"])),
    }
    required = ["event_id", "user_id", "product_id", "business_ts"]
    typed_rows = raw.select(
        *passthrough, F.col("_obj").isNull().alias("_malformed"),
        *[r[f].isNull().alias(f"_absent_{f}") for f in required],
        *[typed[f].alias(f) for f in EVENT_FIELDS],
    )
    missing = F.lit(False)
    bad = F.lit(False)
    for f in required:
        missing = missing | F.col(f"_absent_{f}")
        bad = bad | F.col(f).isNull()
    value = F.col("msg_value")
    reason = (
        F.when(value.isNull() | value.rlike(r"^\s*$"), F.lit("empty"))
        .when(F.col("_malformed"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_type"))
    )
    staged = typed_rows.select(*passthrough, reason.alias("reason"), *EVENT_FIELDS)
    valid = F.col("reason").isNull()
    out = [
        "kafka_partition", "kafka_offset",
        *[F.when(valid, F.col(f)).alias(f) for f in EVENT_FIELDS],
        "broker_ts", valid.alias("valid"), "reason",
    ]
    if keep_raw:
        out += ["msg_key", "msg_value"]
    return fence(staged.select(*out))


def encode_events(events: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, msg_key, msg_value): the producer's wire format.

    ``msg_key`` is the user id as decimal text; ``msg_value`` a JSON object with the ten fields, times as
    UTC ``yyyy-MM-dd HH:mm:ss`` text and nulls written as JSON null.
    """
    fields = [
        format_utc(F.col(f)).alias(f) if f in ("business_ts", "producer_ts") else F.col(f)
        for f in EVENT_FIELDS
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(
        "kafka_partition", "kafka_offset", F.col("user_id").cast("string").alias("msg_key"), value.alias("msg_value")
    )


def event_dedup(decoded_raw: DataFrame) -> DataFrame:
    """Drop redelivered messages: equal msg_key (null equals null) and equal msg_value are one event.

    Input is ``decode_events(..., keep_raw=True)``. The copy with the earliest broker_ts, then the lowest
    partition and offset, survives. A grouped minimum over a struct combines copies map-side, and the
    result does not depend on arrival order.
    """
    valid = decoded_raw.where(F.col("valid"))
    rest = ["broker_ts", "kafka_partition", "kafka_offset"] + EVENT_FIELDS
    message = F.sha2(F.to_json(F.struct("msg_key", "msg_value")), 256).alias("_message")  # the texts themselves aren't moved
    first = valid.select(message, *rest).groupBy("_message").agg(F.min(F.struct(*rest)).alias("_first"))
    return first.select("_first.*").select(*DECODED_COLUMNS)


def reject_report(decoded: DataFrame) -> DataFrame:
    """(reason, messages): count of rejected messages per reason; copies count separately."""
    return decoded.where(~F.col("valid")).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def user_totals(events: DataFrame) -> DataFrame:
    """Per user: events, total page views, mean purchase amount and latest business timestamp."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("page_views").alias("total_page_views"),
        F.avg("purchase_amt").alias("avg_purchase"),
        F.max("business_ts").alias("last_business_ts"),
    )


def events_as_clicks(events: DataFrame) -> DataFrame:
    """Typed events in the click table's shape: ids as long and business_ts as the click time."""
    return events.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("business_ts").alias("click_ts"),
        "click_duration",
        "page_views",
        "purchase_amt",
        "device_type",
        "product_category",
    )
