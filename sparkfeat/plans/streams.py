"""Streaming queries over the landed tables: each runs its stream to completion and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.schemas import STREAM_EVENTS
from sparkfeat.session import run_dir
from sparkfeat.sources.tables import read_table, table_path
from sparkfeat.streaming import events as ev
from sparkfeat.streaming import jobs


def event_ingest_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed event table from the landed messages, read as a stream; rejects go to quarantine."""
    paths = jobs.IngestPaths.under(root or run_dir(spark, "event-ingest"))
    return jobs.ingest_events(spark, table_path(folder, "stream_events"), paths)


def stream_user_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running per-user totals over de-duplicated events, read as a stream."""
    return jobs.running_user_totals(spark, table_path(folder, "stream_events"), root or run_dir(spark, "user-totals"))


def request_scoring_stream(spark: SparkSession, folder: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """Scoring requests answered as a stream by the stored model of ``run_id`` (default: the smallest)."""
    return jobs.score_request_stream(
        spark, table_path(folder, "scoring_requests"), read_table(spark, folder, "model_weights"),
        root or run_dir(spark, "request-stream"), run_id,
    )


def stream_health_by_minute(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Messages, rejects and delivery delays per minute of arrival, read as a stream."""
    return jobs.health_by_minute(spark, table_path(folder, "stream_events"), root or run_dir(spark, "stream-health"))


def publish_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the valid events as keyed messages to a landing folder, as a stream, and read all of the folder back."""
    root = root or run_dir(spark, "published")
    decoded = ev.decode_events(jobs.read_stream(spark, table_path(folder, "stream_events"), STREAM_EVENTS))
    jobs.publish_events(decoded.where("valid"), landing=f"{root}/messages", checkpoint=f"{root}/_checkpoint")
    landed = spark.read.schema(STREAM_EVENTS).parquet(f"{root}/messages")
    return ev.decode_events(landed, keep_raw=True).select(F.lit("ml_stream").alias("topic"), "msg_key", *ev.EVENT_FIELDS)
