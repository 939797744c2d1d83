"""Restartable Structured Streaming jobs over landed messages and scoring requests.

Outputs are exactly-once. Jobs that write several tables use ``foreachBatch`` and write batch ``b`` into a
``batch_id=b`` folder with overwrite: a batch replayed after a failure has the same id and the same input
(the file source logs its offsets before the batch runs), so the replay replaces its own output and never
adds to it. Stateless single-output jobs use the Parquet file sink, whose commit log is exactly-once.
There is no watermark on event times: late messages are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from sparkfeat.operators import scoring as sc
from sparkfeat.schemas import SCORING_REQUESTS, STREAM_EVENTS
from sparkfeat.sources.files import path_exists
from sparkfeat.streaming import events as ev


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files under ``path`` (a folder, or one file).

    New files dropped into the folder are picked up by later triggers.
    """
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch folders of a per-batch table, or an empty table when nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass
class IngestPaths:
    events: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(f"{root}/events", f"{root}/quarantine", f"{root}/_checkpoint")


QUARANTINE_COLUMNS = ["kafka_partition", "kafka_offset", "msg_key", "msg_value", "broker_ts", "reason"]


def ingest_events(spark: SparkSession, source: str, paths: IngestPaths, files_per_trigger: int | None = None) -> DataFrame:
    """Type landed messages into an event table and quarantine rejected ones with their reason.

    Processes everything available, then stops; run it again later (same ``paths``) to continue from the
    checkpoint. Returns the typed event table: one row per valid message, copies kept.
    """
    stream = read_stream(spark, source, STREAM_EVENTS, files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = ev.decode_events(batch, keep_raw=True).persist()
        decoded.where(F.col("valid")).select(*ev.DECODED_COLUMNS).write.mode("overwrite").parquet(
            f"{paths.events}/batch_id={batch_id}"
        )
        decoded.where(~F.col("valid")).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
            f"{paths.quarantine}/batch_id={batch_id}"
        )
        decoded.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), paths.checkpoint)
    return event_table(spark, paths)


def event_table(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    schema = ev.decode_events(spark.createDataFrame([], STREAM_EVENTS)).select(*ev.DECODED_COLUMNS).schema
    return _read_batches(spark, paths.events, schema).select(*ev.DECODED_COLUMNS)


def quarantine_table(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    schema = ev.decode_events(spark.createDataFrame([], STREAM_EVENTS), keep_raw=True).select(*QUARANTINE_COLUMNS).schema
    return _read_batches(spark, paths.quarantine, schema).select(*QUARANTINE_COLUMNS)


TOTAL_COLUMNS = ["user_id", "events", "total_page_views", "avg_purchase", "last_business_ts"]


def running_user_totals(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Per-user totals over de-duplicated valid events, kept up to date as messages arrive.

    The stream de-duplicates on (msg_key, msg_value) and aggregates per user in the state store; every
    trigger appends the users whose totals changed to ``<root>/updates/batch_id=<b>``. The current table
    takes each user's row from the latest batch. Copies of a message carry the same fields, so the totals
    do not depend on which copy arrives first, nor on arrival order or lateness.

    De-duplication is exact and remembers a digest of every distinct message.
    """
    stream = read_stream(spark, source, STREAM_EVENTS, files_per_trigger)
    decoded = ev.decode_events(stream, keep_raw=True).where(F.col("valid"))
    identity = F.sha2(F.to_json(F.struct("msg_key", "msg_value")), 256)
    unique = decoded.withColumn("message", identity).drop("msg_key", "msg_value").dropDuplicates(["message"])
    totals = unique.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("page_views").alias("total_page_views"),
        F.avg("purchase_amt").alias("avg_purchase"),
        F.max("business_ts").alias("last_business_ts"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")

    _run(totals.writeStream.outputMode("update").foreachBatch(write_batch), f"{root}/_checkpoint")
    return current_user_totals(spark, root)


TOTALS_SCHEMA = (
    "user_id int, events long, total_page_views long, avg_purchase double, last_business_ts timestamp, batch_id int"
)


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    folder = f"{root}/snapshots"
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(base)
        if s.isDirectory() and s.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{s.getPath().getName()}/_SUCCESS"))
    ]
    return max(done) if done else None


def _update_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows (as of their last batch) plus the update rows written after the snapshot."""
    upto = _latest_snapshot(spark, root)
    parts = []
    if upto is not None:
        snap = spark.read.schema(TOTALS_SCHEMA.replace(", batch_id int", "")).parquet(f"{root}/snapshots/upto={upto}")
        parts.append(snap.withColumn("batch_id", F.lit(upto)))
    if path_exists(spark, f"{root}/updates"):
        updates = spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/updates")
        parts.append(updates if upto is None else updates.where(F.col("batch_id") > upto))
    if not parts:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def current_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest totals: the newest snapshot, overridden by updates written after it."""
    rows = _update_rows(spark, root)
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct(*TOTAL_COLUMNS[1:]), "batch_id").alias("t"))
    return latest.select("user_id", "t.*")


def compact_user_totals(spark: SparkSession, root: str) -> int | None:
    """Write the current totals as ``<root>/snapshots/upto=<b>``, b the last batch written.

    Later reads start from the snapshot and prune the update folders up to b by their ``batch_id``, so
    read cost stops growing with the number of triggers. Nothing is deleted.
    """
    if not path_exists(spark, f"{root}/updates"):
        return None
    upto = spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/updates").agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, root):
        return upto
    current_user_totals(spark, root).write.mode("errorifexists").parquet(f"{root}/snapshots/upto={upto}")
    return upto


HEALTH_COLUMNS = ["minute_start", "messages", "rejected", "avg_delay_seconds", "max_delay_seconds"]


def health_by_minute(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Messages, rejects and delivery delays per minute of arrival, kept up to date as messages arrive.

    Minutes are event-time windows over ``broker_ts`` in the state store. They stay open: a message may land long after the
    others of its minute and still counts. The state is one row a minute. Every trigger writes the minutes that changed to
    ``<root>/updates/batch_id=<b>``; the table takes each minute from its latest batch.
    """
    decoded = ev.decode_events(read_stream(spark, source, STREAM_EVENTS, files_per_trigger))
    delay = F.when(F.col("valid"), F.unix_micros("broker_ts") - F.unix_micros("producer_ts")) / 1_000_000
    minutes = decoded.groupBy(F.window("broker_ts", "1 minute").alias("minute")).agg(
        F.count("*").alias("messages"), F.count_if(~F.col("valid")).alias("rejected"), F.avg(delay).alias("avg_delay_seconds"), F.max(delay).alias("max_delay_seconds")
    )
    changed = minutes.select(F.col("minute.start").alias("minute_start"), *HEALTH_COLUMNS[1:])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")

    _run(changed.writeStream.outputMode("update").foreachBatch(write_batch), f"{root}/_checkpoint")
    updates = _read_batches(spark, f"{root}/updates", StructType(changed.schema.fields).add("batch_id", IntegerType()))
    return updates.groupBy("minute_start").agg(F.max_by(F.struct(*HEALTH_COLUMNS[1:]), "batch_id").alias("m")).select("minute_start", "m.*")


SCORED_COLUMNS = ["request_id", "valid", "prediction", "confidence", "error"]


def score_request_stream(
    spark: SparkSession, requests_source: str, weights: DataFrame, root: str, run_id: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer scoring requests as they land, with the stored linear model of ``run_id``.

    Scoring is stateless, so the Parquet file sink (exactly-once through its commit log) appends answers
    and rejects to ``<root>/answers``. The model is read once and joined by broadcast to every batch.
    """
    model = sc.known_model(weights, run_id)
    stream = read_stream(spark, requests_source, SCORING_REQUESTS, files_per_trigger)
    scored = sc.score_requests(stream, model)
    _run(scored.writeStream.format("parquet").option("path", f"{root}/answers"), f"{root}/_checkpoint")
    return spark.read.schema(scored.schema).parquet(f"{root}/answers").select(*SCORED_COLUMNS)


PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
    "kafka.buffer.memory": "33554432",
}
"""Producer settings for the Kafka sink: leader acknowledgement, 3 retries, 16 KiB batches, 5 ms linger,
32 MiB buffer."""


def publish_events(
    events: DataFrame, topic: str = "ml_stream", landing: str | None = None,
    kafka_options: dict[str, str] | None = None, checkpoint: str | None = None,
):
    """Publish typed events as keyed JSON messages (see ``encode_events``) to ``topic``.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the messages go to Kafka through Spark's
    Kafka sink; otherwise they are appended to the Parquet folder ``landing`` with the columns a landed
    topic has (topic, msg_key, msg_value, kafka_partition, kafka_offset, broker_ts), which the ingest job
    reads. A streaming ``events`` needs ``checkpoint`` and runs until all available input is published.
    """
    encoded = ev.encode_events(events)
    if kafka_options:
        out = encoded.select(F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))
        options = {**PRODUCER_OPTIONS, **kafka_options, "topic": topic}
        if events.isStreaming:
            _run(out.writeStream.format("kafka").options(**options), checkpoint)
        else:
            out.write.format("kafka").options(**options).save()
        return
    if landing is None:
        raise ValueError("give kafka_options or a landing folder")
    landed = encoded.select(
        "kafka_offset", "kafka_partition", F.lit(topic).alias("topic"), "msg_key", "msg_value",
        F.current_timestamp().alias("broker_ts"),
    )
    if events.isStreaming:
        _run(landed.writeStream.format("parquet").option("path", landing), checkpoint)
    else:
        landed.write.mode("append").parquet(landing)
