"""Streaming jobs: equal to their batch forms, and exactly-once across a stop and a restart."""

import tempfile

from pyspark.sql import functions as F

from sparkfeat.plans import events, scoring, streams
from sparkfeat.schemas import STREAM_EVENTS
from sparkfeat.sources.tables import read_table
from sparkfeat.streaming import jobs
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows


def _split_into_files(spark, df, folder, parts):
    """Land ``df`` as ``parts`` Parquet files, one write per part, in a folder the stream watches."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_event_ingest_stream_matches_sql(spark, sf001):
    assert_matches_sql(streams.event_ingest_stream(spark, sf001), sf001, events.EVENT_INGEST_STREAM_SQL, rel=1e-9)


def test_stream_user_totals_matches_sql(spark, odd):
    assert_matches_sql(streams.stream_user_totals(spark, odd), odd, events.STREAM_USER_TOTALS_SQL, rel=1e-6)


def test_request_stream_equals_batch(spark, sf001):
    stream = streams.request_scoring_stream(spark, sf001)
    batch = scoring.request_scoring_job(spark, sf001)
    assert_same_rows(spark_rows(stream), spark_rows(batch))


def test_ingest_restart_is_exactly_once(spark, odd):
    land = tempfile.mkdtemp(prefix="land-")
    root = tempfile.mkdtemp(prefix="ingest-")
    messages = read_table(spark, odd, "stream_events")
    first, second = messages.where(F.col("kafka_partition") < 4), messages.where(F.col("kafka_partition") >= 4)
    _split_into_files(spark, first, land, 3)
    paths = jobs.IngestPaths.under(root)
    jobs.ingest_events(spark, land, paths, files_per_trigger=1)
    jobs.ingest_events(spark, land, paths, files_per_trigger=1)
    _split_into_files(spark, second, land, 2)
    typed = jobs.ingest_events(spark, land, paths, files_per_trigger=1)
    quarantined = jobs.quarantine_table(spark, paths)
    total = typed.count() + quarantined.count()
    assert total == messages.count()
    keys = typed.select("kafka_partition", "kafka_offset").unionByName(quarantined.select("kafka_partition", "kafka_offset"))
    assert keys.distinct().count() == total


def test_user_totals_restart_and_order_independent(spark, odd):
    land = tempfile.mkdtemp(prefix="land-")
    root = tempfile.mkdtemp(prefix="totals-")
    messages = read_table(spark, odd, "stream_events")
    late_first = messages.where(F.col("kafka_offset") % 2 == 1)
    rest = messages.where(F.col("kafka_offset") % 2 == 0)
    _split_into_files(spark, late_first, land, 2)
    jobs.running_user_totals(spark, land, root, files_per_trigger=1)
    _split_into_files(spark, rest, land, 2)
    totals = jobs.running_user_totals(spark, land, root, files_per_trigger=1)
    assert_matches_sql(totals.select(*jobs.TOTAL_COLUMNS), odd, events.STREAM_USER_TOTALS_SQL, rel=1e-6)


def test_request_stream_restart_answers_once(spark, sf001):
    land = tempfile.mkdtemp(prefix="land-")
    root = tempfile.mkdtemp(prefix="scoring-")
    requests = read_table(spark, sf001, "scoring_requests")
    weights = read_table(spark, sf001, "model_weights")
    _split_into_files(spark, requests.where(F.col("request_id") % 3 == 0), land, 2)
    jobs.score_request_stream(spark, land, weights, root)
    _split_into_files(spark, requests.where(F.col("request_id") % 3 != 0), land, 2)
    answers = jobs.score_request_stream(spark, land, weights, root)
    assert answers.count() == requests.count()
    assert answers.select("request_id").distinct().count() == requests.count()


def test_published_events_ingest_back(spark, sf001):
    land = tempfile.mkdtemp(prefix="publish-")
    root = tempfile.mkdtemp(prefix="ingest-")
    typed = events.decode_events(spark, sf001).where(F.col("valid")).drop("valid", "reason")
    jobs.publish_events(typed, landing=land)
    back = jobs.ingest_events(spark, land, jobs.IngestPaths.under(root))
    fields = ["kafka_partition", "kafka_offset"] + [c for c in typed.columns if c.startswith(("event", "user", "product", "click", "page", "purchase", "business", "producer", "device"))]
    assert sorted(spark_rows(back.select(*fields))) == sorted(spark_rows(typed.select(*fields)))
    assert jobs.quarantine_table(spark, jobs.IngestPaths.under(root)).count() == 0


def test_streams_on_an_empty_landing_folder(spark):
    land = tempfile.mkdtemp(prefix="land-")
    spark.createDataFrame([], STREAM_EVENTS).write.mode("append").parquet(land)
    assert jobs.running_user_totals(spark, land, tempfile.mkdtemp(prefix="totals-")).count() == 0
    paths = jobs.IngestPaths.under(tempfile.mkdtemp(prefix="ingest-"))
    assert jobs.ingest_events(spark, land, paths).count() == 0
    assert jobs.quarantine_table(spark, paths).count() == 0


def test_an_older_message_that_lands_later_counts(spark, odd):
    land, root = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="totals-")
    messages = read_table(spark, odd, "stream_events")
    newest = messages.agg(F.max("broker_ts")).first()[0]
    _split_into_files(spark, messages.where(F.col("broker_ts") == newest), land, 1)
    jobs.running_user_totals(spark, land, root)
    _split_into_files(spark, messages.where(F.col("broker_ts") < newest), land, 1)
    totals = jobs.running_user_totals(spark, land, root)
    assert_matches_sql(totals.select(*jobs.TOTAL_COLUMNS), odd, events.STREAM_USER_TOTALS_SQL, rel=1e-6)


def test_compacted_totals_equal_the_update_log(spark, odd):
    land = tempfile.mkdtemp(prefix="land-")
    root = tempfile.mkdtemp(prefix="totals-")
    messages = read_table(spark, odd, "stream_events")
    _split_into_files(spark, messages.where(F.col("kafka_partition") < 5), land, 2)
    jobs.running_user_totals(spark, land, root, files_per_trigger=1)
    first = jobs.compact_user_totals(spark, root)
    assert first is not None and jobs.compact_user_totals(spark, root) == first
    _split_into_files(spark, messages.where(F.col("kafka_partition") >= 5), land, 2)
    totals = jobs.running_user_totals(spark, land, root, files_per_trigger=1)
    assert_matches_sql(totals.select(*jobs.TOTAL_COLUMNS), odd, events.STREAM_USER_TOTALS_SQL, rel=1e-6)
    jobs.compact_user_totals(spark, root)
    again = jobs.current_user_totals(spark, root)
    assert_matches_sql(again.select(*jobs.TOTAL_COLUMNS), odd, events.STREAM_USER_TOTALS_SQL, rel=1e-6)
