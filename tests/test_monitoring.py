"""Point-in-time features, drift, stream health, revalidation and exact splits."""

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkfeat.functions import linear, running
from sparkfeat.operators import drift, history, metrics, revalidation, splits, versions
from sparkfeat.plans import clicks, events, labelled, scoring, streams
from sparkfeat.schemas import CLICK_LOG, FLOWER_SAMPLES, MEASUREMENTS, SCORING_REQUESTS, STREAM_EVENTS
from sparkfeat.sources.tables import read_table
from sparkfeat.streaming import jobs
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.test_streams import _split_into_files

QUERIES = {
    "history": (clicks.click_history_features, clicks.CLICK_HISTORY_FEATURES_SQL),
    "drift": (scoring.request_drift_report, scoring.REQUEST_DRIFT_REPORT_SQL),
    "revalidation": (scoring.registry_revalidation, scoring.REGISTRY_REVALIDATION_SQL),
    "versions": (labelled.dataset_version_diff, labelled.DATASET_VERSION_DIFF_SQL),
    "health": (streams.stream_health_by_minute, events.STREAM_HEALTH_BY_MINUTE_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, folder):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def _clicks(spark, seed, count):
    """Two thirds of the clicks are one user's, many at the same instant; some amounts are not a number."""
    draw, start = random.Random(seed), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(count):
        user = 7 if i % 3 else draw.randint(1, 40)
        amount = math.nan if i == count // 2 else round(draw.uniform(1, 90), 2)
        rows.append((user, draw.randint(1, 12), start + dt.timedelta(microseconds=draw.randint(0, count // 2) * 250_001), 1.0, draw.randint(0, 9), amount, "pc", "home"))
    return spark.createDataFrame(rows, CLICK_LOG), rows


def test_history_of_a_user_over_many_ranges(spark):
    given, rows = _clicks(spark, 5, 600)
    expected = []
    for user, product, at, _, _, _, *_ in rows:
        own = [r for r in rows if r[0] == user and r[2] < at]
        same = [r for r in rows if r[1] == product and r[2] < at]
        mean = [sum(r[5] for r in x) / len(x) if x else None for x in (own, same)]
        last = (at - max(r[2] for r in own)).total_seconds() if own else None
        expected.append((user, product, at, len(own), sum(r[4] for r in own), mean[0], last, len(same), mean[1]))
    assert_same_rows(spark_rows(history.click_history_features(given)), expected)


def test_later_clicks_change_no_earlier_row(spark):
    given, _ = _clicks(spark, 6, 300)
    cut = F.lit("2024-01-01 00:00:20+00:00").cast("timestamp")
    before = history.click_history_features(given.where(F.col("click_ts") < cut))
    assert before.count() > 50
    assert_same_rows(spark_rows(before), spark_rows(history.click_history_features(given).where(F.col("click_ts") < cut)))


def test_running_totals_of_null_keys_and_numbers(spark):
    rows = [(None, i / 2, 1 + i % 3) for i in range(40)] + [("a", -i / 4, None) for i in range(9)] + [("b", 0.5, 4)]
    draw = random.Random(1)
    draw.shuffle(rows)
    given = spark.createDataFrame(rows, "k string, x double, n int")
    found = running.totals_before(given, ["k"], "x", {"below": "n"}, last="before")
    expected = [(k, x, n, sum(m or 0 for j, y, m in rows if j == k and y < x), max((y for j, y, _ in rows if j == k and y < x), default=None)) for k, x, n in rows]
    assert_same_rows(spark_rows(found), expected)


def test_drift_of_a_worked_example(spark):
    # Request bodies made up for the test.
    body = '{{"sepal_length": {0}, "sepal_width": {0}, "petal_length": "{0}", "petal_width": 1}}'
    rows = [(i, dt.datetime(2024, 1, 1), "test", body.format(v)) for i, v in enumerate((1, 2, 9))] + [(9, dt.datetime(2024, 1, 1), "other", "{}")]
    requests = spark.createDataFrame(rows, SCORING_REQUESTS)
    baseline = spark.createDataFrame([(float(v),) * 4 for v in (1, 2, 3, 4)], ", ".join(f"{m} double" for m in MEASUREMENTS))
    found = {r.measurement: r for r in drift.request_drift(requests, baseline).collect()}
    assert len(found) == 4 and found["sepal_width"].requests == 3
    assert found["petal_length"].outside_share == pytest.approx(1 / 3) and found["petal_length"].distribution_gap == pytest.approx(1 / 3)
    assert found["petal_length"].mean_shift == pytest.approx((4 - 2.5) / math.sqrt(1.25))
    empty = drift.request_drift(requests, baseline.limit(0)).collect()
    assert len(empty) == 4 and all(tuple(r)[3:] == (None, None, None) for r in empty)


def test_stream_health_after_a_restart(spark, odd):
    """Messages of one minute land in several triggers, before and after a stop."""
    land, root = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="health-")
    messages = read_table(spark, odd, "stream_events")
    _split_into_files(spark, messages.where("kafka_offset % 2 = 1"), land, 2)
    jobs.health_by_minute(spark, land, root, files_per_trigger=1)
    _split_into_files(spark, messages.where("kafka_offset % 2 = 0"), land, 2)
    for _ in range(2):
        found = jobs.health_by_minute(spark, land, root, files_per_trigger=1)
    assert_matches_sql(found, odd, events.STREAM_HEALTH_BY_MINUTE_SQL)
    assert found.agg(F.sum("messages")).first()[0] == messages.count()
    nothing = tempfile.mkdtemp(prefix="land-")
    spark.createDataFrame([], STREAM_EVENTS).write.mode("append").parquet(nothing)
    assert jobs.health_by_minute(spark, nothing, tempfile.mkdtemp(prefix="health-")).collect() == []


def test_version_diff_of_alike_versions(spark):
    nan = math.nan
    first = [(0.0, None, nan, 1.0, 1), (0.0, None, nan, 1.0, 1), (None, 0.0, nan, 1.0, 1), (5.0, 1.0, 1.0, 1.0, None)]
    second = [(-0.0, None, nan, 1.0, 1), (0.0, None, nan, 1.0, 1), (0.0, None, None, 1.0, 1), (5.0, 1.0, 1.0, 1.0, None)]
    rows = [(i, v, *r) for i, (v, r) in enumerate([("1", r) for r in first] + [("2", r) for r in second] + [("3", r) for r in second])]
    found = versions.version_diff(spark.createDataFrame(rows + rows[:3], FLOWER_SAMPLES))
    assert_same_rows(spark_rows(found), [("2", "1", None, 0.0, nan, 1.0, 1, 1, 0), ("2", "1", 0.0, None, None, 1.0, 1, 0, 1)])


def test_exact_split(spark, sf001, monkeypatch):
    ids = spark.range(1003).select(F.col("id").alias("sample_id"))
    for bits in (16, 3):  # few ranges a step need more steps
        monkeypatch.setattr(splits, "BITS", bits)
        for share in (0.2, 0.0, 1.0, 0.001):
            found = splits.exact_split(ids, 42, share)
            assert found.where("split = 'test'").count() == math.ceil(round(1003 * share, 9))
    first = splits.exact_split(ids.repartition(7), 42).where("split = 'test'")
    assert first.exceptAll(splits.exact_split(ids.coalesce(1), 42).where("split = 'test'")).isEmpty()
    assert first.join(splits.exact_split(ids, 43).where("split = 'test'"), "sample_id").count() < 80
    assert splits.exact_split(ids.limit(0)).collect() == []
    query = labelled.exact_train_test_split(spark, sf001)
    assert query.where("split = 'test'").count() == math.ceil(0.2 * query.count())


def test_models_over_several_blocks_of_samples(spark, monkeypatch):
    """Made-up models and samples; the metrics equal those of all scores together, which no longer leave their tasks."""
    monkeypatch.setattr(revalidation, "BLOCK", 60)
    draw = random.Random(8)
    samples = spark.createDataFrame([(*[draw.randint(1, 4) / 2 for _ in MEASUREMENTS], draw.randint(0, 2)) for _ in range(300)], ", ".join(f"{m} double" for m in MEASUREMENTS) + ", target int")
    weights = spark.createDataFrame([(f"r{r}", c, ("ovr", "softmax")[r % 2], draw.gauss(0, 1), [draw.gauss(0, 1) for _ in MEASUREMENTS]) for r in range(5) for c in range(3)], "run_id string, class_id int, link string, bias double, weights array<double>")
    models = linear.model_rows(weights)
    scored = linear.with_probabilities(linear.top_class(samples.crossJoin(models)), ["run_id", "target", "prediction"])
    scores = scored.select("run_id", F.lit("test").alias("split"), F.col("target").alias("label"), "prediction", F.array("p_0", "p_1", "p_2").alias("proba"))
    columns = ["run_id", "accuracy", "f1_macro", "auc_ovr"]
    found = revalidation.metrics_of_models(samples, models).select(columns)
    assert found.count() == 5
    assert_same_rows(spark_rows(found), spark_rows(metrics.run_metrics(scores).select(columns)))
