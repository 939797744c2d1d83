"""Inputs at the edge of what the jobs accept, each with its hand-worked result."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfeat.functions import json_values as jv
from sparkfeat.functions.time import format_utc, parse_utc, utc_wall_clock
from sparkfeat.operators import metrics as mt
from sparkfeat.operators import models, registry, scoring
from sparkfeat.plans import registry as registry_plans
from sparkfeat.plans import streams
from sparkfeat.schemas import TABLES
from sparkfeat.sources.tables import read_table
from sparkfeat.streaming import events

OBJECTS = ['{"a": 1}', ' {"a": "x"} ', "{}", '{"a": {"b": [1]}}']
OTHERS = ['{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "{'a': 1}", '{"a": NaN}', "[1]", "[{}]", "1", "null", "", '{"a": 1', "x", None]


def test_only_whole_json_objects_are_accepted(spark):
    rows = spark.createDataFrame([(t, t in OBJECTS) for t in OBJECTS + OTHERS], "text string, good boolean")
    for r in rows.select("*", jv.parse_object(F.col("text")).isNotNull().alias("read")).collect():
        assert r.read == r.good, r.text


def test_whole_numbers_may_be_written_with_a_point_or_an_exponent(spark):
    cases = {"42": 42, "42.0": 42, "1e1": 10, "42.5": None, "9007199254740993": 9007199254740993, "x": None, "1e40": None}
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select("text", jv.as_whole(F.col("text")).alias("n"))
    assert {r.text: r.n for r in rows.collect()} == cases


@pytest.mark.parametrize("link", ["ovr", "softmax"])
def test_extreme_measurements_are_scored(spark, link):
    weights = spark.createDataFrame([("r", c, link, -1.0, [-1.0 - c, 0.5, 0.0, -2.0]) for c in range(3)], "run_id string, class_id int, link string, bias double, weights array<double>")
    values = [1.0, 900.0, 1e306, 1.7e308]
    rows = spark.createDataFrame([(i, v, v, v, v) for i, v in enumerate(values)], "i int, sepal_length double, sepal_width double, petal_length double, petal_width double")
    for r in scoring.score(rows, scoring.known_model(weights), ["i"]).collect():
        assert math.isclose(sum(r.proba), 1.0) and r.prediction == 0


def test_scoring_with_an_unknown_run_is_an_error(spark, odd):
    with pytest.raises(ValueError, match="no stored weights"):
        streams.request_scoring_stream(spark, odd, run_id="none")


def test_utc_fields_in_a_zone_with_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "America/Sao_Paulo"):  # the second once skipped midnight
            spark.conf.set("spark.sql.session.timeZone", zone)
            texts = ["2024-03-10 02:30:00", "2018-11-04 00:00:00"]
            found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_utc(F.col("t")).alias("ts"))
            for r in found.select("t", F.unix_micros("ts").alias("us"), F.hour(utc_wall_clock(F.col("ts"))).alias("h"), format_utc(F.col("ts")).alias("back")).collect():
                there = dt.datetime.fromisoformat(r.t + "+00:00")
                assert (r.us, r.h, r.back) == (int(there.timestamp()) * 10**6, there.hour, r.t)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_unknown_hyperparameters_are_refused():
    assert models.merge_params({"max_iter": 7})["max_iter"] == "7"
    for wrong in ({"depth": 3}, {"solver": "magic"}):
        with pytest.raises(ValueError):
            models.merge_params(wrong)


def test_requests_are_applied_once_and_numbered_from_the_log(spark, odd):
    log, requests = read_table(spark, odd, "registry_events"), read_table(spark, odd, "registry_requests")
    path = tempfile.mkdtemp(prefix="registry-") + "/log"
    half = requests.where(F.col("request_seq") % 2 == 0)
    registry_plans.apply_registry_requests(spark, log, half, path)
    registry_plans.apply_registry_requests(spark, log, requests, path)
    once = spark.read.parquet(path)
    assert once.where("action = 'register' and request_seq is not null").count() == requests.where("kind = 'register'").count()
    assert once.where("request_seq is not null").groupBy("model_name", "model_version").agg(F.sum((F.col("action") == "register").cast("int")).alias("n")).where("n > 1").isEmpty()
    registry_plans.apply_registry_requests(spark, log, requests, path)
    assert spark.read.parquet(path).count() == once.count()


def test_history_of_stages(spark):
    rows = [(1, 1, "Staging"), (2, 1, "production"), (3, 2, "Staging"), (4, 2, "Production"), (5, 2, None), (6, 1, "Production"), (6, 1, "Production"), (7, 1, "Production")]
    log = spark.createDataFrame([("m", v, s, n) for n, v, s in rows], "model_name string, model_version int, stage string, seq long")
    found = sorted(tuple(r)[1:] for r in registry.registry_history(log).collect())
    assert found == [(1, "Archived", 4, 6), (1, "Production", 2, 4), (1, "Production", 6, None), (1, "Staging", 1, 2), (2, "Archived", 6, None), (2, "Production", 4, 6), (2, "Staging", 3, 4)]


def test_published_events_come_back_unchanged(spark, odd):
    sent = events.decode_events(read_table(spark, odd, "stream_events")).where("valid").select(*events.EVENT_FIELDS)
    back = streams.publish_events(spark, odd).select(*events.EVENT_FIELDS)
    assert sent.exceptAll(back).isEmpty() and back.exceptAll(sent).isEmpty()
    assert TABLES["stream_events"]["msg_key"]


def test_auc_of_scores_packed_at_both_ends(spark):
    """Confident scores are spread over ranges of like size, and the result equals a plain count."""
    rows = []
    for i in range(4000):
        label = i % 3
        gap = 1e-9 * (1 + i * 7919 % 4001)
        proba = [gap / 2] * 3
        proba[label if i % 11 else (label + 1) % 3] = 1 - gap
        rows.append(("a", "test", label, label, proba))
    scores = spark.createDataFrame(rows, "run_id string, split string, label int, prediction int, proba array<double>")

    def plain(c):
        good = np.array([r[4][c] for r in rows if r[2] == c])[:, None]
        bad = np.array([r[4][c] for r in rows if r[2] != c])[None]
        return ((good > bad) + 0.5 * (good == bad)).mean()

    assert mt.auc_ovr(scores).first().auc_ovr == pytest.approx(np.mean([plain(c) for c in range(3)]), abs=1e-12)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in mt.score_ranges(scores).groupBy("bucket").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
