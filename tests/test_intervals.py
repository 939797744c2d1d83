"""Metric intervals against metrics of test sets that are redrawn row by row."""

import numpy as np
import pytest

from sparkfeat.operators import intervals, metrics

SCHEMA = "run_id string, sample_id long, split string, label int, prediction int, proba array<double>"


def _run(name: str, n: int, noise: float, seed: int) -> list[tuple]:
    """Made-up outputs of a classifier; rounded probabilities give ties."""
    draw = np.random.default_rng(seed)
    label = draw.integers(0, 3, n)
    proba = np.exp(3 * np.eye(3)[label] + draw.normal(0, noise, (n, 3)))
    proba = np.round(proba / proba.sum(1, keepdims=True), 2)
    return [(name, i, "test", int(c), int(p.argmax()), p.tolist()) for i, (c, p) in enumerate(zip(label, proba, strict=True))]


def _auc(label: np.ndarray, proba: np.ndarray) -> float:
    areas = []
    for c in range(3):
        a, b = proba[label == c, c], proba[label != c, c]
        if not len(a) or not len(b):
            return np.nan
        areas.append(((a[:, None] > b).mean() + (a[:, None] == b).mean() / 2))
    return float(np.mean(areas))


def _f1(label: np.ndarray, prediction: np.ndarray) -> float:
    return float(np.mean([2 * ((label == c) & (prediction == c)).sum() / ((label == c).sum() + (prediction == c).sum()) for c in np.union1d(label, prediction)]))


@pytest.fixture(scope="module")
def scores(spark):
    rows = [*_run("close", 150, 1.0, 1), *_run("poor", 90, 3.0, 2), *_run("few", 12, 2.0, 3), ("right", 1, "test", 1, 1, [0.1, 0.8, 0.1]), ("untested", 1, "train", 1, 1, [0.1, 0.8, 0.1])]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_intervals_equal_those_of_redrawn_rows(scores):
    rows, table = scores
    found = {(r.run_id, r.metric): r for r in intervals.metric_intervals(table).collect()}
    assert len(found) == 15
    draw = np.random.default_rng(4)
    for name in ("close", "poor", "few"):
        own = [r for r in rows if r[0] == name]
        label, prediction, proba = (np.array([r[k] for r in own]) for k in (3, 4, 5))
        n = len(own)
        drawn = [draw.integers(0, n, n) for _ in range(3000)]
        for metric, of in (("accuracy", lambda i: (label[i] == prediction[i]).mean()), ("f1_macro", lambda i: _f1(label[i], prediction[i])), ("auc_ovr", lambda i: _auc(label[i], proba[i]))):
            r = found[name, metric]
            low, high = np.nanquantile([of(i) for i in drawn], [0.025, 0.975])
            assert np.isclose(r.value, of(np.arange(n)))
            assert 0 <= r.low <= r.high <= 1
            assert max(abs(r.low - low), abs(r.high - high)) <= 0.15 * (high - low) + 2 / n, (name, metric, r, low, high)


def test_intervals_without_chance_or_rows(scores):
    found = {(r.run_id, r.metric): (r.value, r.low, r.high) for r in intervals.metric_intervals(scores[1]).collect()}
    assert found["right", "accuracy"] == found["right", "f1_macro"] == (1.0, 1.0, 1.0)
    assert found["right", "auc_ovr"] == found["untested", "accuracy"] == found["untested", "auc_ovr"] == (None, None, None)


def test_values_equal_the_metrics(spark, data_dir):
    scores = spark.read.parquet(f"{data_dir}/sf0.001/eval_scores.parquet")
    found = {(r.run_id, r.metric): r.value for r in intervals.metric_intervals(scores).collect()}
    for r in metrics.run_metrics(scores).collect():
        for m in ("accuracy", "f1_macro", "auc_ovr"):
            assert found[r.run_id, m] == pytest.approx(r[m])
