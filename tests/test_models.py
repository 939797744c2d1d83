"""Model fitting checked against direct NumPy solutions of the same objectives, plus job laws."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from sparkfeat.operators import models as md
from sparkfeat.plans import labelled, training
from sparkfeat.schemas import MEASUREMENTS


@pytest.fixture(scope="module")
def scaled(spark, sf001):
    pdf = labelled.standard_scale(spark, sf001).toPandas()
    return pdf[MEASUREMENTS].to_numpy(), pdf["target"].to_numpy()


def newton_binary(x, t, c, iters=60):
    """argmin 0.5 |theta|^2 + c * sum log(1 + exp(-t theta . x)), x already holding the bias column."""
    theta = np.zeros(x.shape[1])
    for _ in range(iters):
        m = t * (x @ theta)
        s = 1.0 / (1.0 + np.exp(m))
        grad = theta - c * (x.T @ (t * s))
        hess = np.eye(x.shape[1]) + c * (x.T * (s * (1 - s))) @ x
        theta -= np.linalg.solve(hess, grad)
    return theta


def softmax_fit(x, y, c, iters=3000):
    """argmin 0.5 sum |w_k|^2 + c * sum -log softmax, intercepts unpenalised, by Newton with pinv."""
    n, d = x.shape
    k = 3
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros((k, d + 1))
    onehot = np.eye(k)[y]
    pen = np.ones(d + 1)
    pen[-1] = 0.0
    for _ in range(50):
        z = xb @ theta.T
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        grad = (theta * pen) + c * ((p - onehot).T @ xb)
        hess = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                w = p[:, a] * ((a == b) - p[:, b])
                hess[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = c * (xb.T * w) @ xb
        hess += np.diag(np.tile(pen, k))
        step = np.linalg.lstsq(hess, grad.ravel(), rcond=None)[0]
        theta -= step.reshape(k, d + 1)
    theta[:, -1] -= theta[:, -1].mean()
    return theta


def _coefficients(df):
    rows = sorted(df.collect(), key=lambda r: r["class_id"])
    return np.array([[r[f"w_{m}"] for m in MEASUREMENTS] + [r["bias"]] for r in rows])


def test_logistic_ovr_matches_direct_solution(spark, sf001, scaled):
    x, y = scaled
    got = _coefficients(training.logistic_ovr(spark, sf001))
    xb = np.hstack([x, np.ones((len(x), 1))])
    want = np.array([newton_binary(xb, np.where(y == k, 1.0, -1.0), 1.0) for k in range(3)])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-6), (got, want)


def test_logistic_multinomial_matches_direct_solution(spark, sf001, scaled):
    x, y = scaled
    got = _coefficients(training.logistic_multinomial(spark, sf001))
    want = softmax_fit(x, y.astype(int), 1.0)
    assert abs(got[:, -1].sum()) < 1e-9
    assert np.allclose(got, want, rtol=1e-4, atol=1e-6), (got, want)


def test_random_forest_laws(spark, sf001):
    out = training.random_forest(spark, sf001).toPandas()
    assert out["prediction"].between(0, 2).all()
    assert ((out["confidence"] >= 1 / 3 - 1e-12) & (out["confidence"] <= 1.0)).all()
    truth = labelled.standard_scale(spark, sf001).select("sample_id", "target").toPandas()
    merged = out.merge(truth, on="sample_id")
    assert (merged["prediction"] == merged["target"]).mean() >= 0.9


def test_forest_job_and_roundtrip(spark, sf001):
    out = training.forest_training_job(spark, sf001).toPandas()
    truth = labelled.standard_scale(spark, sf001).select("sample_id", "target").toPandas()
    merged = out.merge(truth, on="sample_id")
    assert len(merged) == len(truth)
    assert (merged["prediction"] == merged["target"]).mean() >= 0.95
    same = training.model_roundtrip(spark, sf001)
    assert same.where(~F.col("same")).count() == 0


def test_logistic_training_job_laws(spark, sf001):
    row = training.logistic_training_job(spark, sf001).first()
    passed = row.accuracy >= 0.90 and row.f1_macro >= 0.85 and (row.auc_ovr or 0) >= 0.95
    assert row.passed == passed
    assert (row.model_version == 1) == passed
    assert row.accuracy >= 0.85
    assert len(row.data_version) == 15


def test_param_sweep_ranks(spark, sf001):
    out = training.param_sweep_job(spark, sf001).toPandas()
    assert len(out) == 10 and sorted(out["rank"]) == list(range(1, 11))
    ordered = out.sort_values("rank")
    keys = list(zip(-ordered["accuracy"], -ordered["f1_macro"], ordered["reg_c"], ordered["family"] != "ovr"))
    assert keys == sorted(keys)
    assert out[["accuracy", "f1_macro", "auc_ovr"]].stack().between(0, 1).all()
    assert out["train_loss"].between(0, 4).all()


def test_preprocess_versioned_refuses_existing_version(spark, sf001, tmp_path):
    store = training.TrainingStore(str(tmp_path / "store"))
    samples = spark.read.parquet(f"{sf001}/flower_samples.parquet")
    first = training.preprocess_versioned(spark, samples, store, version="20990101_000000")
    assert first.rows.count() > 0
    with pytest.raises(FileExistsError):
        training.preprocess_versioned(spark, samples, store, version="20990101_000000")
    moments = first.rows.agg(*[F.avg(m).alias(m) for m in MEASUREMENTS]).first()
    assert all(abs(moments[m]) < 1e-9 for m in MEASUREMENTS)


def test_few_forest_rows_share_a_task(spark):
    rows = spark.range(500).selectExpr("id % 7 + 0.5D AS a", "id % 5 + 0.5D AS b", "id % 3 AS target").repartition(40)
    dealt = md.forest_rows(rows, ["a", "b"], "target")
    assert dealt.rdd.getNumPartitions() == 1 and dealt.count() == 500


def test_forest_keeps_the_nodes_that_rows_have_reached(spark):
    rows = spark.range(600).selectExpr("id * 37 % 101 + 0.5D AS a", "id * 53 % 89 + 0.5D AS b", "cast(id * 37 % 101 + id * 53 % 89 > 95 AS int) AS target").persist()
    settings = md.ForestSettings(trees=5)
    model = md.fit_forest(rows, settings, ["a", "b"])
    assert model.getCacheNodeIds()
    searched = RandomForestClassifier(numTrees=5, featureSubsetStrategy="sqrt", seed=42, maxDepth=30, maxBins=256, cacheNodeIds=False)
    assert [t.toDebugString.split("\n", 1)[1] for t in searched.fit(md.forest_rows(rows, ["a", "b"], "target")).trees] == [t.toDebugString.split("\n", 1)[1] for t in model.trees]
