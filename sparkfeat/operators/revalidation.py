"""Testing every registered model version again on new labelled data."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.functions import linear
from sparkfeat.operators.metrics import count_metrics, mean_auc
from sparkfeat.operators.registry import GATE_THRESHOLDS, registry_state
from sparkfeat.schemas import MEASUREMENTS
from sparkfeat.session import stage_table


BLOCK = 1 << 18  # distinct samples of a block, about
WORK = 1 << 25  # samples scored in one task, about


def _scores(x: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray | None]:
    """Predictions (-1: none) and class probabilities, as :mod:`sparkfeat.functions.linear` defines them."""
    scale = np.maximum(1.0, np.abs(x).max(0) / 1e290)
    z, known = [], []
    for c in linear.CLASSES:
        numbers = [model[f"bias_{c}"], *(model[f"weights_{c}"] or [])[: len(x)]]
        known.append(len(numbers) > len(x) and None not in numbers)
        terms = [numbers[0] / scale, *[w * (v / scale) for w, v in zip(numbers[1:], x, strict=True)]] if known[c] else [np.zeros(len(scale))]
        z.append(reduce(lambda a, b: a + b, terms))

    def least(a: int, b: int) -> np.ndarray:
        return ((z[a] >= z[b]) | np.isnan(z[a])) & known[a] & known[b]

    prediction = np.where(least(0, 1) & least(0, 2), 0, np.where(least(1, 2), 1, 2 if known[2] else -1))
    if not all(known) or model["link"] not in ("ovr", "softmax"):
        return prediction, None
    logs = np.array(z)
    if model["link"] == "ovr":
        logs = np.minimum(logs, 0.0) - np.log1p(np.exp(-np.abs(logs * scale))) / scale
    shares = np.exp((logs - logs.max(0)) * scale)
    return prediction, shares / shares.sum(0)


def _tested(samples: pa.Table, models: pa.Table) -> pa.Table:
    """Test models on two blocks of samples, or on one: see :func:`metrics_of_models`."""
    with np.errstate(all="ignore"):
        x = np.array([samples[m].to_numpy() for m in MEASUREMENTS])
        label, n, block = (samples[c].to_numpy() for c in ("label", "samples", "block"))
        names, code = np.unique(label, return_inverse=True)
        first = block == block.min() if len(block) else block
        one = samples.num_rows == 0 or samples["a"][0] == samples["b"][0]
        sides = [(n, n)] if one else [(n * first, n * ~first), (n * ~first, n * first)]
        out = []
        for model in models.to_pylist():
            prediction, proba = _scores(x, model)
            if one:
                cells = np.bincount(code * 4 + prediction + 1, n, len(names) * 4).astype(np.int64)
                for i in np.flatnonzero(cells).tolist():
                    out.append((model["run_id"], int(names[i // 4]), i % 4 - 1 if i % 4 else None, int(cells[i]), None, None, None, None))
            for c in linear.CLASSES if proba is not None else []:
                order = np.argsort(proba[c])
                score, own = proba[c][order], (label == c)[order]
                last = np.flatnonzero(np.append((score[1:] != score[:-1]) & ~np.isnan(score[:-1]), True))
                credit = 0
                for positive, negative in sides:
                    p = np.diff(np.cumsum(positive[order] * own)[last], prepend=0)
                    q = np.cumsum(negative[order] * ~own)[last]
                    credit += int((p * (q + np.append(0, q[:-1]))).sum())
                found = int(n[label == c].sum()) if one else 0
                out.append((model["run_id"], None, None, None, c, credit / 2, found, int(n.sum()) - found if one else 0))
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
    columns = zip(*out, strict=True) if out else [[]] * len(kinds)
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["run_id", "label", "prediction", "samples", "cls", "credit", "P", "N"])


def metrics_of_models(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and one-vs-rest AUC of each of the ``models`` (from :func:`linear.model_rows`) over all ``samples``.

    Every model scores every sample, but no score leaves its task. A task takes some models and a block of the distinct
    samples, and returns counts. If the samples fill several blocks, there is a task for each two of them as well, which
    compares the positives of one with the negatives of the other, so that the AUC is exact.
    """
    spark = samples.sparkSession
    distinct = stage_table(spark, samples.groupBy(*MEASUREMENTS, F.col("target").alias("label")).agg(F.count("*").alias("samples")), "revalidation")
    size, runs = distinct.count(), models.count()
    blocks = 1 + size // BLOCK
    parts = min(max(1, runs), 1 + size * runs // blocks // WORK * 2 + spark.sparkContext.defaultParallelism)
    tasks = 2 * parts * blocks * (blocks + 1)  # more than there are groups, so that few share a task

    part, other = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = distinct.withColumn("block", F.pmod(F.xxhash64(*MEASUREMENTS, "label"), F.lit(blocks)).cast("int")).select("*", other.alias("other"))
    placed = placed.select(*distinct.columns, "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), part.alias("part"))
    dealt = models.withColumn("part", F.pmod(F.xxhash64("run_id"), F.lit(parts)).cast("int")).select("*", other.alias("a")).select("*", other.alias("b")).where("a <= b")
    keys = ["part", "a", "b"]
    both = placed.repartition(tasks, *keys).groupBy(*keys).cogroup(dealt.repartition(tasks, *keys).groupBy(*keys))
    found = stage_table(spark, both.applyInArrow(_tested, "run_id string, label int, prediction int, samples long, cls int, credit double, P long, N long"), "revalidation")

    counts = count_metrics(found.where("cls is null").withColumn("split", F.lit("test")), "run_id", "samples")
    per_class = found.where("cls is not null").groupBy("run_id", "cls").agg(*[F.sum(c).alias(c) for c in ("credit", "P", "N")])
    return counts.join(mean_auc(per_class, "run_id", linear.CLASSES), "run_id", "left")


def revalidate_versions(events: DataFrame, weights: DataFrame, samples: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Metrics of every model version over ``samples``, whether it passes the gate, and which version each model should serve.

    A run is scored once, however many versions it has. Of a model's passing versions the most accurate is recommended, on a
    tie the newest. A run without stored weights has null metrics, which count as 0 at the gate.
    """
    thresholds = thresholds or GATE_THRESHOLDS
    versions = registry_state(events).select("model_name", "model_version", "stage", "run_id")
    used = linear.model_rows(weights).join(versions.select("run_id").distinct(), "run_id", "left_semi")
    tested = metrics_of_models(samples, used).select("run_id", *thresholds)
    passed = reduce(lambda a, b: a & b, [F.coalesce(F.col(m), F.lit(0.0)) >= least for m, least in thresholds.items()])
    judged = versions.join(tested, "run_id", "left").withColumn("passed", passed)
    best = judged.where("passed").groupBy("model_name").agg(F.max(F.struct("accuracy", "model_version"))["model_version"].alias("_best"))
    return judged.join(best, "model_name", "left").select(
        "model_name", "model_version", "stage", "run_id", *thresholds, "passed", F.coalesce(F.col("model_version") == F.col("_best"), F.lit(False)).alias("recommended")
    )
