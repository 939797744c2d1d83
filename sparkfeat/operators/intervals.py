"""How far a run's test metrics could be off by chance: 95 % intervals over redrawn test sets.

A redrawn test set has as many rows as the real one, taken from it at random with replacement. Accuracy and macro F1
depend on the counts of (label, prediction) pairs alone, so these few counts are redrawn instead of the rows. The AUC
depends on every score. There the spread comes from each row's influence on it, which takes one pass over sorted scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeat.operators.metrics import CLASSES, confusion_counts, score_ranges

DRAWS = 20000
TAILS = [0.025, 0.975]


def _f1_macro(cells: np.ndarray, label: np.ndarray, prediction: np.ndarray) -> np.ndarray:
    """Macro F1 of each row of pair counts; classes that a row doesn't have don't count."""
    total, seen = np.zeros(len(cells)), np.zeros(len(cells))
    for c in np.union1d(label, prediction):
        both = 2.0 * cells[:, (label == c) & (prediction == c)].sum(1)
        size = cells[:, label == c].sum(1) + cells[:, prediction == c].sum(1)
        total += both / np.maximum(size, 1)
        seen += size > 0
    return total / seen


def count_intervals(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """``metric``, ``value``, ``low`` and ``high`` of each run's accuracy and macro F1; none for runs without test rows."""

    def redraw(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values(["label", "prediction"])
        label, prediction, n = (pairs[c].to_numpy() for c in ("label", "prediction", "samples"))
        drawn = np.random.default_rng(11).multinomial(n.sum(), n / n.sum(), DRAWS)
        rows = []
        for name, of in (("accuracy", lambda x: x[:, label == prediction].sum(1) / n.sum()), ("f1_macro", lambda x: _f1_macro(x, label, prediction))):
            rows.append((pairs[run].iloc[0], name, of(n[None])[0], *np.quantile(of(drawn), TAILS)))
        return pd.DataFrame(rows, columns=[run, "metric", "value", "low", "high"])

    known = scores.where((F.col("split") == "test") & F.col("label").isNotNull() & F.col("prediction").isNotNull())
    kind = scores.schema[run].dataType.simpleString()
    return confusion_counts(known, run).groupBy(run).applyInPandas(redraw, f"`{run}` {kind}, metric string, value double, low double, high double")


def auc_intervals(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """``metric``, ``value``, ``low`` and ``high`` of each run's one-vs-rest AUC; none where a class lacks positives or negatives.

    A positive's standing is the share of negatives that score lower, a negative's the share of positives that score
    higher, ties counting half. The AUC is the mean standing of either, and a row moves it by how far its standing lies
    from that mean. Rows with equal label and probabilities move it equally, so they are counted first.
    """
    ranges = score_ranges(scores, run)
    before = Window.partitionBy(run, "cls").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(run, "cls")
    sums = ranges.groupBy(run, "cls", "bucket").agg(F.sum("p").alias("p_here"), F.sum("q").alias("q_here"))
    lower = sums.select(
        run, "cls", "bucket",
        *[F.coalesce(F.sum(f"{x}_here").over(before), F.lit(0)).alias(f"{x}_before") for x in "pq"],
        *[F.sum(f"{x}_here").over(every).alias(f"{x}_all") for x in "pq"],
    )
    inside = Window.partitionBy(run, "cls", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    within = ranges.select("*", *[F.coalesce(F.sum(x).over(inside), F.lit(0)).alias(f"{x}_inside") for x in "pq"])
    below = {x: (F.col(f"{x}_before") + F.col(f"{x}_inside") + F.col(x) / 2) / F.col(f"{x}_all") for x in "pq"}
    standing = within.join(lower, [run, "cls", "bucket"]).where("p_all > 0 and q_all > 0").select(
        run, "cls", "score", "p", "p_all", "q_all", below["q"].alias("as_positive"), (1 - below["p"]).alias("as_negative")
    )
    areas = standing.groupBy(run, "cls").agg((F.sum(F.col("p") * F.col("as_positive")) / F.first("p_all")).alias("area"))
    value = areas.groupBy(run).agg(F.avg("area").alias("value"), F.count("area").alias("classes")).where(F.col("classes") == len(CLASSES))

    alike = scores.where(F.col("split") == "test").groupBy(run, "label", "proba").agg(F.count(F.lit(1)).alias("rows"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("cls"), F.try_element_at("proba", F.lit(c + 1)).alias("score")) for c in CLASSES]))
    parts = alike.select("*", each.alias("e")).select(run, "label", "proba", "rows", "e.*").join(standing, [run, "cls", "score"]).join(areas, [run, "cls"])
    own = F.col("label") == F.col("cls")
    moves = F.when(own, (F.col("as_positive") - F.col("area")) / F.col("p_all")).otherwise((F.col("as_negative") - F.col("area")) / F.col("q_all"))
    influence = parts.groupBy(run, "label", "proba").agg(F.first("rows").alias("rows"), (F.sum(moves) / len(CLASSES)).alias("moves"))
    spread = influence.groupBy(run).agg((1.959964 * F.sqrt(F.sum(F.col("rows") * F.col("moves") * F.col("moves")))).alias("spread"))
    return value.join(spread, run).select(
        run, F.lit("auc_ovr").alias("metric"), "value",
        F.greatest(F.lit(0.0), F.col("value") - F.col("spread")).alias("low"), F.least(F.lit(1.0), F.col("value") + F.col("spread")).alias("high"),
    )


def metric_intervals(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """One row for each run and test metric: its ``value``, and ``low`` and ``high`` of its 95 % interval.

    All three are null where the metric is undefined.
    """
    names = F.explode(F.array(*[F.lit(m) for m in ("accuracy", "f1_macro", "auc_ovr")])).alias("metric")
    known = count_intervals(scores, run).unionByName(auc_intervals(scores, run))
    return scores.select(run).distinct().select(run, names).join(known, [run, "metric"], "left")
