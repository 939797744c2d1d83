"""Evaluation metrics over per-sample outputs, for any number of runs in one pass.

Input rows carry ``run_id``, ``split``, ``label``, ``prediction`` and ``proba`` (class probabilities,
class 0 first). Every metric groups by run, so adding runs adds parallelism rather than jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeat.session import stage_table

CLASSES = [0, 1, 2]


def _runs(scores: DataFrame, run: str) -> DataFrame:
    return scores.select(run).distinct()


def accuracy(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """Share of a run's test rows with ``prediction == label``; null without test rows."""
    hit = F.when(F.col("split") == "test", (F.col("label") == F.col("prediction")).cast("double"))
    return scores.groupBy(run).agg(F.avg(hit).alias("accuracy"))


def train_loss(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """Mean squared difference of class codes over a run's train rows; null without train rows."""
    sq = F.when(F.col("split") == "train", F.pow((F.col("prediction") - F.col("label")).cast("double"), 2))
    return scores.groupBy(run).agg(F.avg(sq).alias("train_loss"))


def confusion_counts(scores: DataFrame, run: str = "run_id", weight: str | None = None) -> DataFrame:
    """Rows per (run, split, label, prediction) combination present; a row stands for ``weight`` equal ones."""
    samples = F.sum(weight) if weight else F.count(F.lit(1))
    return scores.groupBy(run, "split", "label", "prediction").agg(samples.alias("samples"))


def count_metrics(scores: DataFrame, run: str, weight: str | None = None) -> DataFrame:
    """Accuracy, macro F1 and train loss of every run, all from its confusion counts: one scan of the scores."""
    n, hit, test = F.col("samples"), F.col("label") == F.col("prediction"), F.col("split") == "test"
    train, known = F.col("split") == "train", (F.col("label") == F.col("prediction")).isNotNull()
    miss = F.when(test & ~hit, n).otherwise(0)
    as_label = {
        "cls": F.col("label"),
        "tp": F.when(test & hit, n).otherwise(0),
        "fp": F.lit(0).cast("long"),
        "fn": miss,
        "tested": F.when(test & known, n).otherwise(0),
        "trained": F.when(train & known, n).otherwise(0),
        "loss": F.when(train & known, n * F.pow((F.col("prediction") - F.col("label")).cast("double"), 2)).otherwise(0.0),
    }
    nothing = {"tp": F.lit(0).cast("long"), "fn": F.lit(0).cast("long"), "tested": F.lit(0).cast("long"), "trained": F.lit(0).cast("long"), "loss": F.lit(0.0)}
    as_prediction = nothing | {"cls": F.col("prediction"), "fp": miss}
    entries = F.array(*[F.struct(*[e[k].alias(k) for k in as_label]) for e in (as_label, as_prediction)])
    cells = confusion_counts(scores, run, weight).select(run, F.explode(entries).alias("e")).select(run, "e.*")
    per_class = cells.groupBy(run, "cls").agg(*[F.sum(k).alias(k) for k in as_label if k != "cls"])
    f1 = F.try_divide(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + F.col("fn"))
    return per_class.groupBy(run).agg(
        F.try_divide(F.sum("tp"), F.sum("tested")).alias("accuracy"),
        F.avg(f1).alias("f1_macro"),
        F.try_divide(F.sum("loss"), F.sum("trained")).alias("train_loss"),
    )


def f1_macro(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """Unweighted mean over classes seen as a label or a prediction of 2TP / (2TP + FP + FN), test rows."""
    return count_metrics(scores, run).select(run, "f1_macro")


def score_ranges(scores: DataFrame, run: str = "run_id", classes: list[int] | None = None, weight: str | None = None) -> DataFrame:
    """Positives ``p`` and negatives ``q`` of every distinct test score of a run and class, staged in sorted ranges.

    Spark picks the bounds of the ranges (``bucket``) from the scores themselves, so that they hold about as many
    distinct scores each, however close to 0 and 1 a confident classifier puts them.
    """
    classes = classes or CLASSES
    each = [F.struct(F.lit(c).alias("cls"), F.try_element_at("proba", F.lit(c + 1)).alias("score"), (F.col("label") == c).alias("pos")) for c in classes]
    rows = F.col(weight) if weight else F.lit(1)
    exploded = scores.where(F.col("split") == "test").select(run, rows.alias("rows"), F.explode(F.array(*each)).alias("e")).select(run, "rows", "e.*")
    counted = exploded.where("score is not null").groupBy(run, "cls", "score").agg(
        F.sum(F.when(F.col("pos"), F.col("rows")).otherwise(0)).alias("p"), F.sum(F.when(~F.col("pos"), F.col("rows")).otherwise(0)).alias("q")
    )
    ranged = counted.repartitionByRange(run, "cls", "score").withColumn("bucket", F.spark_partition_id())
    return stage_table(scores.sparkSession, ranged, "score-ranges")


def _auc(scores: DataFrame, run: str, classes: list[int], weight: str | None = None) -> DataFrame:
    per_score = score_ranges(scores, run, classes, weight)
    before = Window.partitionBy(run, "cls").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    lower = per_score.groupBy(run, "cls", "bucket").agg(F.sum("q").alias("_q")).select(
        run, "cls", "bucket", F.coalesce(F.sum("_q").over(before), F.lit(0)).alias("q_before_bucket")
    )
    inside = Window.partitionBy(run, "cls", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    within = per_score.withColumn("q_below_in_bucket", F.coalesce(F.sum("q").over(inside), F.lit(0)))
    credit = F.col("p") * (F.col("q_before_bucket") + F.col("q_below_in_bucket") + 0.5 * F.col("q"))
    per_class = within.join(lower, [run, "cls", "bucket"]).groupBy(run, "cls").agg(
        F.sum(credit).alias("credit"), F.sum("p").alias("P"), F.sum("q").alias("N")
    )
    return mean_auc(per_class, run, classes)


def mean_auc(per_class: DataFrame, run: str, classes: list[int]) -> DataFrame:
    """``auc_ovr`` of each run from the ``credit``, positives ``P`` and negatives ``N`` of its classes."""
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("credit") / (F.col("P") * F.col("N")))
    per_run = per_class.groupBy(run).agg(F.avg(auc).alias("_avg"), F.count(auc).alias("_defined"))
    return per_run.select(run, F.when(F.col("_defined") == len(classes), F.col("_avg")).alias("auc_ovr"))


def auc_ovr(scores: DataFrame, run: str = "run_id", classes: list[int] | None = None) -> DataFrame:
    """Mean over classes of the one-vs-rest ROC AUC on test rows, ties counting one half.

    AUC_c = sum over positives of (negatives scoring lower + half the negatives scoring equal) / (P N).
    Negatives below a score are those of all lower :func:`score_ranges` plus the lower scores of its own range, so
    no window holds all rows of a large run. Null when a class lacks positives or negatives.
    """
    return _runs(scores, run).join(_auc(scores, run, classes or CLASSES), run, "left")


def run_metrics(scores: DataFrame, run: str = "run_id", weight: str | None = None) -> DataFrame:
    """Accuracy, macro F1, train loss and one-vs-rest AUC per run, unrounded; a row stands for ``weight`` equal ones."""
    return count_metrics(scores, run, weight).join(_auc(scores, run, CLASSES, weight), run, "left")


def evaluate_runs(scores: DataFrame, run: str = "run_id", places: int = 4) -> DataFrame:
    """Accuracy, macro F1, one-vs-rest AUC and train loss per run, rounded half-to-even to ``places``."""
    return run_metrics(scores, run).select(
        run,
        F.bround("accuracy", places).alias("accuracy"),
        F.bround("f1_macro", places).alias("f1_macro"),
        F.bround("auc_ovr", places).alias("auc_ovr"),
        F.bround("train_loss", places).alias("train_loss"),
    )
