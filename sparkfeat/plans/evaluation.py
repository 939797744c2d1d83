"""Evaluation queries over per-sample model outputs (``eval_scores``) and the run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfeat.operators import intervals, leakage
from sparkfeat.operators import metrics as mt
from sparkfeat.sources.tables import read_table


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eval_scores")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return mt.accuracy(_scores(spark, folder))


def f1_macro(spark: SparkSession, folder: str) -> DataFrame:
    return mt.f1_macro(_scores(spark, folder))


def auc_ovr(spark: SparkSession, folder: str) -> DataFrame:
    return mt.auc_ovr(_scores(spark, folder))


def train_loss(spark: SparkSession, folder: str) -> DataFrame:
    return mt.train_loss(_scores(spark, folder))


def evaluate_runs(spark: SparkSession, folder: str) -> DataFrame:
    return mt.evaluate_runs(_scores(spark, folder))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return mt.confusion_counts(_scores(spark, folder))


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Which differences between runs are real: a 95 % interval for each run's test metrics."""
    return intervals.metric_intervals(_scores(spark, folder))


def split_leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far test samples that repeat a training sample flatter each run's accuracy."""
    return leakage.split_leakage(_scores(spark, folder), read_table(spark, folder, "flower_samples"))


def run_metrics_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge freshly evaluated metrics into the run table and return the updated table.

    Without ``table_path`` the run table is started under the shared folder from ``training_runs``; an
    existing run table at ``table_path`` is updated by writing its next version.
    """
    from sparkfeat.session import run_dir
    from sparkfeat.sources.run_table import RunTable

    table = RunTable(spark, table_path or f"{run_dir(spark, 'runs')}/training_runs")
    if table.version() == 0:
        table.write_next(read_table(spark, folder, "training_runs"))
    table.upsert_metrics(mt.evaluate_runs(_scores(spark, folder)))
    return table.read()


# ---------------------------------------------------------------- DuckDB statements of the same results

ACCURACY_SQL = """
SELECT run_id, avg(CASE WHEN split = 'test' THEN CAST(label = prediction AS DOUBLE) END) AS accuracy
FROM eval_scores GROUP BY run_id
"""

TRAIN_LOSS_SQL = """
SELECT run_id, avg(CASE WHEN split = 'train' THEN power(prediction - label, 2) END) AS train_loss
FROM eval_scores GROUP BY run_id
"""

CONFUSION_COUNTS_SQL = """
SELECT run_id, split, label, prediction, count(*) AS samples FROM eval_scores GROUP BY ALL
"""

F1_MACRO_SQL = """
WITH t AS (SELECT * FROM eval_scores WHERE split = 'test'),
cls AS (SELECT run_id, label AS c FROM t UNION SELECT run_id, prediction FROM t),
per AS (
  SELECT cls.run_id, cls.c,
    count(*) FILTER (WHERE t.label = cls.c AND t.prediction = cls.c) AS tp,
    count(*) FILTER (WHERE t.label <> cls.c AND t.prediction = cls.c) AS fp,
    count(*) FILTER (WHERE t.label = cls.c AND t.prediction <> cls.c) AS fn
  FROM cls JOIN t ON t.run_id = cls.run_id GROUP BY cls.run_id, cls.c),
f AS (SELECT run_id, avg(2.0 * tp / (2.0 * tp + fp + fn)) AS f1_macro FROM per GROUP BY run_id)
SELECT r.run_id, f.f1_macro FROM (SELECT DISTINCT run_id FROM eval_scores) r LEFT JOIN f USING (run_id)
"""

AUC_OVR_SQL = """
WITH t AS (SELECT run_id, label, proba FROM eval_scores WHERE split = 'test'),
e AS (SELECT run_id, v.c, proba[v.c + 1] AS score, label = v.c AS pos FROM t, (VALUES (0), (1), (2)) v(c)),
g AS (SELECT run_id, c, score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q
      FROM e GROUP BY ALL),
w AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY run_id, c ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
per AS (SELECT run_id, c, sum(p * (below + 0.5 * q)) AS credit, sum(p) AS np, sum(q) AS nq FROM w GROUP BY ALL),
a AS (SELECT run_id,
        CASE WHEN count(*) FILTER (WHERE np > 0 AND nq > 0) = 3
             THEN avg(CASE WHEN np > 0 AND nq > 0 THEN credit / (np * nq) END) END AS auc_ovr
      FROM per GROUP BY run_id)
SELECT r.run_id, a.auc_ovr FROM (SELECT DISTINCT run_id FROM eval_scores) r LEFT JOIN a USING (run_id)
"""

EVALUATE_RUNS_SQL = f"""
WITH a AS ({ACCURACY_SQL}), f AS ({F1_MACRO_SQL}), u AS ({AUC_OVR_SQL}), l AS ({TRAIN_LOSS_SQL})
SELECT a.run_id, round_even(accuracy, 4) AS accuracy, round_even(f1_macro, 4) AS f1_macro,
       round_even(auc_ovr, 4) AS auc_ovr, round_even(train_loss, 4) AS train_loss
FROM a JOIN f USING (run_id) JOIN u USING (run_id) JOIN l USING (run_id)
"""

SPLIT_LEAKAGE_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (sample_id) * FROM flower_samples),
e AS (
  SELECT row_number() OVER () AS n, s.run_id, s.split, s.label, s.prediction,
    m.sepal_length AS a, m.sepal_width AS b, m.petal_length AS c, m.petal_width AS d
  FROM eval_scores s LEFT JOIN m USING (sample_id)),
t AS (
  SELECT e.*, EXISTS (
    SELECT 1 FROM e AS o WHERE o.split = 'train' AND o.run_id = e.run_id AND o.label = e.label
      AND o.a = e.a AND o.b = e.b AND o.c = e.c AND o.d = e.d
      AND NOT (isnan(o.a) OR isnan(o.b) OR isnan(o.c) OR isnan(o.d))) AS leaked
  FROM e)
SELECT run_id, count(*) FILTER (WHERE split = 'test') AS test_rows,
  count(*) FILTER (WHERE split = 'test' AND leaked) AS leaked_rows,
  avg(CAST(label = prediction AS DOUBLE)) FILTER (WHERE split = 'test' AND leaked) AS leaked_accuracy,
  avg(CAST(label = prediction AS DOUBLE)) FILTER (WHERE split = 'test' AND NOT leaked) AS clean_accuracy
FROM t GROUP BY run_id
"""
