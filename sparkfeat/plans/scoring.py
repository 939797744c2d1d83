"""Scoring queries: request validation, batch scoring with a stored model, per-sample probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.operators import scoring as sc
from sparkfeat.operators.drift import request_drift
from sparkfeat.operators.labelled import prepared_rows
from sparkfeat.operators.revalidation import revalidate_versions
from sparkfeat.plans.evaluation import ACCURACY_SQL, AUC_OVR_SQL, F1_MACRO_SQL
from sparkfeat.plans.labelled import PREPARED_SQL
from sparkfeat.plans.registry import registry_state_sql
from sparkfeat.session import run_dir
from sparkfeat.sources.tables import read_table


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return sc.validate_requests(read_table(spark, folder, "scoring_requests"))


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    out = sc.sample_probabilities(
        read_table(spark, folder, "eval_scores"), read_table(spark, folder, "model_weights"), read_table(spark, folder, "flower_samples")
    )
    return out.select("run_id", "sample_id", "proba")


def score_with_confidence(spark: SparkSession, folder: str) -> DataFrame:
    out = sc.sample_probabilities(
        read_table(spark, folder, "eval_scores"), read_table(spark, folder, "model_weights"), read_table(spark, folder, "flower_samples")
    )
    return out.select("run_id", "sample_id", "prediction", "confidence")


def production_scoring(spark: SparkSession, folder: str, model_name: str | None = None) -> DataFrame:
    return sc.production_scoring(
        read_table(spark, folder, "scoring_requests"),
        read_table(spark, folder, "registry_events"),
        read_table(spark, folder, "model_weights"),
        model_name,
    )


def score_request_table(
    spark: SparkSession, requests: DataFrame, weights: DataFrame, output: str, run_id: str | None = None
) -> DataFrame:
    """Score requests with run ``run_id``'s stored weights; write answers and rejects under ``output``.

    The model is read once, before any request; a run without weights is an error. One pass writes all requests to
    ``<output>/answers``, those scored under ``valid=true`` and those rejected, with their error, under ``valid=false``.
    """
    scored = sc.score_requests(requests, sc.known_model(weights, run_id))
    scored.write.mode("overwrite").partitionBy("valid").parquet(f"{output}/answers")
    return spark.read.schema(scored.schema).parquet(f"{output}/answers").select("request_id", "valid", "prediction", "confidence", "error")


def request_scoring_job(spark: SparkSession, folder: str, run_id: str | None = None, output: str | None = None) -> DataFrame:
    """Answer every request with the model of ``run_id`` (default: the smallest run id with weights)."""
    output = output or run_dir(spark, "request-scoring")
    return score_request_table(
        spark, read_table(spark, folder, "scoring_requests"), read_table(spark, folder, "model_weights"), output, run_id
    )


def request_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each client's requests differ from the newest complete labelled rows."""
    return request_drift(read_table(spark, folder, "scoring_requests"), prepared_rows(read_table(spark, folder, "flower_samples")))


def registry_revalidation(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered version tested on all newest complete labelled rows, and the one that each model should serve."""
    samples = prepared_rows(read_table(spark, folder, "flower_samples"))
    return revalidate_versions(read_table(spark, folder, "registry_events"), read_table(spark, folder, "model_weights"), samples)


# ---------------------------------------------------------------- DuckDB statements of the same results

_DEC = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"


def _validated_sql() -> str:
    names = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    raw = ",\n    ".join(f"CASE WHEN ok THEN json_extract_string(body, '$.\"{m}\"') END AS r_{m}" for m in names)
    num = ",\n    ".join(
        f"CASE WHEN regexp_matches(r_{m}, '{_DEC}') AND isfinite(TRY_CAST(regexp_extract(r_{m}, '{_DEC}', 1) AS DOUBLE))"
        f" THEN TRY_CAST(regexp_extract(r_{m}, '{_DEC}', 1) AS DOUBLE) END AS n_{m}"
        for m in names
    )
    err = "CASE WHEN NOT ok THEN 'malformed' " + " ".join(
        f"WHEN r_{m} IS NULL THEN 'missing:{m}'" for m in names
    ) + " " + " ".join(f"WHEN n_{m} IS NULL THEN 'invalid:{m}'" for m in names) + " END"
    vals = ", ".join(f"CASE WHEN e IS NULL THEN n_{m} END AS {m}" for m in names)
    return f"""
SELECT request_id, e IS NULL AS valid, {vals}, e AS error FROM (
  SELECT *, {err} AS e FROM (
    SELECT *, {num} FROM (
      SELECT *, {raw} FROM (
        SELECT request_id, body,
          CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
        FROM scoring_requests))))
"""


VALIDATE_REQUESTS_SQL = _validated_sql()

_MODELS_SQL = """
SELECT run_id, max(link) AS link,
  max(CASE WHEN class_id = 0 THEN bias END) AS b0, max(CASE WHEN class_id = 1 THEN bias END) AS b1,
  max(CASE WHEN class_id = 2 THEN bias END) AS b2,
  max(CASE WHEN class_id = 0 THEN weights END) AS w0, max(CASE WHEN class_id = 1 THEN weights END) AS w1,
  max(CASE WHEN class_id = 2 THEN weights END) AS w2
FROM model_weights GROUP BY run_id
"""


def _proba_sql(rows: str) -> str:
    """p0, p1, p2 over ``rows`` holding model columns and the four measurements."""
    def z(c):
        return (f"(b{c} + w{c}[1] * sepal_length + w{c}[2] * sepal_width + w{c}[3] * petal_length"
                f" + w{c}[4] * petal_width)")
    s = [f"(1.0 / (1.0 + exp(-{z(c)})))" for c in range(3)]
    m = f"greatest({z(0)}, {z(1)}, {z(2)})"
    e = [f"exp({z(c)} - {m})" for c in range(3)]
    complete = " AND ".join(f"{x} IS NOT NULL AND NOT isnan({x})" for x in ["sepal_length", "sepal_width", "petal_length", "petal_width"])
    cols = ", ".join(
        f"CASE WHEN {complete} THEN CASE link WHEN 'ovr' THEN {s[c]} / ({' + '.join(s)}) "
        f"WHEN 'softmax' THEN {e[c]} / ({' + '.join(e)}) END END AS p{c}"
        for c in range(3)
    )
    return f"SELECT *, {cols} FROM {rows}"


_ARGMAX_SQL = """CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 WHEN p2 IS NOT NULL THEN 2 END"""

_SAMPLE_ROWS_SQL = f"""(
  SELECT e.run_id, e.sample_id, f.sepal_length, f.sepal_width, f.petal_length, f.petal_width, m.*
  FROM eval_scores e
  LEFT JOIN (SELECT DISTINCT ON (sample_id) sample_id, sepal_length, sepal_width, petal_length, petal_width
             FROM flower_samples) f USING (sample_id)
  LEFT JOIN ({_MODELS_SQL}) m ON m.run_id = e.run_id)"""

PREDICT_PROBA_SQL = f"""
SELECT run_id, sample_id, CASE WHEN p0 IS NOT NULL THEN [p0, p1, p2] END AS proba
FROM ({_proba_sql(_SAMPLE_ROWS_SQL)})
"""

SCORE_WITH_CONFIDENCE_SQL = f"""
SELECT run_id, sample_id, {_ARGMAX_SQL} AS prediction,
  CASE WHEN ({_ARGMAX_SQL}) IS NOT NULL THEN greatest(p0, p1, p2) END AS confidence
FROM ({_proba_sql(_SAMPLE_ROWS_SQL)})
"""

REQUEST_SCORING_JOB_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
m AS (SELECT * FROM ({_MODELS_SQL}) WHERE run_id = (SELECT min(run_id) FROM model_weights)),
p AS ({_proba_sql("(SELECT * FROM v CROSS JOIN m)")})
SELECT request_id, valid, CASE WHEN valid THEN {_ARGMAX_SQL} END AS prediction,
  CASE WHEN valid THEN greatest(p0, p1, p2) END AS confidence, error FROM p
"""

PRODUCTION_SCORING_SQL = f"""
WITH st AS ({registry_state_sql("registry_events")}),
prod AS (SELECT * FROM st WHERE stage = 'Production'
         AND model_name = (SELECT min(model_name) FROM st WHERE stage = 'Production')),
chosen AS (SELECT arg_max(run_id, model_version) AS run_id, max(model_version) AS model_version FROM prod),
m AS (SELECT mm.*, chosen.model_version FROM ({_MODELS_SQL}) mm JOIN chosen USING (run_id)),
v AS (SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE valid),
p AS ({_proba_sql("(SELECT * FROM v CROSS JOIN m)")})
SELECT request_id, model_version, {_ARGMAX_SQL} AS prediction, greatest(p0, p1, p2) AS confidence FROM p
"""

REQUEST_DRIFT_REPORT_SQL = f"""
WITH v AS (SELECT r.client, v.* FROM ({VALIDATE_REQUESTS_SQL}) v JOIN scoring_requests r USING (request_id) WHERE v.valid),
r AS (UNPIVOT (SELECT client, sepal_length, sepal_width, petal_length, petal_width FROM v)
      ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measurement VALUE x),
b AS (UNPIVOT (SELECT sepal_length, sepal_width, petal_length, petal_width FROM ({PREPARED_SQL}))
      ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measurement VALUE x),
s AS (SELECT measurement, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi FROM b GROUP BY 1),
t AS (SELECT client, measurement, count(*) AS requests, avg(x) AS mean FROM r GROUP BY 1, 2),
p AS (SELECT DISTINCT t.client, x.measurement, x.x FROM t JOIN (SELECT measurement, x FROM b UNION SELECT measurement, x FROM r) x USING (measurement)),
rc AS (SELECT client, measurement, x, count(*) AS n FROM r GROUP BY ALL), bc AS (SELECT measurement, x, count(*) AS n FROM b GROUP BY ALL),
c AS (SELECT p.client, p.measurement, sum(coalesce(rc.n, 0)) OVER w AS cr, sum(coalesce(bc.n, 0)) OVER w AS cb
      FROM p LEFT JOIN rc USING (client, measurement, x) LEFT JOIN bc ON bc.measurement = p.measurement AND bc.x = p.x
      WINDOW w AS (PARTITION BY p.client, p.measurement ORDER BY p.x)),
g AS (SELECT client, measurement, max(abs(cr / t.requests - cb / s.n)) AS gap FROM c JOIN t USING (client, measurement) JOIN s USING (measurement) GROUP BY 1, 2),
o AS (SELECT client, measurement, avg(CASE WHEN x < lo OR x > hi THEN 1.0 ELSE 0.0 END) AS share FROM r JOIN s USING (measurement) GROUP BY 1, 2)
SELECT t.client, t.measurement, t.requests, (t.mean - s.mean) / CASE WHEN s.sd = 0 THEN 1.0 ELSE s.sd END AS mean_shift,
  o.share AS outside_share, g.gap AS distribution_gap
FROM t LEFT JOIN s USING (measurement) LEFT JOIN g USING (client, measurement) LEFT JOIN o USING (client, measurement)
"""

_Z = [f"(b{c} + w{c}[1] * sepal_length + w{c}[2] * sepal_width + w{c}[3] * petal_length + w{c}[4] * petal_width)" for c in range(3)]

REGISTRY_REVALIDATION_SQL = f"""
WITH st AS ({registry_state_sql("registry_events")}),
rows AS (SELECT s.*, m.* FROM ({PREPARED_SQL}) s, ({_MODELS_SQL}) m WHERE m.run_id IN (SELECT run_id FROM st)),
eval_scores AS (SELECT run_id, 'test' AS split, target AS label, [p0, p1, p2] AS proba,
  CASE WHEN {_Z[0]} >= {_Z[1]} AND {_Z[0]} >= {_Z[2]} THEN 0 WHEN {_Z[1]} >= {_Z[2]} THEN 1 ELSE 2 END AS prediction FROM ({_proba_sql("rows")})),
t AS (SELECT * FROM ({ACCURACY_SQL}) JOIN ({F1_MACRO_SQL}) USING (run_id) JOIN ({AUC_OVR_SQL}) USING (run_id)),
j AS (SELECT model_name, model_version, stage, st.run_id, accuracy, f1_macro, auc_ovr,
  coalesce(accuracy, 0) >= 0.90 AND coalesce(f1_macro, 0) >= 0.85 AND coalesce(auc_ovr, 0) >= 0.95 AS passed FROM st LEFT JOIN t USING (run_id))
SELECT *, passed AND row_number() OVER (PARTITION BY model_name ORDER BY passed DESC, accuracy DESC, model_version DESC) = 1 AS recommended FROM j
"""
