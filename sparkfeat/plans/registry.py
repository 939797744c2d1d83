"""Queries over the run table and the model registry log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.operators import registry as rg
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import read_table


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return rg.quality_gate(read_table(spark, folder, "training_runs"))


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return rg.run_leaderboard(read_table(spark, folder, "training_runs"))


def run_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return rg.run_lineage(read_table(spark, folder, "training_runs"), read_table(spark, folder, "flower_samples"))


def registry_state(spark: SparkSession, folder: str) -> DataFrame:
    return rg.registry_state(read_table(spark, folder, "registry_events"))


def register_versions(spark: SparkSession, folder: str) -> DataFrame:
    return rg.register_versions(read_table(spark, folder, "registry_events"), read_table(spark, folder, "registry_requests"))


def gated_registration(spark: SparkSession, folder: str) -> DataFrame:
    return rg.gated_registration(
        read_table(spark, folder, "registry_events"),
        read_table(spark, folder, "registry_requests"),
        read_table(spark, folder, "training_runs"),
    )


def promote_versions(spark: SparkSession, folder: str) -> DataFrame:
    return rg.promote_versions(read_table(spark, folder, "registry_events"), read_table(spark, folder, "registry_requests"))


# ---------------------------------------------------------------- DuckDB statements of the same results

def _metric(name: str) -> str:
    return f"coalesce(metrics['{name}'], 0)"


QUALITY_GATE_SQL = f"""
SELECT run_id, len(f) = 0 AS passed, f AS failures FROM (
  SELECT run_id, list_filter([
      CASE WHEN {_metric('accuracy')} < 0.90 THEN 'accuracy' END,
      CASE WHEN {_metric('auc_ovr')} < 0.95 THEN 'auc_ovr' END,
      CASE WHEN {_metric('f1_macro')} < 0.85 THEN 'f1_macro' END], lambda x: x IS NOT NULL) AS f
  FROM training_runs)
"""

RUN_LEADERBOARD_SQL = f"""
SELECT experiment, CAST(rk AS INTEGER) AS rank, run_id, accuracy, f1_macro FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, f1_macro DESC, run_id ASC) AS rk
  FROM (SELECT experiment, run_id, {_metric('accuracy')} AS accuracy, {_metric('f1_macro')} AS f1_macro
        FROM training_runs WHERE status = 'FINISHED'))
WHERE rk <= 10
"""

RUN_LINEAGE_SQL = """
WITH v AS (SELECT data_version, count(*) AS n FROM flower_samples GROUP BY 1),
d AS (SELECT left(data_version, 8) AS dt, count(*) AS k, max(data_version) AS only_version FROM v GROUP BY 1),
r AS (SELECT t.run_id, t.data_version,
        coalesce(v.data_version, CASE WHEN length(t.data_version) = 8 AND d.k = 1 THEN d.only_version END)
          AS resolved_version
      FROM training_runs t LEFT JOIN v ON v.data_version = t.data_version LEFT JOIN d ON d.dt = t.data_version)
SELECT r.run_id, r.data_version, r.resolved_version, v2.n AS version_rows
FROM r LEFT JOIN v v2 ON v2.data_version = r.resolved_version
"""

_BASE_SQL = "SELECT model_name, max(model_version) AS base FROM registry_events GROUP BY 1"

_NUMBERED_SQL = f"""
SELECT request_seq, r.model_name,
  CAST(coalesce(b.base, 0) + row_number() OVER (PARTITION BY r.model_name ORDER BY request_seq) AS INTEGER)
    AS model_version,
  run_id, coalesce(stage, 'Staging') AS stage, description
FROM {{source}} r LEFT JOIN ({_BASE_SQL}) b USING (model_name)
"""

REGISTER_VERSIONS_SQL = _NUMBERED_SQL.format(
    source="(SELECT * FROM registry_requests WHERE kind = 'register')"
)

GATED_REGISTRATION_SQL = f"""
SELECT request_seq, model_name, model_version, run_id, stage FROM ({_NUMBERED_SQL.format(source=f'''(
  SELECT * FROM registry_requests WHERE kind = 'register'
    AND run_id IN (SELECT run_id FROM ({QUALITY_GATE_SQL}) WHERE passed))''')})
"""

PROMOTE_VERSIONS_SQL = f"""
WITH reg AS ({REGISTER_VERSIONS_SQL}),
p AS (SELECT request_seq, model_name, model_version FROM registry_requests WHERE kind = 'promote')
SELECT p.request_seq, p.model_name, p.model_version,
  (EXISTS (SELECT 1 FROM registry_events e WHERE e.model_name = p.model_name AND e.model_version = p.model_version)
   OR EXISTS (SELECT 1 FROM reg WHERE reg.model_name = p.model_name AND reg.model_version = p.model_version
              AND reg.request_seq < p.request_seq)) AS accepted
FROM p
"""


def registry_state_sql(log: str) -> str:
    """Registry state over the relation ``log`` (seq, model_name, model_version, run_id, stage, description)."""
    return f"""
WITH e AS (SELECT DISTINCT seq, model_name, model_version, run_id, description,
             CASE lower(trim(stage)) WHEN 'staging' THEN 'Staging' WHEN 'production' THEN 'Production'
                  WHEN 'archived' THEN 'Archived' ELSE stage END AS stage FROM {log}),
v AS (SELECT model_name, model_version, arg_max(run_id, seq) AS run_id,
        arg_max(description, seq) FILTER (WHERE description IS NOT NULL) AS description,
        arg_max(stage, seq) FILTER (WHERE stage IS NOT NULL) AS s,
        max(seq) FILTER (WHERE stage IS NOT NULL) AS s_seq
      FROM e GROUP BY 1, 2)
SELECT model_name, model_version,
  CASE WHEN s IN ('Staging', 'Production') AND EXISTS (
      SELECT 1 FROM e x WHERE x.model_name = v.model_name AND x.stage = v.s
        AND x.model_version <> v.model_version AND x.seq > v.s_seq) THEN 'Archived' ELSE s END AS stage,
  run_id, description
FROM v
"""


REGISTRY_STATE_SQL = registry_state_sql("registry_events")

REGISTRY_UPDATE_JOB_SQL = registry_state_sql(f"""(
  WITH reg AS ({REGISTER_VERSIONS_SQL}),
  known AS (SELECT model_name, model_version, arg_max(run_id, seq) AS run_id, -1 AS created
            FROM registry_events GROUP BY 1, 2
            UNION ALL SELECT model_name, model_version, run_id, request_seq FROM reg),
  k AS (SELECT model_name, model_version, arg_min(run_id, created) AS run_id, min(created) AS created
        FROM known GROUP BY 1, 2),
  pro AS (SELECT p.request_seq, p.model_name, p.model_version, k.run_id, 'Production' AS stage, p.description
          FROM registry_requests p JOIN k ON k.model_name = p.model_name AND k.model_version = p.model_version
           AND k.created < p.request_seq
          WHERE p.kind = 'promote'),
  new AS (SELECT request_seq, model_name, model_version, run_id, stage, description FROM reg
          UNION ALL SELECT request_seq, model_name, model_version, run_id, stage, description FROM pro),
  m AS (SELECT max(seq) AS ms FROM registry_events), f AS (SELECT min(request_seq) AS fr FROM registry_requests)
  SELECT seq, model_name, model_version, run_id, stage, description FROM registry_events
  UNION ALL
  SELECT ms + 1 + request_seq - fr, model_name, model_version, run_id, stage, description FROM new, m, f)""")


def apply_registry_requests(spark: SparkSession, events: DataFrame, requests: DataFrame, log_path: str) -> DataFrame:
    """Append one event per accepted request to the registry log at ``log_path``; return the new state.

    The log folder is append-only Parquet. A new folder starts with ``events``; later runs number versions and events
    from the log itself. Each new event records its request, and refused requests go to ``<log_path>_rejected`` with their
    reason, so that a request is applied or refused once, however often it is given.
    """
    from sparkfeat.sources.files import path_exists

    refused = f"{log_path}_rejected"
    if not path_exists(spark, log_path):
        columns = [c for c in rg.request_events(events, requests, keep_request=True).columns if c != "request_seq"]
        events.select(*columns, F.lit(None).cast("long").alias("request_seq")).write.mode("errorifexists").parquet(log_path)
    log = spark.read.parquet(log_path)
    todo = requests.join(log.select("request_seq").where("request_seq is not null"), "request_seq", "left_anti")
    if path_exists(spark, refused):
        todo = todo.join(spark.read.parquet(refused).select("request_seq"), "request_seq", "left_anti")
    todo = stage_table(spark, todo.select(*requests.columns), "registry")
    if not todo.isEmpty():
        new = stage_table(spark, rg.request_events(log, todo, keep_request=True), "registry")
        rg.rejected_requests(log, todo).write.mode("append").parquet(refused)
        new.write.mode("append").parquet(log_path)
    return rg.registry_state(spark.read.parquet(log_path))


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage that each model version held, and the range of log events during which it held it."""
    return rg.registry_history(read_table(spark, folder, "registry_events"))


def registry_update_job(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Apply pending registration and promotion requests and publish every version's resulting stage.

    Without ``log_path`` the log is copied to a new folder under the session's shared folder first.
    """
    from sparkfeat.session import run_dir

    log_path = log_path or f"{run_dir(spark, 'registry')}/events"
    return apply_registry_requests(
        spark, read_table(spark, folder, "registry_events"), read_table(spark, folder, "registry_requests"), log_path
    )


def rejected_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Register requests refused by the quality gate, with the failed metrics (``unknown_run`` when the
    run is not in the run table)."""
    return rg.rejected_registrations(read_table(spark, folder, "registry_requests"), read_table(spark, folder, "training_runs"))


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that applying the pending requests would refuse, with the reason."""
    return rg.rejected_requests(read_table(spark, folder, "registry_events"), read_table(spark, folder, "registry_requests"))


REJECTED_REGISTRATIONS_SQL = f"""
SELECT r.request_seq, r.model_name, r.run_id,
  CASE WHEN g.passed IS NULL THEN ['unknown_run'] ELSE g.failures END AS failures
FROM registry_requests r LEFT JOIN ({QUALITY_GATE_SQL}) g USING (run_id)
WHERE r.kind = 'register' AND NOT coalesce(g.passed, false)
"""

REJECTED_REQUESTS_SQL = f"""
SELECT request_seq, model_name, model_version, 'unknown_version' AS reason
FROM ({PROMOTE_VERSIONS_SQL}) WHERE NOT accepted
"""
