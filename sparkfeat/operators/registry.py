"""Run records and the model registry as set-based operators over tables of runs and events.

The registry is an append-only event log (register, describe, transition). The current stage of a
version is not stored: it follows from the log. Entering Staging or Production archives the version
that held that stage before, so a version is Archived when a later event of the same model put another
version into its last stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfeat.functions.ranking import top_k_per_group

GATE_THRESHOLDS = {"accuracy": 0.90, "f1_macro": 0.85, "auc_ovr": 0.95}
"""Deployment thresholds; a run passes when every metric is at least its threshold (missing counts as 0)."""

STAGES = ["Staging", "Production", "Archived"]

MODEL_KEY = ["model_name", "model_version"]


def canonical_stage(stage: Column) -> Column:
    """Stage names compared ignoring case and surrounding spaces, written as Staging, Production, Archived."""
    low = F.lower(F.trim(stage))
    out = stage
    for s in reversed(STAGES):
        out = F.when(low == s.lower(), F.lit(s)).otherwise(out)
    return out


# ---------------------------------------------------------------- runs


def metric(name: str, default: float | None = 0.0) -> Column:
    value = F.try_element_at(F.col("metrics"), F.lit(name))
    return value if default is None else F.coalesce(value, F.lit(default))


def quality_gate(runs: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Per run: ``passed`` and ``failures``, the failed metric names in alphabetical order."""
    thresholds = thresholds or GATE_THRESHOLDS
    names = sorted(thresholds)
    failed = F.array(*[F.when(metric(m) < F.lit(thresholds[m]), F.lit(m)) for m in names])
    failures = F.filter(failed, lambda x: x.isNotNull())
    return runs.select("run_id", (F.size(failures) == 0).alias("passed"), failures.alias("failures"))


def run_leaderboard(runs: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` FINISHED runs per experiment by accuracy, then macro F1 (missing = 0), then run_id."""
    finished = runs.where(F.col("status") == "FINISHED").select(
        "experiment", "run_id", metric("accuracy").alias("accuracy"), metric("f1_macro").alias("f1_macro")
    )
    order = [F.col("accuracy").desc(), F.col("f1_macro").desc(), F.col("run_id").asc()]
    ranked = top_k_per_group(finished, ["experiment"], order, top, salt_source=F.col("run_id"))
    return ranked.select("experiment", F.col("rank").cast("int").alias("rank"), "run_id", "accuracy", "f1_macro")


def run_lineage(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Resolve each run's data_version to a stored version: exact name, or a unique version of that date.

    A version logged as ``yyyyMMdd`` resolves when exactly one stored version starts with it.
    """
    versions = samples.groupBy("data_version").agg(F.count(F.lit(1)).alias("version_rows"))
    by_date = (
        versions.groupBy(F.substring("data_version", 1, 8).alias("_date"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("data_version").alias("_only"))
        .where(F.col("_n") == 1)
        .select("_date", "_only")
    )
    exact = versions.select(F.col("data_version").alias("_exact"), F.col("version_rows").alias("_exact_rows"))
    r = runs.select("run_id", "data_version")
    joined = r.join(exact, r["data_version"] == exact["_exact"], "left").join(
        by_date, (F.length(r["data_version"]) == 8) & (r["data_version"] == by_date["_date"]), "left"
    )
    resolved = F.coalesce(F.col("_exact"), F.col("_only"))
    with_resolved = joined.select("run_id", "data_version", resolved.alias("resolved_version"))
    return with_resolved.join(
        versions.select(F.col("data_version").alias("_v"), "version_rows"),
        F.col("resolved_version") == F.col("_v"),
        "left",
    ).select("run_id", "data_version", "resolved_version", "version_rows")


METRIC_KEYS = ["accuracy", "f1_macro", "auc_ovr", "train_loss"]


def run_metrics_upsert(runs: DataFrame, evaluated: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge evaluated metrics into the run table: the given keys are replaced (a null removes the key).

    Runs without an evaluation keep their metrics. Applying the merge again changes nothing.
    """
    keys = keys or METRIC_KEYS
    ev = evaluated.select(F.col("run_id").alias("_rid"), *[F.col(k).alias(f"_new_{k}") for k in keys], F.lit(True).alias("_hit"))
    joined = runs.join(ev, runs["run_id"] == ev["_rid"], "left")
    kept = F.map_filter(F.col("metrics"), lambda k, v: ~k.isin(*keys))
    fresh = F.map_filter(
        F.create_map(*[x for k in keys for x in (F.lit(k), F.col(f"_new_{k}").cast("double"))]),
        lambda k, v: v.isNotNull(),
    )
    merged = F.when(F.col("_hit"), F.map_concat(kept, fresh)).otherwise(F.col("metrics"))
    return joined.select(*[merged.alias("metrics") if c == "metrics" else F.col(c) for c in runs.columns])


# ---------------------------------------------------------------- registry


def dedup_events(events: DataFrame) -> DataFrame:
    """Events with a repeated ``seq`` are copies: keep one, and canonicalise stage names."""
    return events.dropDuplicates(["seq"]).withColumn("stage", canonical_stage(F.col("stage")))


def registry_state(events: DataFrame) -> DataFrame:
    """Current stage, run and description of every (model_name, model_version) in the log."""
    ev = dedup_events(events)
    staged_seq = F.when(F.col("stage").isNotNull(), F.col("seq"))
    per_version = ev.groupBy(*MODEL_KEY).agg(
        F.max_by("run_id", "seq").alias("run_id"),
        F.max_by("description", F.when(F.col("description").isNotNull(), F.col("seq"))).alias("description"),
        F.max_by("stage", staged_seq).alias("_last_stage"),
        F.max(staged_seq).alias("_last_stage_seq"),
    )
    entries = ev.where(F.col("stage").isin("Staging", "Production")).select("model_name", "model_version", "stage", "seq")
    newest = entries.groupBy("model_name", "stage").agg(
        F.max_by("model_version", "seq").alias("_top_version"), F.max("seq").alias("_top_seq")
    )
    others = (
        entries.join(newest, ["model_name", "stage"])
        .where(F.col("model_version") != F.col("_top_version"))
        .groupBy("model_name", "stage")
        .agg(F.max("seq").alias("_other_seq"))
    )
    holders = newest.join(others, ["model_name", "stage"], "left").withColumnRenamed("stage", "_last_stage")
    joined = per_version.join(holders, ["model_name", "_last_stage"], "left")
    later_other = F.when(
        F.col("model_version") != F.col("_top_version"), F.col("_top_seq") > F.col("_last_stage_seq")
    ).otherwise(F.coalesce(F.col("_other_seq") > F.col("_last_stage_seq"), F.lit(False)))
    stage = F.when(
        F.col("_last_stage").isin("Staging", "Production") & F.coalesce(later_other, F.lit(False)), F.lit("Archived")
    ).otherwise(F.col("_last_stage"))
    return joined.select("model_name", "model_version", stage.alias("stage"), "run_id", "description")


def registry_history(events: DataFrame) -> DataFrame:
    """(model_name, model_version, stage, from_seq, to_seq): every unbroken period of a version in one stage.

    A version that enters Staging or Production archives the other version of its model that holds the stage. ``to_seq``
    is null for the period still running. The log is a control table: windows hold the events of one model.
    """
    staged = dedup_events(events).where(F.col("stage").isNotNull()).select(*MODEL_KEY, "stage", "seq")
    by_stage = Window.partitionBy("model_name", "stage").orderBy("seq")
    by_version = Window.partitionBy(*MODEL_KEY).orderBy("seq")
    change = F.when(F.col("model_version") != F.lag("model_version").over(by_stage), F.col("seq"))
    entered = staged.withColumn("_change", change).withColumn("_own_next", F.lead("seq").over(by_version))
    pushed = entered.withColumn("_pushed", F.min("_change").over(by_stage.rowsBetween(1, Window.unboundedFollowing)))
    archived = pushed.where(F.col("stage").isin("Staging", "Production") & (F.col("_pushed") < F.coalesce("_own_next", F.lit(2**63 - 1))))
    moves = staged.unionByName(archived.select(*MODEL_KEY, F.lit("Archived").alias("stage"), F.col("_pushed").alias("seq")))
    began = moves.withColumn("_before", F.lag("stage").over(by_version)).where(~F.col("stage").eqNullSafe(F.col("_before")))
    return began.select(*MODEL_KEY, "stage", F.col("seq").alias("from_seq"), F.lead("seq").over(by_version).alias("to_seq"))


def _numbered(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Number registrations per model after the greatest version already in the log (0 if none).

    The window runs over registration requests, a control table; a model's requests are ranked by
    ``request_seq``.
    """
    base = events.groupBy("model_name").agg(F.max("model_version").alias("_base"))
    rank = F.row_number().over(Window.partitionBy("model_name").orderBy("request_seq"))
    return (
        registrations.join(base, "model_name", "left")
        .withColumn("model_version", (F.coalesce(F.col("_base"), F.lit(0)) + rank).cast("int"))
        .withColumn("stage", F.coalesce(F.col("stage"), F.lit("Staging")))
        .drop("_base")
    )


def register_versions(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Each register request gets the next version of its model, in request order."""
    regs = requests.where(F.col("kind") == "register")
    return _numbered(events, regs).select(
        "request_seq", "model_name", "model_version", "run_id", "stage", "description"
    )


def gated_registration(events: DataFrame, requests: DataFrame, runs: DataFrame, thresholds=None) -> DataFrame:
    """Register only requests whose run passes the quality gate; versions count kept requests only."""
    passing = quality_gate(runs, thresholds).where(F.col("passed")).select("run_id")
    regs = requests.where(F.col("kind") == "register").join(passing, "run_id", "left_semi")
    return _numbered(events, regs).select("request_seq", "model_name", "model_version", "run_id", "stage")


def rejected_registrations(requests: DataFrame, runs: DataFrame, thresholds=None) -> DataFrame:
    """Register requests refused by the gate, with the failed metrics (``unknown_run`` for a missing run)."""
    gate = quality_gate(runs, thresholds)
    regs = requests.where(F.col("kind") == "register")
    joined = regs.join(gate, "run_id", "left")
    failures = F.when(F.col("passed").isNull(), F.array(F.lit("unknown_run"))).otherwise(F.col("failures"))
    return joined.where(~F.coalesce(F.col("passed"), F.lit(False))).select(
        "request_seq", "model_name", "run_id", failures.alias("failures")
    )


def _known_versions(events: DataFrame, requests: DataFrame) -> DataFrame:
    """(model, version, created_seq, run_id): versions in the log (created before every request) or
    created by a register request."""
    in_log = dedup_events(events).groupBy(*MODEL_KEY).agg(
        F.lit(None).cast("long").alias("created_seq"), F.max_by("run_id", "seq").alias("run_id")
    )
    created = register_versions(events, requests).select(
        "model_name", "model_version", F.col("request_seq").alias("created_seq"), "run_id"
    )
    return in_log.unionByName(created)


def promote_versions(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Each promote request, accepted when its version exists in the log or from an earlier registration."""
    promos = requests.where(F.col("kind") == "promote").select("request_seq", "model_name", "model_version")
    known = _known_versions(events, requests).groupBy(*MODEL_KEY).agg(
        F.min(F.coalesce(F.col("created_seq"), F.lit(-(2**63)))).alias("_created")
    )
    joined = promos.join(known, MODEL_KEY, "left")
    accepted = F.coalesce(F.col("_created") < F.col("request_seq"), F.lit(False))
    return joined.select("request_seq", "model_name", "model_version", accepted.alias("accepted"))


def request_events(events: DataFrame, requests: DataFrame, default_model_type: str = "LogisticRegression", keep_request: bool = False) -> DataFrame:
    """The log events that applying ``requests`` appends: one per registration and accepted promotion.

    New events are numbered after the log's greatest ``seq`` in request order. New versions are tagged with
    the model type of the model's latest registration, or ``default_model_type`` for a new model. ``keep_request`` adds ``request_seq``.
    """
    ev = dedup_events(events)
    top = ev.agg(F.max("seq")).scalar()
    first = requests.agg(F.min("request_seq")).scalar()
    model_type = (
        ev.where(F.col("action") == "register")
        .groupBy("model_name")
        .agg(F.max_by(F.try_element_at(F.col("tags"), F.lit("model_type")), "seq").alias("_model_type"))
    )
    regs = register_versions(events, requests).join(model_type, "model_name", "left").select(
        "request_seq",
        "model_name",
        "model_version",
        "run_id",
        F.lit("register").alias("action"),
        "stage",
        "description",
        F.create_map(F.lit("model_type"), F.coalesce(F.col("_model_type"), F.lit(default_model_type))).alias("tags"),
    )
    runs_of = _known_versions(events, requests).groupBy(*MODEL_KEY).agg(F.max_by("run_id", F.coalesce("created_seq", F.lit(-(2**63)))).alias("run_id"))
    accepted = promote_versions(events, requests).where(F.col("accepted"))
    promos = (
        accepted.join(requests.select("request_seq", "description"), "request_seq")
        .join(runs_of, MODEL_KEY, "left")
        .select(
            "request_seq",
            "model_name",
            "model_version",
            "run_id",
            F.lit("transition").alias("action"),
            F.lit("Production").alias("stage"),
            "description",
            F.create_map().cast("map<string,string>").alias("tags"),
        )
    )
    stamped = requests.select("request_seq", F.col("requested_ts").alias("event_ts"))
    new = regs.unionByName(promos).join(stamped, "request_seq")
    seq = top + F.lit(1) + (F.col("request_seq") - first)
    return new.select(
        F.coalesce(seq, F.col("request_seq")).cast("long").alias("seq"),
        "model_name",
        F.col("model_version").cast("int").alias("model_version"),
        "run_id",
        "action",
        "stage",
        "description",
        "tags",
        "event_ts",
        *(["request_seq"] if keep_request else []),
    )


def apply_requests(events: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(log with the new events appended, registry state over it)."""
    log = events.select(*request_events(events, requests).columns).unionByName(request_events(events, requests))
    return log, registry_state(log)


def rejected_requests(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that change nothing, with a reason."""
    refused = promote_versions(events, requests).where(~F.col("accepted"))
    return refused.select("request_seq", "model_name", "model_version", F.lit("unknown_version").alias("reason"))
