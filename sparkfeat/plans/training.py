"""Training jobs: versioned preprocessing, linear and forest classifiers, run logging, gating, registration.

A training store is a folder holding the dataset versions (``datasets``), the run table (``runs``), the
fitted models (``models/<run_id>``) and the registry event log (``registry``). All of them are Parquet
tables that are only ever appended to, so concurrent readers always see whole records.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeat.operators import labelled as lb
from sparkfeat.operators import metrics as mt
from sparkfeat.operators import models as md
from sparkfeat.operators import registry as rg
from sparkfeat.schemas import MEASUREMENTS, REGISTRY_EVENTS, REGISTRY_REQUESTS, TRAINING_RUNS
from sparkfeat.session import run_dir
from sparkfeat.sources import files
from sparkfeat.sources.files import path_exists
from sparkfeat.sources.tables import read_table

log = logging.getLogger("sparkfeat")

SCALED_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
    + [T.StructField("target", T.IntegerType())]
)

SWEEP_C = [0.01, 0.1, 1.0, 10.0, 100.0]
SWEEP_FAMILIES = ["ovr", "multinomial"]
LINK = {"ovr": "ovr", "multinomial": "softmax"}


@dataclass
class TrainingStore:
    root: str

    @property
    def datasets(self) -> str:
        return f"{self.root}/datasets"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def registry(self) -> str:
        return f"{self.root}/registry"

    def model_path(self, run_id: str) -> str:
        return f"{self.root}/models/{run_id}"


@dataclass
class PreparedData:
    rows: DataFrame
    version: str
    moments: dict[str, float]


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flower_samples")


def _store(spark: SparkSession, root: str | None) -> TrainingStore:
    return TrainingStore(root or run_dir(spark, "training"))


# ---------------------------------------------------------------- preprocessing


def preprocess_versioned(spark: SparkSession, samples: DataFrame, store: TrainingStore, version: str | None = None) -> PreparedData:
    """Newest version, complete distinct rows, z-scored measurements, saved as a new dataset version.

    The new version is named by the UTC run time and never replaces an existing one; the manifest records
    it, which makes it the latest. Returns the saved rows, the version and the fitted moments.
    """
    prepared = lb.prepared_rows(samples)
    wide = lb.column_moments_wide(prepared)
    moments = wide.first().asDict()
    scaled = lb.standard_scale(prepared, wide).select("sample_id", *MEASUREMENTS, "target")
    version = version or files.new_version_name()
    files.write_version(spark, scaled, store.datasets, version)
    with_version = T.StructType(SCALED_SCHEMA.fields + [T.StructField("data_version", T.StringType())])
    rows = files.read_version(spark, store.datasets, with_version, version)
    return PreparedData(rows.select(*SCALED_SCHEMA.fieldNames()), version, moments)


def preprocess_versioned_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Prepare the newest labelled version for training and save it as a new version."""
    prepared = preprocess_versioned(spark, _samples(spark, folder), _store(spark, root))
    log.info("dataset version %s; moments %s", prepared.version, prepared.moments)
    return prepared.rows


# ---------------------------------------------------------------- fitting


def _scaled(spark: SparkSession, folder: str) -> DataFrame:
    prepared = lb.prepared_rows(_samples(spark, folder))
    return lb.standard_scale(prepared).select("sample_id", *MEASUREMENTS, "target")


def logistic_ovr(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """One-vs-rest L2 logistic coefficients over the standardised newest data."""
    return md.fit_logistic_ovr(_scaled(spark, folder), c)


def logistic_multinomial(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """Softmax L2 logistic coefficients over the standardised newest data."""
    return md.fit_logistic_multinomial(_scaled(spark, folder), c)


def _fit(train: DataFrame, family: str, c: float, max_iter: int = 500) -> DataFrame:
    if family == "ovr":
        return md.fit_logistic_ovr(train, c, max_iter=max_iter)
    if family == "multinomial":
        return md.fit_logistic_multinomial(train, c, max_iter=max_iter)
    raise ValueError(f"unknown model family {family!r}")


def _eval_rows(split: DataFrame, weights: DataFrame, run_id: str) -> DataFrame:
    scored = md.linear_predictions(split, weights, ["sample_id", "split", "target"])
    return scored.select(
        F.lit(run_id).alias("run_id"), "sample_id", "split", F.col("target").alias("label"), "prediction", "proba"
    )


def _run_record(spark, run_id, name, experiment, version, model_path, params, metrics, model_type, started) -> DataFrame:
    metric_map = {k: float(v) for k, v in metrics.items() if v is not None}
    row = (
        run_id, name, experiment, "FINISHED", version, model_path, params, metric_map,
        {"model_type": model_type, "data_version": version}, started, dt.datetime.now(dt.timezone.utc),
    )
    return spark.createDataFrame([row], TRAINING_RUNS)


def _append(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("append").parquet(path)


def _registry_log(spark: SparkSession, store: TrainingStore) -> DataFrame:
    if path_exists(spark, store.registry):
        return spark.read.schema(REGISTRY_EVENTS).parquet(store.registry)
    return spark.createDataFrame([], REGISTRY_EVENTS)


def register_run(spark: SparkSession, store: TrainingStore, model_name: str, run_id: str, description: str,
                 model_type: str) -> int:
    """Append a registration of ``run_id`` as the next version of ``model_name`` (stage Staging)."""
    request = spark.createDataFrame(
        [(1, "register", model_name, None, run_id, None, description, dt.datetime.now(dt.timezone.utc))], REGISTRY_REQUESTS
    )
    new = rg.request_events(_registry_log(spark, store), request, default_model_type=model_type)
    new = new.withColumn("tags", F.create_map(F.lit("model_type"), F.lit(model_type)))
    version = new.select("model_version").first()[0]
    _append(new, store.registry)
    return int(version)


OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("data_version", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1_macro", T.DoubleType()),
        T.StructField("auc_ovr", T.DoubleType()),
        T.StructField("train_loss", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("model_version", T.IntegerType()),
    ]
)


def train_logistic(
    spark: SparkSession, samples: DataFrame, store: TrainingStore, hyperparams: dict | None = None,
    model_name: str = "flower_classifier", experiment: str = "flower_training", seed: int = 42,
) -> DataFrame:
    """Prepare, split, fit, evaluate, log, save, gate and (when it passes) register one logistic model."""
    started = dt.datetime.now(dt.timezone.utc)
    prepared = preprocess_versioned(spark, samples, store)
    split = lb.train_test_split(prepared.rows, seed).persist()
    params = md.merge_params(hyperparams)
    family = md.SOLVER_FAMILY[params["solver"]]
    run_id = uuid.uuid4().hex
    coefficients = _fit(split.where(F.col("split") == "train"), family, float(params["C"]), int(params["max_iter"]))
    weights = md.as_stored_weights(coefficients, run_id, LINK[family])
    model_path = store.model_path(run_id)
    weights.write.mode("errorifexists").parquet(model_path)
    weights = spark.read.parquet(model_path)
    metrics = mt.evaluate_runs(_eval_rows(split, weights, run_id)).first().asDict()
    split.unpersist()
    metrics.pop("run_id")
    model_type = "LogisticRegression"
    record = _run_record(spark, run_id, f"logistic-{run_id[:8]}", experiment, prepared.version, model_path,
                         params, metrics, model_type, started)
    _append(record, store.runs)
    gate = rg.quality_gate(record).first()
    version = None
    if gate["passed"]:
        version = register_run(spark, store, model_name, run_id, f"trained on {prepared.version}", model_type)
    else:
        log.warning("run %s failed the gate on %s; not registered", run_id, list(gate["failures"]))
    row = (run_id, prepared.version, metrics["accuracy"], metrics["f1_macro"], metrics["auc_ovr"], metrics["train_loss"],
           bool(gate["passed"]), version)
    return spark.createDataFrame([row], OUTPUT_SCHEMA)


def logistic_training_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Train, evaluate, log, gate and register a one-vs-rest logistic classifier on the newest data."""
    return train_logistic(spark, _samples(spark, folder), _store(spark, root))


def param_sweep(spark: SparkSession, samples: DataFrame, store: TrainingStore, seed: int = 42,
                grid_c: list[float] | None = None, families: list[str] | None = None) -> DataFrame:
    """Fit every (C, family) on one shared split, evaluate all runs in one grouped pass, and rank them.

    Ranks: accuracy descending, then macro F1 descending, then C ascending, then one-vs-rest first. Each
    setting is logged as a run in the store.
    """
    started = dt.datetime.now(dt.timezone.utc)
    grid_c = grid_c or SWEEP_C
    families = families or SWEEP_FAMILIES
    prepared = preprocess_versioned(spark, samples, store)
    split = lb.train_test_split(prepared.rows, seed).persist()
    train = split.where(F.col("split") == "train").persist()
    settings = []
    evals = None
    for family in families:
        for c in grid_c:
            run_id = uuid.uuid4().hex
            weights = md.as_stored_weights(_fit(train, family, c), run_id, LINK[family])
            weights.write.mode("errorifexists").parquet(store.model_path(run_id))
            rows = _eval_rows(split, spark.read.parquet(store.model_path(run_id)), run_id)
            evals = rows if evals is None else evals.unionByName(rows)
            settings.append((run_id, float(c), family))
    grid = spark.createDataFrame(settings, "run_id string, reg_c double, family string")
    scored = mt.evaluate_runs(evals).join(grid, "run_id")
    order = Window.orderBy(
        F.col("accuracy").desc_nulls_last(), F.col("f1_macro").desc_nulls_last(), F.col("reg_c").asc(),
        F.when(F.col("family") == "ovr", 0).otherwise(1),
    )
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int")).persist()
    records = ranked.select(
        "run_id",
        F.concat(F.lit("sweep-"), F.col("family"), F.lit("-C"), F.col("reg_c").cast("string")).alias("run_name"),
        F.lit("flower_sweep").alias("experiment"),
        F.lit("FINISHED").alias("status"),
        F.lit(prepared.version).alias("data_version"),
        F.concat(F.lit(f"{store.root}/models/"), F.col("run_id")).alias("model_path"),
        F.create_map(F.lit("C"), F.col("reg_c").cast("string"), F.lit("family"), F.col("family")).alias("params"),
        F.map_filter(
            F.create_map(*[x for m in rg.METRIC_KEYS for x in (F.lit(m), F.col(m))]), lambda k, v: v.isNotNull()
        ).alias("metrics"),
        F.create_map(F.lit("model_type"), F.lit("LogisticRegression"), F.lit("data_version"), F.lit(prepared.version)).alias("tags"),
        F.lit(started).cast("timestamp").alias("start_ts"),
        F.current_timestamp().alias("end_ts"),
    )
    _append(records, store.runs)
    out = ranked.select("reg_c", "family", "accuracy", "f1_macro", "auc_ovr", "train_loss", "rank")
    result = spark.createDataFrame(out.collect(), out.schema)
    ranked.unpersist()
    train.unpersist()
    split.unpersist()
    return result


def param_sweep_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rank regularisation strengths and model families of the linear classifier on one split."""
    return param_sweep(spark, _samples(spark, folder), _store(spark, root))


# ---------------------------------------------------------------- forests


def _unscaled(spark: SparkSession, folder: str) -> DataFrame:
    return lb.prepared_rows(_samples(spark, folder)).select("sample_id", *MEASUREMENTS, "target")


def random_forest(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Fit a 100-tree forest on the train split of the newest complete rows and predict the test rows."""
    rows = lb.train_test_split(_unscaled(spark, folder), seed).persist()
    model = md.fit_forest(rows.where(F.col("split") == "train"))
    return md.forest_predictions(model, rows.where(F.col("split") == "test"))


def train_forest(spark: SparkSession, samples: DataFrame, path: str) -> DataFrame:
    """Fit a 100-tree forest on every complete row of the newest version, save it to ``path``, reload it
    and return its predictions for those rows."""
    rows = lb.prepared_rows(samples).select("sample_id", *MEASUREMENTS, "target").persist()
    md.save_forest(md.fit_forest(rows), path)
    return md.forest_predictions(md.load_forest(path), rows)


def forest_training_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The forest for the scoring service, saved to ``path`` (default: the shared folder)."""
    return train_forest(spark, _samples(spark, folder), path or f"{run_dir(spark, 'forest')}/model")


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit a forest, save it, load it back and score with both; ``same`` tells whether the answers agree."""
    rows = _unscaled(spark, folder).persist()
    model = md.fit_forest(rows)
    path = path or f"{run_dir(spark, 'model-roundtrip')}/model"
    md.save_forest(model, path)
    before = md.forest_predictions(model, rows)
    after = md.forest_predictions(md.load_forest(path), rows)
    joined = after.join(before.select("sample_id", F.col("prediction").alias("_p0"), F.col("confidence").alias("_c0")), "sample_id")
    same = (F.col("prediction") == F.col("_p0")) & (F.col("confidence") == F.col("_c0"))
    return joined.select("sample_id", "prediction", "confidence", same.alias("same"))
