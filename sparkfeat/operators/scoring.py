"""Validation of scoring requests and scoring with stored linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.functions import json_values as jv
from sparkfeat.functions import linear
from sparkfeat.functions.fence import fence
from sparkfeat.operators.registry import registry_state
from sparkfeat.schemas import MEASUREMENTS


def validate_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, ``keep``, valid, the four measurements, error) for each request body.

    Valid bodies are JSON objects holding the four lower-case measurement names, each a JSON number or a
    string holding a decimal number (surrounding white space allowed), all finite. ``error`` is
    'malformed' for a body that is not a JSON object, else 'missing:<name>' for the first absent or null
    field, else 'invalid:<name>' for the first non-number. Measurements are null unless valid.
    """
    parsed = requests.select("request_id", *keep, jv.parse_object(F.col("body")).alias("_obj"))
    raw = parsed.select(
        "request_id", *keep, F.col("_obj").isNull().alias("_malformed"),
        *[jv.field(F.col("_obj"), m).alias(f"_raw_{m}") for m in MEASUREMENTS],
    )
    num = raw.select(
        "request_id", *keep, "_malformed",
        *[F.col(f"_raw_{m}").isNull().alias(f"_absent_{m}") for m in MEASUREMENTS],
        *[jv.as_double(F.col(f"_raw_{m}")).alias(m) for m in MEASUREMENTS],
    )
    error = F.when(F.col("_malformed"), F.lit("malformed"))
    for m in MEASUREMENTS:
        error = error.when(F.col(f"_absent_{m}"), F.lit(f"missing:{m}"))
    for m in MEASUREMENTS:
        error = error.when(F.col(m).isNull(), F.lit(f"invalid:{m}"))
    checked = num.select("request_id", *keep, error.alias("error"), *MEASUREMENTS)
    valid = F.col("error").isNull()
    return fence(checked.select(
        "request_id", *keep, valid.alias("valid"), *[F.when(valid, F.col(m)).alias(m) for m in MEASUREMENTS], "error"
    ))


def linear_model(weights: DataFrame, run_id: str | None = None) -> DataFrame:
    """One model row for ``run_id``; without a run id, the smallest run id in ``weights``.

    The result has at most one row; scoring reads it as a scalar subquery.
    """
    models = linear.model_rows(weights)
    if run_id is not None:
        return models.where(F.col("run_id") == F.lit(run_id))
    return models.where(F.col("run_id") == models.agg(F.min("run_id")).scalar())


def known_model(weights: DataFrame, run_id: str | None = None) -> DataFrame:
    """The row of :func:`linear_model`, read once. Raises ValueError if the run has no weights."""
    model = linear_model(weights, run_id)
    row = model.first()
    if row is None:
        raise ValueError(f"no stored weights for run {run_id!r}" if run_id else "no stored weights")
    return weights.sparkSession.createDataFrame([row], model.schema)


def score(rows: DataFrame, model: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``proba``, ``prediction`` and ``confidence`` to ``rows`` with a one-row ``model``."""
    joined = linear.attach_model(rows, model, keep)
    return _finish(linear.with_probabilities(joined, keep), keep)


def _finish(probs: DataFrame, keep: list[str]) -> DataFrame:
    p = [F.col(f"p_{c}") for c in linear.CLASSES]
    pred, conf = linear.argmax3(p)
    with_pred = probs.select(*keep, *p, pred.alias("prediction"))
    return with_pred.select(
        *keep,
        F.when(F.col("p_0").isNotNull(), F.array(*p)).alias("proba"),
        "prediction",
        F.when(F.col("prediction").isNotNull(), F.greatest(*p)).alias("confidence"),
    )


def score_requests(requests: DataFrame, model: DataFrame) -> DataFrame:
    """(request_id, valid, prediction, confidence, error): valid requests scored, invalid ones with their error."""
    checked = validate_requests(requests)
    scored = score(checked, model, ["request_id", "valid", "error"])
    return scored.select(
        "request_id",
        "valid",
        F.when(F.col("valid"), F.col("prediction")).alias("prediction"),
        F.when(F.col("valid"), F.col("confidence")).alias("confidence"),
        "error",
    )


def production_model(events: DataFrame, weights: DataFrame, model_name: str | None = None) -> DataFrame:
    """The model row of the version of ``model_name`` now in Production, with ``model_version``.

    Without a name, the smallest model name that has a Production version. Empty when none is in
    Production. A model has at most one Production version; the greatest is taken if the log says more.
    """
    prod = registry_state(events).where(F.col("stage") == "Production")
    if model_name is not None:
        prod = prod.where(F.col("model_name") == F.lit(model_name))
    else:
        prod = prod.where(F.col("model_name") == prod.agg(F.min("model_name")).scalar())
    chosen = prod.agg(F.max_by("run_id", "model_version").alias("run_id"), F.max("model_version").alias("model_version"))
    return linear.model_rows(weights).join(chosen.where(F.col("run_id").isNotNull()), "run_id")


def production_scoring(requests: DataFrame, events: DataFrame, weights: DataFrame, model_name: str | None = None) -> DataFrame:
    """(request_id, model_version, prediction, confidence) for every valid request, by the Production model."""
    model = production_model(events, weights, model_name)
    valid = validate_requests(requests).where(F.col("valid"))
    valid = valid.withColumn("model_version", model.select("model_version").scalar())
    scored = score(valid, model, ["request_id", "model_version"])
    return scored.select("request_id", "model_version", "prediction", "confidence")


def sample_probabilities(scores: DataFrame, weights: DataFrame, samples: DataFrame) -> DataFrame:
    """(run_id, sample_id, proba, prediction, confidence) for every evaluated sample under its run's weights.

    Samples repeated in ``samples`` are identical copies, so one copy per sample id is used.
    """
    measures = samples.dropDuplicates(["sample_id"]).select("sample_id", *MEASUREMENTS)
    rows = scores.select("run_id", "sample_id").join(measures, "sample_id", "left")
    joined = rows.join(linear.model_rows(weights), "run_id", "left")
    keep = ["run_id", "sample_id"]
    return _finish(linear.with_probabilities(joined, keep), keep)
