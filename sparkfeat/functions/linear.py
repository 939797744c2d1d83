"""Class probabilities of stored linear classifiers as column expressions.

A model is one row per run: ``link`` ('ovr' or 'softmax'), ``bias_<c>`` and ``weights_<c>`` for classes
0, 1, 2, the weights in the order sepal_length, sepal_width, petal_length, petal_width. For a sample x,
z_c = bias_c + weights_c . x. With 'ovr', p_c = s(z_c) / sum_k s(z_k), s the logistic function; with
'softmax', p_c = exp(z_c) / sum_k exp(z_k). Everything is a built-in expression, so scoring stays inside
whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfeat.functions.scalars import scalar_struct
from sparkfeat.schemas import MEASUREMENTS

CLASSES = [0, 1, 2]


def model_rows(weights: DataFrame) -> DataFrame:
    """Pivot (run_id, class_id, link, bias, weights) rows into one row per run."""
    aggs = [F.max("link").alias("link")]
    for c in CLASSES:
        aggs += [
            F.max(F.when(F.col("class_id") == c, F.col("bias"))).alias(f"bias_{c}"),
            F.max(F.when(F.col("class_id") == c, F.col("weights"))).alias(f"weights_{c}"),
        ]
    return weights.groupBy("run_id").agg(*aggs)


MODEL_COLUMNS = ["link"] + [f"{kind}_{c}" for c in CLASSES for kind in ("bias", "weights")]


def attach_model(rows: DataFrame, model: DataFrame, keep: list[str], features: list[str] | None = None) -> DataFrame:
    """``rows`` with the columns of a one-row ``model`` (from :func:`model_rows`), read as one scalar
    subquery; rows are dropped when there is no model."""
    features = features or MEASUREMENTS
    m = scalar_struct(model.select(*MODEL_COLUMNS))
    attached = rows.select(*keep, *features, *[m.getField(c).alias(c) for c in MODEL_COLUMNS])
    return attached.where(F.col("link").isNotNull())


def _z(c: int, features: list[str]) -> Column:
    """The score of class ``c`` divided by ``_scale``."""
    terms = [F.try_element_at(F.col(f"weights_{c}"), F.lit(i + 1)) * (F.col(x) / F.col("_scale")) for i, x in enumerate(features)]
    return reduce(lambda a, b: a + b, terms, F.col(f"bias_{c}") / F.col("_scale"))


def with_probabilities(rows: DataFrame, keep: list[str], features: list[str] | None = None) -> DataFrame:
    """Add ``p_0``, ``p_1``, ``p_2`` to ``rows`` holding the model columns and the measurements.

    Both links are a softmax: of the scores, or of the logarithms of their logistic functions, so that no sum is ever
    zero. Measurements near the largest double are scaled down first, so that no score overflows. Computed in successive
    projections, so that each score is evaluated once per row and the generated code stays small. Probabilities are
    null when a measurement is null or NaN.
    """
    features = features or MEASUREMENTS
    complete = reduce(lambda a, b: a & b, [F.col(x).isNotNull() & ~F.isnan(F.col(x)) for x in features])
    largest = F.greatest(F.lit(1.0), *[F.abs(F.col(x)) / F.lit(1e290) for x in features])
    models = [m for m in MODEL_COLUMNS if m != "link"]
    sized = rows.select(*keep, "link", *models, *features, complete.alias("_complete"), largest.alias("_scale"))
    scored = sized.select(*keep, "link", "_complete", "_scale", *[_z(c, features).alias(f"_z{c}") for c in CLASSES])
    logs = []
    for c in CLASSES:
        z = F.col(f"_z{c}")
        logistic = F.least(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z * F.col("_scale")))) / F.col("_scale")
        logs.append(F.when(F.col("link") == "ovr", logistic).when(F.col("link") == "softmax", z).alias(f"_l{c}"))
    logged = scored.select(*keep, "_complete", "_scale", *logs)
    top = F.greatest(*[F.col(f"_l{c}") for c in CLASSES])
    shares = logged.select(*keep, "_complete", *[F.exp((F.col(f"_l{c}") - top) * F.col("_scale")).alias(f"_e{c}") for c in CLASSES])
    total = reduce(lambda a, b: a + b, [F.col(f"_e{c}") for c in CLASSES])
    return shares.select(*keep, *[F.when(F.col("_complete"), F.col(f"_e{c}") / total).alias(f"p_{c}") for c in CLASSES])


def top_class(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Add ``prediction``, the class with the highest score, ties to the lower class, to rows like those of :func:`with_probabilities`.

    Scores tell classes apart where their probabilities, both near 1, no longer do.
    """
    features = features or MEASUREMENTS
    scaled = rows.withColumn("_scale", F.greatest(F.lit(1.0), *[F.abs(F.col(x)) / F.lit(1e290) for x in features]))
    scored = scaled.withColumns({f"_z{c}": _z(c, features) for c in CLASSES})
    return scored.withColumn("prediction", argmax3([F.col(f"_z{c}") for c in CLASSES])[0]).drop("_scale", *[f"_z{c}" for c in CLASSES])


def argmax3(p: list[Column]) -> tuple[Column, Column]:
    """(prediction, confidence): the most probable class, ties to the lower class, and its probability."""
    pred = (
        F.when((p[0] >= p[1]) & (p[0] >= p[2]), F.lit(0))
        .when(p[1] >= p[2], F.lit(1))
        .when(p[2].isNotNull(), F.lit(2))
    )
    conf = F.when(pred.isNotNull(), F.greatest(*p))
    return pred, conf
