"""Classifier fitting with Spark MLlib, and conversion of fitted models to coefficient tables.

Linear models are returned as coefficient tables with one row per class (class_id, bias, w_<feature>),
and can be turned into the stored-weights layout (run_id, class_id, link, bias, weights) that scoring
reads. Forests stay MLlib models, saved and loaded with MLlib's writer on any Hadoop path.

The L2-regularised objectives use the scale of C: ``0.5 * |w|^2 + C * sum(loss)`` equals
``n * C * (sum(loss) / n + regParam / 2 * |w|^2)`` with ``regParam = 1 / (n * C)``, which is MLlib's form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.functions import linear
from sparkfeat.schemas import MEASUREMENTS

CLASSES = [0, 1, 2]
DEFAULT_PARAMS = {"C": "1.0", "solver": "liblinear", "max_iter": "100"}
"""Training defaults; supplied hyperparameters override them key by key."""

SOLVER_FAMILY = {"liblinear": "ovr", "lbfgs": "multinomial", "newton-cg": "multinomial", "sag": "multinomial", "saga": "multinomial"}
"""Which model family each solver setting selects: liblinear fits one-vs-rest, the others a softmax model."""


def merge_params(supplied: dict[str, str] | None) -> dict[str, str]:
    """The defaults with the supplied values. Raises ValueError on an unknown name or solver."""
    merged = {**DEFAULT_PARAMS, **{k: str(v) for k, v in (supplied or {}).items()}}
    if unknown := merged.keys() - DEFAULT_PARAMS.keys():
        raise ValueError(f"unknown hyperparameters: {sorted(unknown)}")
    if merged["solver"] not in SOLVER_FAMILY:
        raise ValueError(f"unknown solver {merged['solver']!r}")
    return merged


def _sign(key) -> F.Column:
    """+1 or -1 per row from a hash of the key: about half the rows are mirrored."""
    return F.when(F.pmod(F.xxhash64(F.lit(7), key), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def coefficient_table(spark: SparkSession, rows: list[tuple], features: list[str]) -> DataFrame:
    schema = "class_id int, bias double, " + ", ".join(f"w_{f} double" for f in features)
    return spark.createDataFrame(rows, schema)


def fit_logistic_ovr(
    df: DataFrame, c: float = 1.0, features: list[str] | None = None, label: str = "target",
    key: str = "sample_id", max_iter: int = 500, tol: float = 1e-10,
) -> DataFrame:
    """One-vs-rest L2 logistic regression with the intercept penalised like a weight.

    For class k, (w, b) minimises 0.5 * (|w|^2 + b^2) + C * sum log(1 + exp(-t_i (w . x_i + b))), t_i = +1
    when the label is k. The intercept becomes a bias feature of value 1 with no separate intercept, so it
    is penalised. MLlib ignores a feature that is constant over the data, so every row is multiplied by
    +1 or -1 (chosen by a hash of its key) together with its label sign; the loss of each row is unchanged.
    Returns one row per class: class_id, bias, w_<feature>.
    """
    features = features or MEASUREMENTS
    spark = df.sparkSession
    sign = _sign(F.col(key))
    base = df.select(
        F.col(label).cast("int").alias("_y"),
        sign.alias("_sign"),
        *[F.col(f).cast("double").alias(f) for f in features],
    ).persist()
    n = base.count()
    rows = []
    for k in CLASSES:
        data = base.select(
            array_to_vector(F.array(*[F.col(f) * F.col("_sign") for f in features], F.col("_sign"))).alias("features"),
            F.when(F.col("_sign") > 0, (F.col("_y") == k).cast("double"))
            .otherwise((F.col("_y") != k).cast("double"))
            .alias("label"),
        )
        model = LogisticRegression(
            regParam=1.0 / (n * c), elasticNetParam=0.0, fitIntercept=False, standardization=False,
            maxIter=max_iter, tol=tol, family="binomial",
        ).fit(data)
        coef = model.coefficients.toArray().tolist()
        rows.append((k, float(coef[-1]), *[float(v) for v in coef[:-1]]))
    base.unpersist()
    return coefficient_table(spark, rows, features)


def fit_logistic_multinomial(
    df: DataFrame, c: float = 1.0, features: list[str] | None = None, label: str = "target",
    max_iter: int = 500, tol: float = 1e-10,
) -> DataFrame:
    """Softmax L2 logistic regression; intercepts unpenalised and reported summing to zero."""
    features = features or MEASUREMENTS
    spark = df.sparkSession
    data = df.select(
        array_to_vector(F.array(*[F.col(f).cast("double") for f in features])).alias("features"),
        F.col(label).cast("double").alias("label"),
    ).persist()
    n = data.count()
    model = LogisticRegression(
        regParam=1.0 / (n * c), elasticNetParam=0.0, fitIntercept=True, standardization=False,
        maxIter=max_iter, tol=tol, family="multinomial",
    ).fit(data)
    data.unpersist()
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    centre = float(intercepts.mean())
    rows = [(k, float(intercepts[k] - centre), *[float(v) for v in weights[k]]) for k in range(len(intercepts))]
    return coefficient_table(spark, rows, features)


def as_stored_weights(coefficients: DataFrame, run_id: str, link: str, features: list[str] | None = None) -> DataFrame:
    """Coefficient rows in the stored-weights layout (run_id, class_id, link, bias, weights)."""
    features = features or MEASUREMENTS
    return coefficients.select(
        F.lit(run_id).alias("run_id"), "class_id", F.lit(link).alias("link"), "bias",
        F.array(*[F.col(f"w_{f}") for f in features]).alias("weights"),
    )


def linear_predictions(rows: DataFrame, weights: DataFrame, keep: list[str]) -> DataFrame:
    """Class probabilities, prediction and confidence for ``rows`` under stored weights of one run."""
    probs = linear.with_probabilities(linear.attach_model(rows, linear.model_rows(weights), keep), keep)
    p = [F.col(f"p_{c}") for c in linear.CLASSES]
    pred, _ = linear.argmax3(p)
    return probs.select(*keep, F.array(*p).alias("proba"), pred.alias("prediction"), F.greatest(*p).alias("confidence"))


FOREST_TASK_ROWS = 1 << 15  # at least, that a task looks at for each group of nodes


@dataclass
class ForestSettings:
    trees: int = 100
    subset: str = "sqrt"
    seed: int = 42
    max_depth: int = 30
    max_bins: int = 256


def forest_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """``features`` and ``label`` for a forest, dealt over no more tasks than the rows keep busy.

    Each task sends statistics of all nodes that are being split, however few rows it has.
    """
    tasks = min(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // FOREST_TASK_ROWS)
    data = df.select(
        array_to_vector(F.array(*[F.col(f).cast("double") for f in features])).alias("features"),
        F.col(label).cast("double").alias("label"),
        F.xxhash64(*features).alias("sample"),
    )
    return data.repartition(tasks, "sample").drop("sample")


def fit_forest(df: DataFrame, settings: ForestSettings | None = None, features: list[str] | None = None,
               label: str = "target") -> RandomForestClassificationModel:
    """A random forest with about sqrt(#features) candidates per split, fitted on all rows of ``df``.

    Pass a persisted ``df``, since its rows are counted first. The nodes that each row has reached are kept from level to
    level, so that tasks neither receive the trees grown so far nor search them again for every row.
    """
    s = settings or ForestSettings()
    forest = RandomForestClassifier(
        numTrees=s.trees, featureSubsetStrategy=s.subset, seed=s.seed, maxDepth=s.max_depth, maxBins=s.max_bins,
        minInstancesPerNode=1, bootstrap=True, cacheNodeIds=True,
    )
    return forest.fit(forest_rows(df, features or MEASUREMENTS, label))


def forest_predictions(model: RandomForestClassificationModel, df: DataFrame, key: str = "sample_id",
                       features: list[str] | None = None) -> DataFrame:
    """(key, prediction, confidence): the class with the highest averaged probability, ties to the lower."""
    features = features or MEASUREMENTS
    data = df.select(key, array_to_vector(F.array(*[F.col(f).cast("double") for f in features])).alias("features"))
    scored = model.transform(data).select(key, vector_to_array("probability").alias("_p"))
    p = [F.try_element_at(F.col("_p"), F.lit(c + 1)) for c in CLASSES]
    pred, conf = linear.argmax3(p)
    return scored.select(key, pred.alias("prediction"), conf.alias("confidence"))


def save_forest(model: RandomForestClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)
