"""Score documents for quality from statistics of their texts.

A Gaussian kernel over the statistics is approximated by random Fourier features. Ridge weights come from normal
equations that every partition sums over its labelled rows, so that any number of labels can be used, and isotonic
regression on binned scores turns the ridge output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm import words as W
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import table_path

FEATURES = 256
WIDTH = 3.0  # of the kernel, in standard deviations
RIDGE = 1e-3
BINS = 400
STATISTICS = ("length", "words", "word_length", "upper", "digits", "marks", "symbols", "other", "lines", "again", "second", "distinct", "bare", "single")

_CLASSES = np.full(256, 5)
_CLASSES[range(ord("a"), ord("z") + 1)] = 0
_CLASSES[range(ord("A"), ord("Z") + 1)] = 1
_CLASSES[range(ord("0"), ord("9") + 1)] = 2
_CLASSES[list(b".,;:'\"-()?")] = 3
_CLASSES[[c for c in range(33, 127) if _CLASSES[c] == 5]] = 4
_CLASSES[W.SPACE] = 6


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, over all of it: lengths as logarithms, shares of bytes and of words."""
    out = [np.zeros((0, len(STATISTICS)))]
    for chunk in W.chunks(texts):
        kind, n = _CLASSES[chunk.data], len(chunk)
        text_of = np.repeat(np.arange(n), np.diff(chunk.offsets))
        kinds = np.bincount(text_of * 7 + kind, minlength=7 * n).reshape(n, 7)
        hashes, owner, count = chunk.hashes(fold=True), chunk.owners(), np.maximum(chunk.counts, 1)

        def share(word_flags: np.ndarray, owner=owner, n=n, count=count) -> np.ndarray:
            return np.bincount(owner[word_flags], minlength=n) / count

        again, second = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        second[2:] = (hashes[2:] == hashes[:-2]) & (owner[2:] == owner[:-2])
        order = np.lexsort((hashes, owner))
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][fresh], minlength=n)
        size = chunk.ends - chunk.starts
        solid = np.maximum(kinds[:, :6].sum(1), 1)
        lines = np.bincount(text_of[chunk.data == 10], minlength=n)
        bare = share((kind[chunk.starts] >= 3) & (kind[chunk.starts] <= 4) if len(hashes) else np.zeros(0, bool))
        out.append(np.column_stack([np.log1p(solid), np.log1p(chunk.counts), solid / count, *(kinds[:, 1:6] / solid[:, None]).T, np.log1p(lines) - np.log1p(chunk.counts), share(again), share(second), np.log1p(distinct) / np.log1p(count), bare, share(size == 1)]))
    return np.concatenate(out)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"id": batch["id"], "x": pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))})


class Model:
    """Random Fourier features of standardised statistics, ridge weights, and the calibration curve."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        draw = np.random.default_rng(7)
        self.mean, self.scale = mean, np.where(scale > 1e-9, scale, 1.0)
        self.direction = draw.normal(size=(len(mean), FEATURES)) / WIDTH
        self.phase = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.curve = (np.array([0.0]), np.array([0.5]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.column_stack([np.cos(z @ self.direction + self.phase) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.curve)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the points (``x`` ascending), as one point for each level."""
    levels: list[list[float]] = []
    for a, b, w in zip(x.tolist(), y.tolist(), weight.tolist(), strict=True):
        levels.append([a, b, w])
        while len(levels) > 1 and levels[-2][1] >= levels[-1][1]:
            (a1, b1, w1), (a2, b2, w2) = levels[-2:]
            levels[-2:] = [[(a1 * w1 + a2 * w2) / (w1 + w2), (b1 * w1 + b2 * w2) / (w1 + w2), w1 + w2]]
    return np.array([v[0] for v in levels]), np.array([v[1] for v in levels])


def fit(labelled: DataFrame) -> Model:
    """Fit on rows (x, y) with y 0 or 1. Without rows, every score is 0.5."""
    each = [f(F.col("x")[i]).alias(f"{n}{i}") for i in range(len(STATISTICS)) for n, f in (("m", F.avg), ("s", F.stddev_pop))]
    moments = labelled.agg(F.count("*").alias("n"), *each).first()
    if not moments["n"]:
        return Model(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = Model(*(np.array([moments[f"{k}{i}"] for i in range(len(STATISTICS))]) for k in "ms"))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            f = model.features(_matrix(batch["x"]))
            total += f.T @ np.column_stack([f, batch["y"].to_numpy()])
        yield pa.record_batch({"row": np.arange(len(total)), "sums": pa.array([r.tobytes() for r in total], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"row": table["row"][:1], "sums": pa.array([sum(np.frombuffer(x.as_buffer()) for x in table["sums"]).tobytes()], pa.binary())})

    rows = labelled.mapInArrow(equations, "row long, sums binary").groupBy("row").applyInArrow(add, "row long, sums binary").collect()
    total = np.array([np.frombuffer(r.sums) for r in sorted(rows)])
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * moments["n"] / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_matrix(batch["x"]))
            yield pa.record_batch({"bin": np.floor(np.clip(raw, -1, 2) * BINS).astype(np.int64), "raw": raw, "y": batch["y"]})

    bins = labelled.mapInArrow(binned, "bin long, raw double, y double").groupBy("bin").agg(F.avg("raw").alias("raw"), F.avg("y").alias("y"), F.count("*").alias("n"))
    points = np.array(sorted(tuple(r) for r in bins.select("raw", "y", "n").collect()))
    model.curve = isotonic(*points.T)
    return model


def score_documents(documents: DataFrame, labels: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``id`` and ``score``, the probability that ``label`` is 1, for every row of ``documents``.

    Only labels of the rows where ``learn`` (a condition on ``id``) holds are used. Rows without a label or an id are
    scored and not learned from. A null text scores as an empty one.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    measured = stage_table(documents.sparkSession, texts.mapInArrow(_measure, f"id {kind}, x array<double>"), "quality")
    known = labels.where(learn).select(F.col(id).alias("id"), F.col(label).cast("double").alias("y")).where("y is not null")
    model = fit(measured.join(known, "id").select("x", "y"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch["id"], "score": model.score(_matrix(batch["x"]))})

    return measured.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id)


def held_out(id: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    scored = score_documents(documents, labels, ~held_out("doc_id", 5, 0))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
