"""Nearest neighbours of vectors from balanced posting lists.

Centroids of equal shares of a bounded sample each head a posting list. Every vector goes to its nearest centroid's list,
and near a boundary also to the lists whose centroids are almost as near. A query finds its nearest centroids in a graph
that is held in memory, and reads the lists whose centroids are not much farther away than the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.functions.ranking import top_k_per_group
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import table_path

SAMPLE = 40_000  # vectors that the centroids are fitted on, at most
LIST_SIZE = 200
MOST_LISTS = 8192
PART_SIZE = 4096  # a list longer than this is read in parts
BOUNDARY, REPLICAS = 1.1, 6
PRUNE, READ = 1.5, 96


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of equal shares of the sample, halved again and again between two centres."""
    draw, done, todo = np.random.default_rng(5), [], [(sample, lists)]
    while todo:
        part, n = todo.pop()
        if n <= 1 or len(part) < 4:
            done.append(part.mean(0))
            continue
        a, b = part[draw.choice(len(part), 2, replace=False)]
        cut = n // 2 * len(part) // n
        for _ in range(6):
            order = np.argsort(part @ (b - a), kind="stable")
            a, b = part[order[:cut]].mean(0), part[order[cut:]].mean(0)
        todo += [(part[order[:cut]], n // 2), (part[order[cut:]], n - n // 2)]
    return np.array(done)


class CentroidGraph:
    """Centroids linked to their nearest ones, searched by moving to ever nearer neighbours."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids
        n = len(centroids)
        links = []
        for at in range(0, n, 512):
            far = _distances(centroids[at : at + 512], centroids)
            links.append(np.argpartition(far, min(degree, n - 1), axis=1)[:, : degree + 1])
        self.links = np.concatenate(links)
        self.entries = np.random.default_rng(6).permutation(n)[: max(1, int(4 * np.sqrt(n)))]

    def nearest(self, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``k`` nearest centroids of each row of ``x``, nearest first, and their distances; -1 where there are fewer."""
        n, k = len(self.centroids), min(k, len(self.centroids))
        seen = np.zeros((len(x), n), bool)
        open_ = np.zeros((len(x), n), bool)
        far = np.full((len(x), n), np.inf)
        far[:, self.entries] = _distances(x, self.centroids[self.entries])
        open_[:, self.entries] = True
        while True:
            limit = np.partition(far, k - 1, axis=1)[:, k - 1 : k]
            row, node = np.nonzero(open_ & ~seen & (far <= limit))
            if not len(row):
                break
            seen[row, node] = True
            to = self.links[node]
            rows = np.repeat(row, to.shape[1])
            to = to.ravel()
            new = ~open_[rows, to]
            rows, to = rows[new], to[new]
            open_[rows, to] = True
            far[rows, to] = np.sqrt(((x[rows] - self.centroids[to]) ** 2).sum(1))
        best = np.argsort(far, axis=1, kind="stable")[:, :k]
        away = np.take_along_axis(far, best, 1)
        return np.where(np.isfinite(away), best, -1), away


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def nearest_neighbours(vectors: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of every row where ``queries`` holds, by Euclidean distance, the row itself excepted.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double precision; ties go to the
    smaller id. If there are fewer than ``k`` other vectors, all are returned. The search is approximate.

    Vectors that are null, zero, of another length than most, or that hold a null or a value that isn't finite take no
    part, nor do rows without an id. Rows with equal ids count as one, with the smallest of their vectors. Of equal
    vectors, only the ``k + 1`` with the smallest ids can be among the nearest, so that only these are indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    fine = F.expr("id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x != 0)")
    rows = rows.where(fine).groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = stage_table(spark, rows.where(F.size("v") == (common["n"] if common else 0)), "neighbours")
    kept = stage_table(spark, top_k_per_group(rows.select("id", "v"), ["v"], [F.col("id")], k + 1).select("id", "v"), "neighbours")
    total = kept.count()
    sample = kept.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    lists = max(1, min(MOST_LISTS, total // LIST_SIZE, len(sample) // 4))
    points = _matrix(sample["v"]) if total else np.zeros((1, 1))
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(points, lists)))
    parts = 1 + total * 2 // lists // PART_SIZE

    def place(ratio: float, most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    near, away = graph.value.nearest(_matrix(part["v"]), most)
                    row, col = np.nonzero((near >= 0) & (away <= ratio * away[:, :1] + 1e-12))
                    yield pa.record_batch({"id": part["id"].take(pa.array(row)), "v": part["v"].take(pa.array(row)), "list": near[row, col]})

        return run

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    posted = kept.mapInArrow(place(BOUNDARY, REPLICAS), kind + ", list long").withColumn("part", part)
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
    asking = rows.where("asks").select("id", "v")

    def compare(table: pa.Table, asked: pa.Table) -> pa.Table:
        """The nearest of one list to each query that reads it."""
        out = []
        if len(table) and len(asked):
            ids, own = table["id"].to_numpy(), _matrix(table["v"])
            for q, x in zip(asked["id"].to_pylist(), _matrix(asked["v"]), strict=True):
                away = np.sqrt(((own - x) ** 2).sum(1))
                best = np.lexsort((ids, away))[: k + 1]
                out += [(q, i, d) for i, d in zip(ids[best].tolist(), away[best].tolist(), strict=True) if i != q]
        return pa.table(list(zip(*out, strict=True)) or [[]] * 3, schema=pa.schema([("query_id", table["id"].type), ("vec_id", table["id"].type), ("score", pa.float64())]))

    def search(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("part", every_part)
        name = kept.schema["id"].dataType.simpleString()
        found = posted.groupBy("list", "part").cogroup(asked.groupBy("list", "part")).applyInArrow(compare, f"query_id {name}, vec_id {name}, score double")
        return top_k_per_group(found.distinct(), ["query_id"], [F.col("score"), F.col("vec_id")], k)

    found = stage_table(spark, search(asking.mapInArrow(place(PRUNE, READ), kind + ", list long")), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    few = stage_table(spark, asking.join(enough, asking["id"] == enough["query_id"], "left_anti"), "neighbours")
    if not few.isEmpty():  # their lists held too little: read all lists
        found = found.join(few, found["query_id"] == few["id"], "left_anti").unionByName(search(few.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1)).cast("array<long>")))))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth."""
    return nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 100 == 0)
