"""Group documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into segments, and each segment is described by how many of its bits are set. One changed bit
changes one of these counts by one, so the Manhattan distance of two descriptions is never above the number of bits in
which the fingerprints differ. Documents are joined on a grid of such counts, and only then compared bit by bit.

Equal fingerprints are one row of the join, so a group of copies costs as much as a single document. A cell that holds
many fingerprints is joined again on the finest grid, whose segments are single bits: there a cell has at most 65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm import words as W
from sparkfeat.llm.graph import components
from sparkfeat.session import scratch, stage_table
from sparkfeat.sources.tables import table_path

SEED = 42
SEGMENT = 4  # bits
CELL = 1000  # fingerprints of a cell that are compared with each other at most
DISTANCE = 2  # the grid finds all fingerprints that differ in this many bits


def fingerprint(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each run of 64-bit hashes, the bits that are set in over half of them; an empty run gives zero."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        step = 1 << 17  # hashes whose bits are laid out at once
        sums = np.zeros((len(full), 64), np.int64)
        starts = bounds[full]
        for a in range(0, len(hashes), step):
            bits = np.unpackbits(hashes[a : a + step].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            first = np.searchsorted(starts, a, "right") - 1
            last = np.searchsorted(starts, a + len(bits), "left")
            sums[first:last] += np.add.reduceat(bits, np.maximum(starts[first:last] - a, 0), axis=0, dtype=np.int64)
        most = 2 * sums > np.diff(bounds)[full, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for chunk in W.chunks(batch["text"]):
                hashes, bounds = [], [0]
                for text in W.joined(chunk, np.ones(len(chunk.starts), bool)):
                    text = text.translate(_LOWER)
                    cuts = [-1, *np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist(), len(text)]
                    ends = cuts[width:] or cuts[-1:]
                    if text:
                        hashes += [xxhash.xxh64_intdigest(text[a + 1 : b], SEED) for a, b in zip(cuts, ends, strict=False)]
                    bounds.append(len(hashes))
                found.append(fingerprint(np.array(hashes, np.uint64), np.array(bounds)))
            yield pa.record_batch({"id": batch["id"], "print": np.concatenate(found).view(np.int64)})

    return run


_LOWER = bytes(W.FOLD)


def _cells(value: Column) -> Column:
    """The grid cells of a fingerprint: its own, and those next to it that similar fingerprints may own.

    If two fingerprints differ in two bits, then one half of the segments differs by one count at most. Of two cells with
    one count apart, the owner of the smaller count visits the other, so that they meet once.
    """
    found = []
    for half in range(2):
        counts = [F.bit_count(F.shiftright(value, 32 * half + at).bitwiseAND(F.lit((1 << SEGMENT) - 1))).cast("long") for at in range(0, 32, SEGMENT)]
        own = sum((c * (1 << 4 * i) for i, c in enumerate(counts)), F.lit(half << 32))
        found.append(F.struct(own.alias("cell"), F.lit(True).alias("own")))
        found += [F.when(c < SEGMENT, F.struct((own + (1 << 4 * i)).alias("cell"), F.lit(False).alias("own"))) for i, c in enumerate(counts)]
    return F.array_compact(F.array(*found))


def _points(value: Column) -> Column:
    """The fingerprint and all that differ from it in one bit. Two that differ in two bits have such a point in common."""
    flips = [value.bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)]
    return F.array(value, *flips)


def near_pairs(prints: DataFrame, stage) -> DataFrame:
    """Pairs ``a``, ``b`` that link all distinct fingerprints ``print`` which differ in two bits at most.

    Within a cell of the finest grid each fingerprint is paired with the smallest one only: all of them are linked.
    """
    cells = stage(prints.select("print", F.explode(_cells(F.col("print"))).alias("at")).select("print", "at.*"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n"), F.sum(F.col("own").cast("int")).alias("owned")).where("n > 1 and owned > 0")
    sizes = stage(sizes)
    some = cells.join(sizes.where(F.col("n") <= CELL).select("cell"), "cell")
    own = some.where("own").select("cell", F.col("print").alias("b"))
    pairs = some.select("cell", F.col("print").alias("a"), "own").join(own, "cell")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE
    pairs = pairs.where(near & (~F.col("own") | (F.col("a") < F.col("b")))).select("a", "b")

    crowded = cells.join(sizes.where(F.col("n") > CELL).select("cell"), "cell").select("print").distinct()
    points = crowded.select(F.col("print").alias("a"), F.explode(_points(F.col("print"))).alias("point"))
    lowest = points.groupBy("point").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").select("point", "b")
    return pairs.unionByName(points.join(lowest, "point").where("a != b").select("a", "b")).distinct()


def simhash_documents(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """The fingerprint of each document, and the group of near copies that it belongs to.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's ``width``-word shingles, repeats
    included, A-Z in lower case and words joined by one space. Fingerprints that differ in two bits at most are linked.
    Returns one row per row of ``documents``: ``id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that it reaches over links, itself included.

    A text of fewer than ``width`` words is one shingle. A null text or one without words has the fingerprint zero, which
    is linked like any other. Repeated rows stay. A row without an id joins its group and doesn't name it.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    with scratch(spark, "simhash") as stage:
        signed = stage(texts.mapInArrow(_fingerprints(width), f"id {texts.schema['id'].dataType.simpleString()}, print long"))
        first = stage(signed.groupBy("print").agg(F.min("id").alias("first")))
        roots = components(near_pairs(first.select("print"), stage), stage)
        groups = first.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
        groups = stage(groups)
        named = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
        found = stage_table(spark, signed.join(named, "print").select("id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"), "simhash")
    return found.select(F.col("id").alias(id), "fingerprint", "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of three-word shingles, and groups of documents whose fingerprints nearly agree."""
    return simhash_documents(spark.read.parquet(table_path(folder, "documents")))
