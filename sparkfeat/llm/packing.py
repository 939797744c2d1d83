"""Pack documents into sequences of a fixed number of tokens, with as few sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm.tokens import encoder, tokenizer_path, with_end
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import table_path

GROUP_PIECES = 1 << 17


class OpenBins:
    """Open sequences by the room they have left, in a segment tree that finds the least room that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # open sequences below each node; leaf r holds those with room r
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._count(room, 1)

    def _count(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += n
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """Take out the room of the fullest sequence that still fits ``length``."""
        node = length + self.leaves
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:  # up, until open sequences lie to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece: longest first, each into the fullest sequence that has room."""
    sequence, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins, made = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = bins.tightest(length)
        if room is None:
            number, room, made = made, capacity, made + 1
        else:
            number = bins.bins[room].pop()
            bins._count(room, -1)
        sequence[i], place[i] = number, capacity - room
        if room > length:
            bins.add(room - length, number)
    return sequence, place


def _pieces(definition: str, end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            row = 0
            for ids, bounds in encode.encode(batch["text"]):
                ids, bounds = with_end(ids, bounds, end)
                sizes = np.diff(bounds)
                count = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(capacity, sizes[owner] - start)
                raw, first = memoryview(ids.astype("<u4").tobytes()), bounds[owner] + start
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
                yield pa.record_batch({"id": batch["id"].take(pa.array(owner + row)), "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64())})
                row += len(sizes)

    return run


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        group = table["part"][0].as_py()
        sequence, place = best_fit(table["length"].to_numpy(), capacity)
        return table.drop_columns("part").append_column("sequence_id", pa.array(sequence + (group << 32))).append_column("offset", pa.array(place))

    return run


def pack_documents(documents: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = 2048, end: int = 0) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens and pack these into sequences of that size.

    ``tokenizer`` is the path of a tokenizer file that the driver reads. Each document ends with the id ``end``; only
    longer ones are cut. Pieces are dealt evenly into groups of about a hundred thousand, each packed best fit
    decreasing, so that what a group leaves unfilled is small against its size. Returns per piece: ``id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A null or empty text is the end id alone. Repeated rows are packed each for itself; a null id stays null.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    fields = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = stage_table(documents.sparkSession, texts.mapInArrow(_pieces(Path(tokenizer).read_text(), end, capacity), fields), "packing")
    parts = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)))
    packed = dealt.groupBy("part").applyInArrow(_pack(capacity), fields + ", sequence_id long, offset long")
    return packed.withColumnRenamed("id", id)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), tokenizer_path())
