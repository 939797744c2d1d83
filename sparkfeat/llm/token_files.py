"""Token ids of a corpus in compressed files that can be decoded in parallel.

Ids are coded with a range asymmetric numeral system: the frequent ones take few bits. A file row holds consecutive
documents, the frequency table that its blocks share, and the blocks. A block codes its ids in interleaved lanes that
advance together, and is decoded without any other block. A checkpoint in the middle of a block keeps the lanes'
states, so that its second half can be read alone. Every block has a checksum of its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm.blocks import arrays
from sparkfeat.llm.tokens import encoder, tokenizer_path, with_end
from sparkfeat.session import run_dir
from sparkfeat.sources.tables import table_path

LANES = 2048
BLOCK_IDS = 128 * LANES
ROW_IDS = 4 * BLOCK_IDS
SCALE_BITS = 22  # frequencies sum to 2^22
LOW = np.uint64(1 << 31)  # states are at least this; 32 bits move at a time
HALF = np.uint64(32)
MASK = np.uint64((1 << SCALE_BITS) - 1)
SHIFT = np.uint64(SCALE_BITS)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, ascending, and their frequencies scaled to sum to 2^22, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    share = counts[symbols] * ((1 << SCALE_BITS) - len(symbols)) // len(ids) + 1
    share[np.argmax(share)] += (1 << SCALE_BITS) - share.sum()
    return symbols.astype(np.uint32), share.astype(np.uint32)


def encode_block(ranks: np.ndarray, share: np.ndarray) -> tuple[bytes, bytes, bytes, int]:
    """States at the start and at the middle, the 32-bit words, and how many words the first half takes.

    ``ranks`` are places in the frequency table. Lane i codes ids i, i + LANES and so on, last row first, so that a
    reader starts with the first row.
    """
    first = (np.cumsum(share) - share).astype(np.uint64)
    share = share.astype(np.uint64)
    state = np.full(LANES, LOW)
    rows = -(-len(ranks) // LANES)
    words, taken, middle = [], 0, (state.tobytes(), 0)
    for row in range(rows - 1, -1, -1):
        now = ranks[row * LANES : (row + 1) * LANES]
        x, f = state[: len(now)], share[now]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[full]
        words.append((out & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        taken += len(out)
        x[full] = out >> HALF
        over, rest = np.divmod(x, f)
        x[:] = (over << SHIFT) + rest + first[now]
        if row == rows // 2:
            middle = (state.tobytes(), taken)
    return state.tobytes(), middle[0], np.concatenate([*words[::-1], np.zeros(0, np.uint32)]).tobytes(), taken - middle[1]


def decode_block(count: int, share: np.ndarray, state: np.ndarray, words: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ranks of ``count`` ids from the states at their start; ``slots`` gives the rank at each cumulated frequency."""
    first = (np.cumsum(share) - share).astype(np.uint64)
    share, state = share.astype(np.uint64), state.copy()
    out, read = np.empty(count, slots.dtype), 0
    for at in range(0, count, LANES):
        x = state[: min(LANES, count - at)]
        slot = x & MASK
        now = slots[slot]
        out[at : at + len(x)] = now
        x[:] = share[now] * (x >> SHIFT) + slot - first[now]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << HALF) | words[read : read + len(low)]
        read += len(low)
    return out


def encode_row(ids: np.ndarray) -> tuple[bytes, bytes, list[dict]]:
    """The shared frequency table and the blocks of the ids of one row."""
    symbols, share = frequencies(ids)
    rank = np.zeros(int(symbols[-1]) + 1, np.int64)
    rank[symbols] = np.arange(len(symbols))
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at : at + BLOCK_IDS]
        start, middle, words, half = encode_block(rank[part], share)
        blocks.append({"ids": len(part), "crc32": zlib.crc32(part.astype("<u4").tobytes()), "start": start, "middle": middle, "middle_word": half, "words": words})
    return symbols.tobytes(), share.tobytes(), blocks


def decode_row(symbols: bytes, share: bytes, blocks: list[dict], second_half: bool = False) -> Iterator[np.ndarray]:
    """The ids of each block, or those after its checkpoint. A damaged block raises ValueError."""
    symbols, share = np.frombuffer(symbols, np.uint32), np.frombuffer(share, np.uint32)
    slots = np.repeat(np.arange(len(share), dtype=np.uint32), share)
    for b in blocks:
        words = np.frombuffer(b["words"], np.uint32).astype(np.uint64)
        if second_half:
            before = -(-b["ids"] // LANES) // 2 * LANES
            yield symbols[decode_block(b["ids"] - before, share, np.frombuffer(b["middle"], np.uint64), words[b["middle_word"] :], slots)]
            continue
        ids = symbols[decode_block(b["ids"], share, np.frombuffer(b["start"], np.uint64), words, slots)]
        if zlib.crc32(ids.astype("<u4").tobytes()) != b["crc32"]:
            raise ValueError("a block of token ids is damaged")
        yield ids


_BLOCK = pa.struct([("ids", pa.int64()), ("crc32", pa.int64()), ("start", pa.binary()), ("middle", pa.binary()), ("middle_word", pa.int64()), ("words", pa.binary())])
_FIELDS = "seq long, before long, doc_ids array<{id}>, lengths binary, symbols binary, share binary, blocks array<struct<ids:long,crc32:long,start:binary,middle:binary,middle_word:long,words:binary>>"


def _write(definition: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seq, before = [], 0, 0

        def flush() -> pa.RecordBatch:
            names, lengths, ids = (pa.concat_arrays([h[0] for h in held]), *(np.concatenate([h[i] for h in held]) for i in (1, 2)))
            symbols, share, blocks = encode_row(ids)
            names = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
            return pa.record_batch([pa.array([seq]), pa.array([before]), names, *(pa.array([x], pa.binary()) for x in (lengths.astype(np.uint32).tobytes(), symbols, share)), pa.array([blocks], pa.list_(_BLOCK))], ["seq", "before", "doc_ids", "lengths", "symbols", "share", "blocks"])

        for batch in batches:
            row = 0
            for ids, bounds in encoder(definition).encode(batch["text"]):
                ids, bounds = with_end(ids, bounds, end)
                held.append((batch["id"].slice(row, len(bounds) - 1), np.diff(bounds), ids))
                row += len(bounds) - 1
                if (size := sum(len(h[2]) for h in held)) >= ROW_IDS:
                    yield flush()
                    held, seq, before = [], seq + 1, before + size
        if held:
            yield flush()

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, id: str = "doc_id", text: str = "text", end: int = 2) -> None:
    """Write the token ids of every document, each followed by ``end``, to the folder ``path`` by ascending id.

    Partition ``part`` of the folder holds the documents that follow those of the parts before it; ``seq`` orders the
    rows of a part, and ``before`` counts the ids of its earlier rows. Null ids come first; a null or empty text is the end id alone; equal ids are ordered by text.
    """
    texts = documents.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    parts = max(1, texts.rdd.getNumPartitions())
    ranged = texts.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    fields = _FIELDS.format(id=texts.schema["id"].dataType.simpleString())
    ranged.mapInArrow(_write(Path(tokenizer).read_text(), end), fields).withColumn("part", F.spark_partition_id()).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of coded rows, a block at a time."""
    encoder.cache_clear()  # a worker that wrote ids before has no more use for what it learned
    for batch in batches:
        for i in range(len(batch)):
            names, first = batch["doc_ids"][i].values, batch["first"][i].as_py()
            stops = np.cumsum(arrays(batch["lengths"].slice(i, 1), np.uint32)[0], dtype=np.int64)
            done, given, left = 0, 0, np.zeros(0, "<u4")  # documents and ids handed out, and the ids of the next document so far
            for block in decode_row(batch["symbols"][i].as_py(), batch["share"][i].as_py(), batch["blocks"][i].as_py()):
                left = np.concatenate([left, block.astype("<u4")])
                last = int(np.searchsorted(stops, given + len(left), "right"))
                for a in range(done, last, 1000):  # a few megabytes at a time
                    cuts = [given, *stops[a : min(a + 1000, last)].tolist()]
                    places = 4 * (np.array(cuts) - given)
                    raw = [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(left[: cuts[-1] - given].tobytes())]
                    spans = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, raw)  # pa.array would never free the memory of memoryviews
                    yield pa.record_batch({"id": names.slice(a, len(spans)), "start": [first + x for x in cuts[:-1]], "ids": spans})
                    left, given = left[cuts[-1] - given :], cuts[-1]
                done = last


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: ``id``, ``start`` (ids of all documents before it) and ``ids``, 32-bit little-endian."""
    rows = spark.read.parquet(path)
    kind = rows.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = rows.select("part", F.expr("aggregate(blocks.ids, 0L, (a, x) -> a + x)").alias("n"))
    total, offsets = 0, []
    for part, n in sorted(sizes.groupBy("part").agg(F.sum("n")).collect()):  # one row for each partition written
        offsets.append((part, total))
        total += n
    starts = F.broadcast(spark.createDataFrame(offsets, "part int, offset long"))  # as many rows, so that coded rows stay where they are
    placed = rows.join(starts, "part").withColumn("first", F.col("offset") + F.col("before"))
    return placed.select("doc_ids", "first", "lengths", "symbols", "share", "blocks").mapInArrow(_read, f"id {kind}, start long, ids binary")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and describe each document's ids."""
    path = run_dir(spark, "tokens") + "/ids"
    write_tokens(spark.read.parquet(table_path(folder, "documents")), path, tokenizer_path())
    return read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
