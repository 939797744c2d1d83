"""Questions that every document asks of the whole corpus, without moving the text more than once.

Documents are dealt by a hash of their id into blocks of a few megabytes of text. A block reduces its documents to
arrays of hashed keys, each of which belongs to one shard of the key space. A shard sees the arrays of every block
and sends each block its answers. Blocks and shards keep their size as the corpus grows, only their number grows,
and a key is sent at most once by a block, so that a key of a third of all documents costs a shard one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20
SHARD_BYTES = 24 << 20


def text_size(documents: DataFrame, text: str = "text") -> int:
    return documents.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]


def power_of_two(size: float) -> int:
    """The smallest power of two that is at least ``size``, and at least 1."""
    return 1 << max(0, int(np.ceil(np.log2(max(1.0, size)))))


def in_blocks(documents: DataFrame, blocks: int, **columns: Column | str) -> DataFrame:
    """``block`` and the named columns, with the documents of a block in one partition.

    The first column names the document: rows that are equal in it share a block.
    """
    kept = [F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()]
    key = next(iter(columns))
    rows = documents.select(*kept)
    return rows.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), *columns).repartition("block")


def ordered(table: pa.Table, *keys: str) -> pa.Table:
    """The table by ascending keys, nulls first: the same order each time the block is read."""
    return table.take(pa.compute.sort_indices(table, [(k, "ascending") for k in keys], null_placement="at_start"))


def shares(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The part of the sorted 64-bit ``keys`` that belongs to each shard, a range of the key space."""
    if len(keys):
        bits = np.uint64(64 - (shards.bit_length() - 1))
        tops = (keys >> bits).astype(np.int64) if shards > 1 else np.zeros(len(keys), np.int64)
        cuts = np.flatnonzero(np.diff(tops, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True):
            yield int(tops[a]), slice(int(a), int(b))


def arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """Each binary value as an array of numbers."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def gaps(places: np.ndarray) -> bytes:
    """Sorted distinct places as 16-bit distances; 65535 is a step without a place."""
    steps = np.diff(places, prepend=-1) - 1
    far = steps // 65535
    out = np.full(len(places) + int(far.sum()), 65535, np.uint16)
    out[np.cumsum(far + 1) - 1] = steps - far * 65535
    return out.tobytes()


def from_gaps(data: np.ndarray) -> np.ndarray:
    """The places that :func:`gaps` packed."""
    steps = data.astype(np.int64)
    real = data != 65535
    return (np.cumsum(steps + real) - 1)[real]
