"""Remove passages that repeat within or across documents.

A count-min sketch finds the windows of words that may repeat, and only those are grouped exactly:

1. Every block of documents hashes its windows into the cells of a sketch. Sketches are merged shard by shard, and
   a window's estimate is the smallest count of its cells. Collisions only raise an estimate, so no repeat is lost.
2. Windows estimated to occur in several blocks are grouped by a 96-bit digest, and all but the earliest of a group
   are sent back as places. Repeats inside a block are settled there, so a passage that fills a third of the corpus
   reaches a group once per block. Their places come back by way of the shards, to each those of a few blocks.
3. Every word covered by a repeated window goes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm import blocks as B
from sparkfeat.llm import words as W
from sparkfeat.sources.tables import table_path

SHARD_WINDOWS = 1 << 21
CELL_BITS = 24
SKETCH_ROWS = 2
PART = 1 << 18  # bytes of text, or windows, that a task works on at once


def _windows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window in the block, its 96-bit digest as two arrays and the number of its first word; and the word count of each text."""
    most = (pa.compute.sum(pa.compute.binary_length(table["text"])).as_py() or 0) + len(table)  # a word has two bytes at least, with its end
    low, high, starts = np.empty(most // 2, np.uint64), np.empty(most // 2, np.uint32), np.empty(most // 2, np.uint32)
    counts, words, done = [np.zeros(0, np.int64)], 0, 0
    for chunk in W.chunks(table["text"], PART):
        places = W.within(chunk.counts, width)
        if len(places):
            part = slice(done, done := done + len(places))
            low[part] = W.windows(chunk.hashes(1), width)[places]
            high[part] = W.windows(chunk.hashes(2), width)[places].astype(np.uint32)
            starts[part] = places + words
        counts.append(chunk.counts)
        words += len(chunk.starts)
    return low[:done], high[:done], starts[:done], np.concatenate(counts)


def _parts(size: int) -> Iterator[slice]:
    """Slices of an array of a block's windows: what is worked out from them on the way stays small."""
    return (slice(i, min(size, i + PART)) for i in range(0, size, PART))


def _cells(hashes: np.ndarray, shards: int, row: int) -> np.ndarray:
    """The shard of each window and its sketch cell in one row, as one number."""
    cells = W.mix(hashes ^ np.uint64(row * 0x5851F42D4C957F2D)) & np.uint64((1 << CELL_BITS) - 1)
    return cells | (hashes >> np.uint64(64 - (shards.bit_length() - 1)) << np.uint64(CELL_BITS)) if shards > 1 else cells


def _touched(hashes: np.ndarray, shards: int, row: int) -> np.ndarray:
    """The distinct cells that the windows touch, in order."""
    cells = np.empty(len(hashes), np.uint64)
    for part in _parts(len(hashes)):
        cells[part] = _cells(hashes[part], shards, row)
    cells.sort()
    new = np.ones(len(cells), bool)
    np.not_equal(cells[1:], cells[:-1], out=new[1:])
    return cells[new]


def _first_places(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ordered by digest, then place, and whether each repeats the digest before it."""
    bits = np.uint64(max(1, len(low).bit_length()))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    lead = low & ~mask
    lead |= np.arange(len(low), dtype=np.uint64)
    lead.sort()
    place = np.empty(len(low), np.uint32)
    np.bitwise_and(lead, mask, out=place, casting="unsafe")
    lead &= ~mask
    near = lead[1:] == lead[:-1]
    same = near & _alike(low, high, place)
    if (near & ~same).any():  # different digests that begin alike may alternate: order those by the whole digest
        at = np.flatnonzero(np.isin(lead, lead[1:][near & ~same]))
        mixed = place[at]
        place[at] = mixed[np.lexsort((mixed, high[mixed], low[mixed], lead[at]))]
        same = _alike(low, high, place)
    return place, np.concatenate([np.zeros(min(1, len(low)), bool), same])


def _alike(low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether the digest at each place but the first equals that at the place before it."""
    same = np.zeros(max(0, len(place) - 1), bool)
    for part in _parts(len(same)):
        a, b = place[1:][part], place[:-1][part]
        same[part] = (low[a] == low[b]) & (high[a] == high[b])
    return same


def _text_order(table: pa.Table) -> pa.Table:
    return B.ordered(table, "id", "text")


def repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 20, keep_breaks: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts earlier.

    Earlier means in a document of smaller id, or before it in the same document; windows are judged on the input.
    Returns ``id``, ``text``, ``n_words``, ``n_removed`` and ``rest``, a struct of the columns in ``carry``. The text is
    the given one without the passages, with all white space around them; without ``keep_breaks`` it is the words kept,
    with one space between them.

    Ids are integers. A null id counts as the smallest. Rows with equal ids follow each other in the order of their
    texts. Null and empty texts have no words; a null text comes back empty without ``keep_breaks``, else null. Texts of
    fewer than ``width`` words stay whole.
    """
    size = B.text_size(documents, text)
    n_blocks, shards = -(-size // B.BLOCK_BYTES) or 1, B.power_of_two(size / 6 / SHARD_WINDOWS)
    rest = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    held = B.in_blocks(documents, n_blocks, id=F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))), text=text, given=F.col(id), rest=rest)

    def sketch(table: pa.Table) -> pa.Table:
        block, out = table["block"][0].as_py(), []
        hashes = _windows(table, width)[0]
        for row in range(SKETCH_ROWS):
            touched = _touched(hashes, shards, row)
            for shard, part in _by_shard(touched):
                out.append((shard, row, block, B.gaps((touched[part] & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64))))
        return pa.table(list(zip(*out, strict=True)) or [[]] * 4, schema=pa.schema([("shard", pa.int64()), ("row", pa.int32()), ("block", pa.int64()), ("cells", pa.binary())]))

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << CELL_BITS, np.uint8)
        cells = B.arrays(table["cells"], np.uint16)
        for x in cells:
            at = B.from_gaps(x)
            total[at] = np.minimum(total[at], 1) + 1
        return table.select(["block", "shard", "row"]).append_column("often", pa.array([np.packbits(total[B.from_gaps(x)] > 1).tobytes() for x in cells], pa.binary()))

    def candidates(table: pa.Table, estimates: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([[]] * 7, schema=found)
        block, table = table["block"][0].as_py(), _text_order(table.select(["id", "text"]))
        hashes, other, starts, counts = _windows(table, width)
        ids = table["id"].to_numpy()
        del table
        often = np.ones(len(hashes), bool)
        bits = {(r["row"], r["shard"]): np.frombuffer(r["often"], np.uint8) for r in estimates.to_pylist()}
        for row in range(SKETCH_ROWS):
            touched = _touched(hashes, shards, row)
            flags = np.zeros(len(touched), bool)
            for shard, part in _by_shard(touched):
                flags[part] = np.unpackbits(bits[row, shard], count=part.stop - part.start).astype(bool)
            repeated = touched[flags]
            del touched
            for part in _parts(len(hashes)):
                cells = _cells(hashes[part], shards, row)
                at = np.searchsorted(repeated, cells)
                often[part] &= repeated[np.minimum(at, len(repeated) - 1)] == cells if len(repeated) else False
        place, again = _first_places(hashes, other)
        out = [(block % shards, block, B.gaps(np.sort(starts[place[again]]).astype(np.int64)), b"", b"", b"", b"")]
        ask = place[~again]
        ask = ask[often[ask]]
        ids = ids[np.searchsorted(np.cumsum(counts), starts[ask], "right")]
        for shard, part in B.shares(hashes[ask], shards):
            own = ask[part]
            out.append((shard, block, b"", hashes[own].tobytes(), other[own].tobytes(), ids[part].tobytes(), starts[own].tobytes()))
        return pa.table(list(zip(*out, strict=True)), schema=found)

    def earliest(table: pa.Table) -> pa.Table:
        low, high, ids, starts = (B.arrays(table[c], k) for c, k in (("low", np.uint64), ("high", np.uint32), ("ids", np.int64), ("starts", np.uint32)))
        source = np.repeat(np.arange(len(low)), [len(x) for x in low])
        low, high, ids, starts = map(np.concatenate, (low, high, ids, starts))
        order = np.lexsort((ids, high, low))
        a, b = order[1:], order[:-1]
        late = a[(low[a] == low[b]) & (high[a] == high[b])]
        late = late[np.lexsort((starts[late], source[late]))]
        cuts = np.searchsorted(source[late], np.arange(len(table) + 1))
        places = [B.gaps(starts[late[i:j]].astype(np.int64)) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        both = [(b, x) for b, known, new in zip(table["block"].to_pylist(), table["known"].to_pylist(), places, strict=True) for x in (known, new) if x]
        return pa.table(list(zip(*both, strict=True)) or [[], []], schema=pa.schema([("block", pa.int64()), ("places", pa.binary())]))

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if not len(table):
            return table.select(["given", "text", "rest"]).append_column("n_words", pa.array([], pa.int64())).append_column("n_removed", pa.array([], pa.int64()))
        table = _text_order(table)
        cover = np.zeros(sum(len(c.starts) for c in W.chunks(table["text"], PART)) + 1, np.int32)
        for x in B.arrays(repeats["places"], np.uint16):
            at = B.from_gaps(x)
            cover[at] += 1  # the places of one array are distinct
            cover[at + width] -= 1
        keep = np.cumsum(cover, out=cover)[:-1] == 0
        texts, counts, kept, done = [], [], [], 0
        for chunk in W.chunks(table["text"], PART):
            own = keep[done : done + len(chunk.starts)]
            texts += (W.without if keep_breaks else W.joined)(chunk, own)
            counts.append(chunk.counts)
            kept.append(np.diff(np.concatenate([[0], np.cumsum(own)])[chunk.bounds]))
            done += len(own)
        if keep_breaks and table["text"].null_count:
            texts = [None if null else x for x, null in zip(texts, table["text"].is_null().to_pylist(), strict=True)]
        counts = np.concatenate(counts)
        return pa.table({"given": table["given"], "text": pa.array(texts, pa.string()), "rest": table["rest"], "n_words": counts, "n_removed": counts - np.concatenate(kept)})

    found = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("known", pa.binary()), ("low", pa.binary()), ("high", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary())])
    estimates = held.groupBy("block").applyInArrow(sketch, "shard long, row int, block long, cells binary").groupBy("shard", "row").applyInArrow(merge, "block long, shard long, row int, often binary")
    asked = held.groupBy("block").cogroup(estimates.groupBy("block")).applyInArrow(candidates, "shard long, block long, known binary, low binary, high binary, ids binary, starts binary")
    repeats = asked.groupBy("shard").applyInArrow(earliest, "block long, places binary")
    types = {f.name: f.dataType.simpleString() for f in held.schema}
    out = held.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(cut, f"given {types['given']}, text string, rest {types['rest']}, n_words long, n_removed long")
    return out.select(F.col("given").alias(id), "text", "n_words", "n_removed", "rest")


def _by_shard(touched: np.ndarray):
    """The part of sorted sketch cells that belongs to each shard."""
    last = int(touched[-1]) >> CELL_BITS if len(touched) else -1
    cuts = np.searchsorted(touched, np.arange(last + 2, dtype=np.uint64) << np.uint64(CELL_BITS)).tolist()
    return [(shard, slice(a, b)) for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word passages that start earlier: word counts, and a digest of what is kept."""
    kept = repeated_passages(spark.read.parquet(table_path(folder, "documents")), keep_breaks=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
