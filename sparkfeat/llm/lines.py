"""Remove blocks of lines that a document shares with an earlier one.

Every block to remove consists of runs: consecutive lines with just enough words. A run that several documents have names
the earliest of them, so that a rare run leads to the document that it comes from, and a run of a third of the corpus gives
each document one partner. Every document is aligned with its partners by patience diff. Runs that are left, because they
stand in another order there, are then looked up in the other earlier documents that have them, a few at first and then
more, until they are aligned or no such document is left.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm import words as W
from sparkfeat.llm.blocks import arrays
from sparkfeat.session import scratch, stage_table
from sparkfeat.sources.tables import table_path

TABLE_BITS = 1 << 28

def patience(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """The matching places of two sequences.

    Equal heads and tails match first. What occurs once in both is an anchor; the anchors in their longest rising order
    cut the rest into regions that are matched alike. A region without anchors has its longest common subsequence.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 >= a1 or b0 >= b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: j for j, x in enumerate(b[b0:b1], b0) if once_b[x] == 1}
        pairs = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if once_a[x] == 1 and x in place]
        if not pairs:
            at_a, at_b = [i for i in range(a0, a1) if a[i] in once_b], [j for j in range(b0, b1) if b[j] in once_a]
            out += [(at_a[i], at_b[j]) for i, j in longest_common([a[i] for i in at_a], [b[j] for j in at_b])]
            continue
        ends, tops, back = [], [], [-1] * len(pairs)  # the pair that ends the best chain of each length
        for n, (_, j) in enumerate(pairs):
            at = bisect_left(ends, j)
            back[n] = tops[at - 1] if at else -1
            ends[at : at + 1], tops[at : at + 1] = [j], [n]
        n, chain = tops[-1], []
        while n >= 0:
            chain.append(pairs[n])
            n = back[n]
        for i, j in reversed(chain):
            todo.append((a0, i, b0, j))
            out.append((i, j))
            a0, b0 = i + 1, j + 1
        todo.append((a0, a1, b0, b1))
    return sorted(out)


def _steps(a: Sequence[int], b: Sequence[int]) -> Iterator[int]:
    """For each beginning of ``a``, a number whose bit j is 0 where the common subsequence with ``b`` grows at b[j]."""
    where: dict[int, int] = {}
    for x, at in _places(b).items():
        bits = np.zeros(len(b), np.uint8)
        bits[at] = 1
        where[x] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        both = row & where.get(x, 0)
        row = ((row + both) | (row - both)) & full
        yield row


def _places(b: Sequence[int]) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for j, x in enumerate(b):
        found.setdefault(x, []).append(j)
    return found


def _lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    *_, row = _steps(a, b)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), count=len(b), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits == 0)])


def longest_common(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """The places of a longest common subsequence. Long inputs are halved where it can be cut, to bound the memory."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 > 1 and (a1 - a0) * (b1 - b0) > TABLE_BITS:
            half = (a0 + a1) // 2
            cut = b0 + int(np.argmax(_lengths(a[a0:half], b[b0:b1]) + _lengths(a[half:a1][::-1], b[b0:b1][::-1])[::-1]))
            todo += [(a0, half, b0, cut), (half, a1, cut, b1)]
            continue
        rows = [(1 << (b1 - b0)) - 1, *_steps(a[a0:a1], b[b0:b1])]
        i, j = a1 - a0, b1 - b0
        while i and j:
            if rows[i] >> (j - 1) & 1:
                j -= 1
            else:
                i -= 1
                if rows[i] >> (j - 1) & 1:
                    j -= 1
                    out.append((a0 + i, b0 + j))
    return sorted(out)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and the number of words of every line; lines without words have the hash 0."""
    for batch in batches:
        hashes, words = [], []
        for chunk in W.chunks(batch["text"]):
            starts, ends = W.runs(chunk.data, chunk.offsets, chunk.data != 10)
            count = np.searchsorted(chunk.starts, ends) - np.searchsorted(chunk.starts, starts)
            found = np.where(count > 0, W.span_hashes(chunk.data, starts, ends, W.byte_codes(1, False)), 0)
            cuts = np.searchsorted(starts, chunk.offsets).tolist()
            hashes += [found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            words += [count[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.record_batch({"id": batch["id"], "version": batch["version"], "lines": pa.array(hashes, pa.binary()), "words": pa.array(words, pa.binary())})


def _runs(least: int):
    """A row for each run of a document: the shortest ones with ``least`` words that start or end at each line.

    The second time that a run occurs in a document it has another hash, which leads to documents that also have it twice.
    Given the lines that are ``gone``, only runs with other lines count, and each once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = arrays(batch["lines"], np.uint64)
            lines = np.concatenate([np.zeros(0, np.uint64), *each])
            size = np.array([len(x) for x in each], np.int64)
            bounds = np.concatenate([[0], np.cumsum(size)])
            owner, place = np.repeat(np.arange(len(each)), size), np.arange(len(lines))
            total = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.uint32), *arrays(batch["words"], np.uint32)]), dtype=np.int64)])
            ends = np.maximum(np.searchsorted(total, total[:-1] + least), place + 1)
            starts = np.minimum(np.searchsorted(total, total[1:] - least, "right") - 1, place)
            whole, back = ends <= bounds[owner + 1], starts >= bounds[owner]
            spans = np.unique(np.concatenate([place[whole] * (len(lines) + 1) + ends[whole], starts[back] * (len(lines) + 1) + place[back] + 1]))
            starts, ends = np.divmod(spans, len(lines) + 1)
            if "gone" in batch.schema.names:
                left = np.ones(len(lines) + 1, np.int64)
                for at, gone in zip(bounds.tolist(), batch["gone"].to_pylist(), strict=False):
                    left[at + np.array(gone or [], np.int64)] = 0
                left = np.cumsum(left) - left
                some = left[ends] > left[starts]
                starts, ends = starts[some], ends[some]
            found, rows = W.run_hashes(lines + np.uint64(1), starts, ends), owner[starts]
            order = np.lexsort((found, rows))
            found, rows = found[order], rows[order]
            head = np.concatenate([[True], (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])])[: len(found)]
            if "gone" in batch.schema.names:
                found, rows = found[head], rows[head]
            else:
                again = np.arange(len(found)) - np.maximum.accumulate(np.where(head, np.arange(len(found)), 0))
                found = np.where(again > 0, W.mix(found + again.astype(np.uint64)), found)
            yield pa.record_batch({"id": batch["id"].take(pa.array(rows)), "version": batch["version"].take(pa.array(rows)), "run": found.view(np.int64)})

    return run


def _align(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = []
            for a, b, words in zip(arrays(batch["partner_lines"], np.uint64), arrays(batch["lines"], np.uint64), arrays(batch["words"], np.uint32), strict=True):
                shared, block = [], []
                for i, j in [*patience(a.tolist(), b.tolist()), (-9, -9)]:
                    if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
                        at = [y for _, y in block]
                        shared += at if words[at].sum() >= least else []
                        block = []
                    block.append((i, j))
                gone.append(shared)
            yield pa.record_batch({"id": batch["id"], "version": batch["version"], "gone": pa.array(gone, pa.list_(pa.int32()))})

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total = [], []
        for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist(), strict=True):
            lines = (text or "").split("\n")
            solid = [i for i, x in enumerate(lines) if x]  # empty lines are not numbered
            total.append(len(solid))
            if gone:
                drop = {solid[g] for g in gone}
                text = "\n".join(x for i, x in enumerate(lines) if i not in drop)
            texts.append(text)
        yield pa.record_batch({"id": batch["id"], "text": pa.array(texts, pa.string()), "rest": batch["rest"], "n_lines": pa.array(total, pa.int64()), "n_removed": pa.array([len(g or ()) for g in batch["gone"].to_pylist()], pa.int64())})


def _shared(lined: DataFrame, least: int, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id``, ``version`` and the places of the lines to remove; reads tables that ``stage`` writes."""
    key = f"id {lined.schema['id'].dataType.simpleString()}, version long"
    same = F.expr("l.id <=> p.id and l.version = p.version")
    earlier = F.expr("id is null or id > partner")

    def aligned(pairs: DataFrame) -> DataFrame:
        own = lined.alias("l").join(pairs.alias("p"), same).select("l.*", "p.partner")
        both = own.join(lined.select(F.col("id").alias("partner"), F.col("lines").alias("partner_lines")), "partner")
        return both.select("id", "version", "lines", "words", "partner_lines").mapInArrow(_align(least), key + ", gone array<int>")

    def together(parts: DataFrame) -> DataFrame:
        return parts.select("id", "version", F.explode("gone").alias("g")).groupBy("id", "version").agg(F.collect_set("g").alias("gone"))

    runs = lined.mapInArrow(_runs(least), key + ", run long")
    first = stage(runs.groupBy("run").agg(F.min("id").alias("partner"), F.count("id").alias("n"), F.count("*").alias("rows")).where("rows > 1 and partner is not null").drop("rows"))
    tried = stage(runs.join(first, "run").where(earlier).select("id", "version", "partner").distinct())
    gone = stage(together(aligned(tried)))

    some, holders, done, more = lined, None, 1, 8
    while True:
        marked = some.alias("l").join(gone.alias("p"), same, "left").select("l.*", "p.gone")
        left = stage(marked.mapInArrow(_runs(least), key + ", run long").join(first.where(F.col("n") > done), "run").where(earlier))
        if left.isEmpty():
            return gone
        if holders is None:
            some = stage(lined.alias("l").join(left.select("id", "version").distinct().alias("p"), same, "left_semi"))
            holders = stage(runs.where("id is not null").join(left.select("run", "n").distinct(), "run").select("run", "n", F.col("id").alias("partner")).distinct())
            done = 0
        turn = F.pmod(F.xxhash64("run", "partner"), F.lit(1 << 30)) / (1 << 30) * F.col("n")  # from 0 to n, in no order
        next_ones = holders.where((turn >= done) & (turn < done + more)).select("run", "partner")
        pairs = left.select("id", "version", "run").join(next_ones, "run").where(earlier).select("id", "version", "partner").distinct()
        pairs = stage(pairs.alias("l").join(tried.alias("p"), same & F.expr("l.partner = p.partner"), "left_anti"))
        gone = stage(together(gone.unionByName(aligned(pairs))))
        tried = tried.unionByName(pairs)
        done, more = done + more, 8 * more


def without_shared_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """Delete from every document the blocks of lines that align with any document of smaller id.

    Blocks are consecutive matching lines with at least ``least_words`` words together. Documents are compared as given,
    not as left by other deletions. Returns ``id``, ``text``, ``n_lines`` (lines that aren't empty), ``n_removed`` and
    ``rest``, a struct of the columns in ``carry``.

    Null texts stay null and have no lines. Lines that repeat only inside one document stay. A row without an id counts as
    later than all others; rows with equal ids aren't compared with each other.
    """
    spark = documents.sparkSession
    rest = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"), rest.alias("rest"))
    types = {f.name: f.dataType.simpleString() for f in texts.schema}
    with scratch(spark, "lines") as stage:
        lined = stage(texts.select("id", "version", "text").mapInArrow(_split, f"id {types['id']}, version long, lines binary, words binary"))
        gone = stage_table(spark, _shared(lined, least_words, stage), "lines")
    marked = texts.alias("t").join(gone.alias("g"), F.expr("t.id <=> g.id and t.version = g.version"), "left").select("t.id", "t.text", "t.rest", "g.gone")
    cut = marked.mapInArrow(_cut, f"id {types['id']}, text string, rest {types['rest']}, n_lines long, n_removed long")
    return cut.select(F.col("id").alias(id), "text", "n_lines", "n_removed", "rest")


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it shares with earlier ones: line counts, and a digest of the text kept."""
    kept = without_shared_lines(spark.read.parquet(table_path(folder, "documents")))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
