"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Two sets that are similar enough differ in few elements, and the number grows with their sizes. Each set is hashed
into a sketch of 64-bit blocks in which every element flips one bit, so that the bits in which two sketches differ are
at most as many as the elements. The sketch of a band of sizes has more blocks than similar sets have differences,
so some block is equal in both: documents are joined on equal blocks, then verified on their whole sets.

Before that, documents are left out that have too many shingles of their own: a set that is similar to another one has
most of its elements in common with it, so it is alone if fewer of them occur in any other set.

A group of documents with an equal block is never expanded into pairs. Its members are compared with one of them, the
centre, in steps that each take a new centre among the members still alone. Only what then lies in different
components is compared inside the group, sketch by sketch, and just the pairs whose sketches are near are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm import blocks as B
from sparkfeat.llm import words as W
from sparkfeat.llm.graph import components
from sparkfeat.session import scratch, stage_table
from sparkfeat.sources.tables import table_path

FLUSH_KEYS = 1 << 21
FLUSH_SETS = (1 << 16) - 1  # numbered with 16 bits; the last number stands for none of them
SKETCH_WORDS = 16  # of the sketch by which two sets are compared, at least
BLOCK_PAIRS = 1 << 18  # compared in one task, about
BLOCK_NODES = 1 << 13  # with the same centre that are compared in one task, about
SMALL_ROWS = 1 << 21  # ids that are sent to every executor at most: 16 MB


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles, A-Z in lower case; a shorter text is one shingle."""
    for chunk in W.chunks(texts):
        hashes = chunk.hashes(fold=True)
        every = W.windows(hashes, width)
        for a, b in zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist(), strict=True):
            if b - a >= width:
                found = np.sort(every[a : b - width + 1])
                yield found[np.diff(found, prepend=found[0] + np.uint64(1)) != 0]
            else:
                yield W.windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0]


class Bands:
    """Bands of set sizes, and how far similar sets may differ."""

    def __init__(self, similarity: Fraction):
        self.t = similarity

    def differences(self, sizes: int) -> int:
        """The most elements in which two similar sets with ``sizes`` elements together differ."""
        return int(sizes * (1 - self.t) / (1 + self.t))

    def largest(self, size: int) -> int:
        """The largest set that can be similar to one of ``size`` elements."""
        return int(size / self.t)

    def of(self, size: int) -> Iterator[tuple[int, int]]:
        """The bands (first and last size) of a set: its own, and those above it in which similar ones may lie."""
        first = 1
        while (end := max(first + 1, first * 3 // 2)) <= size:
            first = end
        yield first, end - 1
        while self.largest(size) >= end:
            first, end = end, max(end + 1, end * 3 // 2)
            yield first, end - 1

    def sketches(self, size: int) -> Iterator[tuple[int, int, int]]:
        """For each band of a set: its first size, the blocks of the sketch there, and how many of them are spare."""
        for first, last in self.of(size):
            most = self.differences(2 * last)
            if most:  # else only equal sets are similar
                spare = 1 + most // 12
                yield first, most + 1 + spare, spare

    def keys(self, found: np.ndarray) -> np.ndarray:
        """One key for each block of the sketch of a set in each of its bands.

        Blocks without a set bit would be equal in unrelated documents. The sketch has some blocks to spare, so that
        they aren't needed; only documents with still more of them use them too.
        """
        out = []
        for first, n, spare in self.sketches(len(found)):
            block = ((found >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            flips = np.zeros(len(found) + 1, np.uint64)
            np.bitwise_xor.accumulate(np.uint64(1) << (found & np.uint64(63)), out=flips[1:])
            cuts = flips[np.searchsorted(block, np.arange(n + 1, dtype=np.uint64))]
            sketch = cuts[1:] ^ cuts[:-1]
            keys = W.mix(sketch + W.mix(np.arange(n, dtype=np.uint64) + np.uint64(first << 32)))
            out.append(keys if (sketch == 0).sum() > spare else keys[sketch != 0])
        return np.concatenate(out) if out else found[:0]


def _signatures(width: int, bands: Bands):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size, blocks, sketch = [], [], [], []
            for found in shingle_sets(batch["text"], width):
                size.append(len(found))
                node.append(int(_node(found)))
                blocks.append(sum(n for _, n, _ in bands.sketches(len(found))))
                sketch.append(_sketch(found).tobytes())
            yield pa.record_batch({"id": batch["id"], "size": pa.array(size, pa.int64()), "node": pa.array(node, pa.int64()), "blocks": pa.array(blocks, pa.int64()), "sketch": pa.array(sketch, pa.binary())})

    return run


def _sketch(found: np.ndarray) -> np.ndarray:
    """Bits flipped by the elements: two sketches differ in no more bits than their sets in elements.

    There are more bits than elements, so that they tell large sets apart too.
    """
    size = max(SKETCH_WORDS, B.power_of_two(len(found) / 32))
    out = np.zeros(size, np.uint64)
    np.bitwise_xor.at(out, (found >> np.uint64(6)) % np.uint64(size), np.uint64(1) << (found & np.uint64(63)))
    return out


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has in ``size`` words, a power of two."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _bits(a: np.ndarray, b: np.ndarray) -> int:
    """In how many bits two sketches differ, at the size of the smaller one."""
    size = min(len(a), len(b))
    return int(np.bitwise_count(_fold(a, size) ^ _fold(b, size)).sum())


def _node(found: np.ndarray) -> np.int64:
    """What equal sets are known by."""
    with np.errstate(over="ignore"):
        return W.mix(np.array([W.mix(found).sum(dtype=np.uint64) + np.uint64(len(found))])).view(np.int64)[0]


def _ask(width: int, shards: int):
    """Elements of sets by shard, each with the number of its set in a part of the texts, and the sets of each part.

    An element that several sets of a part have goes to its shard once, without a number: these sets are noted here.
    """

    def pack(sets: dict[int, np.ndarray], flushed: int) -> pa.RecordBatch:
        size = np.array([len(x) for x in sets.values()], np.int64)
        element, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets), dtype=np.uint16), size)
        order = np.argsort(element, kind="stable")
        element, owner = element[order], owner[order]
        again = np.concatenate([[False], element[1:] == element[:-1], [False]])
        common, head = again[1:] | again[:-1], ~again[:-1]
        sent, owners = element[head], np.where(common, np.uint16(FLUSH_SETS), owner)[head]
        short = ((sent << np.uint64(shards.bit_length() - 1)) >> np.uint64(32)).astype(np.uint32)
        part = (TaskContext.get().partitionId() << 24) + flushed
        rows = [(s, part, short[cut].tobytes(), owners[cut].tobytes(), b"", b"") for s, cut in B.shares(sent, shards)]
        rows.append((-1 - part, part, b"", owner[common].tobytes(), np.array(list(sets), np.int64).tobytes(), size.tobytes()))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 2 + [pa.binary()] * 4, strict=True)], ["shard", "part", "elements", "owners", "nodes", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held, flushed = {}, 0, 0
        for batch in batches:
            for found in shingle_sets(batch["text"], width):
                if len(found) and (node := int(_node(found))) not in sets:
                    sets[node] = found
                    held += len(found)
                if held >= FLUSH_KEYS or len(sets) == FLUSH_SETS:
                    yield pack(sets, flushed)
                    sets, held, flushed = {}, 0, flushed + 1
        if sets:
            yield pack(sets, flushed)

    return run


def _answer(table: pa.Table) -> pa.Table:
    """For each part, the sets whose elements in this shard occur in another part too, once for each such element."""
    if table["shard"][0].as_py() < 0:
        return table.select(["part", "owners", "nodes", "sizes"])
    elements, owners = B.arrays(table["elements"], np.uint32), B.arrays(table["owners"], np.uint16)
    every = np.concatenate(elements)
    order = np.argsort(every)
    same = np.concatenate([[False], np.diff(every[order]) == 0, [False]])
    common = np.zeros(len(every), bool)
    common[order] = same[1:] | same[:-1]
    each = np.split(common, np.cumsum([len(x) for x in elements])[:-1])
    told = [x[c & (x != FLUSH_SETS)].tobytes() for x, c in zip(owners, each, strict=True)]
    return pa.table({"part": table["part"], "owners": pa.array(told, pa.binary()), "nodes": pa.array([b""] * len(told), pa.binary()), "sizes": pa.array([b""] * len(told), pa.binary())})


def _enough(bands: Bands):
    """The nodes of a part that have enough elements in common with others."""

    def run(table: pa.Table) -> pa.Table:
        node, size = (np.concatenate(B.arrays(table[c], np.int64)) for c in ("nodes", "sizes"))
        common = np.bincount(np.concatenate(B.arrays(table["owners"], np.uint16)), minlength=len(node))
        return pa.table({"node": node[common * bands.t.denominator >= size * bands.t.numerator]})

    return run


def with_company(texts: DataFrame, width: int, bands: Bands, elements: int) -> DataFrame:
    """``node`` of every set that may be similar to another: enough of its elements occur elsewhere.

    ``elements`` is how many all sets have together. Shards compare 32 bits of an element beside those that name the shard,
    so a few more nodes may be returned, never fewer. A node may come more than once.
    """
    asked = texts.select("text").mapInArrow(_ask(width, B.power_of_two(8 * elements / B.SHARD_BYTES)), "shard long, part long, elements binary, owners binary, nodes binary, sizes binary")
    answered = asked.groupBy("shard").applyInArrow(_answer, "part long, owners binary, nodes binary, sizes binary")
    return answered.groupBy("part").applyInArrow(_enough(bands), "node long")


def _deal(width: int, bands: Bands, shards: int):
    """Keys and nodes of texts by shard.

    Of equal sets, a task sends one. A key that occurs often in one task goes to its shard once; the other nodes that have
    it are sure to share it, and go to shards of their own.
    """

    def pack(nodes: list, keys: list, flushed: int) -> Iterator[pa.RecordBatch]:
        node, key = np.repeat(np.array(nodes, np.int64), [len(k) for k in keys]), np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        node, key = node[order], key[order]
        again = np.concatenate([[False], key[1:] == key[:-1]])
        head = np.flatnonzero(~again)
        shared = np.diff(np.append(head, len(key))) > 1
        rows = [(s, key[head][part].tobytes(), node[head][part].tobytes(), np.packbits(shared[part]).tobytes()) for s, part in B.shares(key[head], shards)]
        if again.any():
            rows.append((-1 - (TaskContext.get().partitionId() << 16) - flushed, key[again].tobytes(), node[again].tobytes(), b""))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["shard", "keys", "nodes", "shared"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, keys, held, flushed, seen = [], [], 0, 0, set()
        for batch in batches:
            for found in shingle_sets(batch["text"], width):
                node = int(_node(found))
                if node not in seen and len(data := bands.keys(found)):
                    seen.add(node)
                    nodes.append(node)
                    keys.append(data)
                    held += len(data)
                if held >= FLUSH_KEYS:
                    yield from pack(nodes, keys, flushed)
                    nodes, keys, held, flushed, seen = [], [], 0, flushed + 1, set()
        if held:
            yield from pack(nodes, keys, flushed)

    return run


def _shared_keys(table: pa.Table) -> pa.Table:
    """(key, node) for the keys of a shard that several nodes have."""
    keys, nodes = (np.concatenate(B.arrays(table[c], k)) for c, k in (("keys", np.uint64), ("nodes", np.int64)))
    if table["shard"][0].as_py() >= 0:
        known = np.concatenate([np.unpackbits(x, count=len(k)) for x, k in zip(B.arrays(table["shared"], np.uint8), B.arrays(table["keys"], np.uint64), strict=True)]).astype(bool)
        order = np.lexsort((~known, nodes, keys))
        keys, nodes, known = keys[order], nodes[order], known[order]
        fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
        keys, nodes, known = keys[fresh], nodes[fresh], known[fresh]
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        kept = same[1:] | same[:-1] | known
        keys, nodes = keys[kept], nodes[kept]
    return pa.table({"key": keys.view(np.int64), "node": nodes})


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], width))
            yield pa.record_batch({"node": pa.array([int(_node(x)) for x in found], pa.int64()), "found": pa.array([x.tobytes() for x in found], pa.binary())})

    return run


def _allowed(bands: Bands, bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    t = bands.t
    return bits.astype(np.int64) * (t.denominator + t.numerator) <= sizes * (t.denominator - t.numerator)


class Sketches:
    """The sketches of a block of nodes, each of which is there once, whatever the number of its pairs."""

    def __init__(self, bands: Bands, nodes: pa.Table):
        self.bands, self.node, self.size = bands, nodes["node"].to_numpy(), nodes["size"].to_numpy()
        self.order = np.argsort(self.node)
        self.whole = B.arrays(nodes["sketch"], np.uint64)
        self.short = np.array([_fold(x, SKETCH_WORDS) for x in self.whole])

    def places(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[np.searchsorted(self.node, nodes, sorter=self.order)]

    def near(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Which pairs of places may be similar: by their shortest sketches first, then by the whole ones."""
        out = np.zeros(len(x), bool)
        for i in range(0, len(x), 1 << 16):
            a, b = x[i : i + (1 << 16)], y[i : i + (1 << 16)]
            out[i : i + len(a)] = _allowed(self.bands, np.bitwise_count(self.short[a] ^ self.short[b]).sum(1), self.size[a] + self.size[b])
        left = np.flatnonzero(out)
        bits = np.array([_bits(self.whole[a], self.whole[b]) for a, b in zip(x[left].tolist(), y[left].tolist(), strict=True)], np.int64)
        out[left] = _allowed(self.bands, bits, self.size[x[left]] + self.size[y[left]])
        return out


def _near(bands: Bands):
    """The distinct pairs whose sketches allow them to be similar."""

    def run(pairs: pa.Table, nodes: pa.Table) -> pa.Table:
        known = Sketches(bands, nodes)
        x, y = np.divmod(np.unique(known.places(pairs["node"].to_numpy()) * len(nodes) + known.places(pairs["centre"].to_numpy())), max(1, len(nodes)))
        near = known.near(x, y)
        return pa.table({"node": known.node[x[near]], "centre": known.node[y[near]]})

    return run


def _verify(bands: Bands):
    """The pairs whose whole sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(B.arrays(batch["found"], np.uint64), B.arrays(batch["centre_found"], np.uint64), strict=True):
                both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                linked.append(both >= bands.t * (len(a) + len(b) - both))
            yield batch.select(["node", "centre"]).filter(pa.array(linked, pa.bool_()))

    return run


def _apart(bands: Bands):
    """Pairs of a group that lie in different components and whose sketches are near."""

    def run(table: pa.Table, nodes: pa.Table) -> pa.Table:
        """``nodes`` holds the size and the sketch of each node of the part once."""
        sketches = Sketches(bands, nodes)
        known, size, short = sketches.node, sketches.size, sketches.short
        key, root, node = table["key"].to_numpy(), table["root"].to_numpy(), sketches.places(table["node"].to_numpy())
        order = np.argsort(key, kind="stable")
        key, root, node = key[order], root[order], node[order]
        cuts = np.append(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), len(key)).tolist()
        found = [np.zeros(0, np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            step = max(1, (1 << 15) // (b - a))
            for i in range(a, b, step):
                j = min(i + step, b)
                bits = np.bitwise_count(short[node[i:j], None] ^ short[None, node[i:b]]).sum(2)
                near = _allowed(bands, bits, size[node[i:j], None] + size[None, node[i:b]])
                x, y = np.nonzero(near & (root[i:j, None] != root[None, i:b]))
                found.append(np.minimum(node[i + x], node[i + y]) * len(known) + np.maximum(node[i + x], node[i + y]))
                if len(found) > 5000:
                    found = [np.unique(np.concatenate(found))]
        x, y = np.divmod(np.unique(np.concatenate(found)), max(1, len(known)))
        near = sketches.near(x, y)
        x, y = known[x[near]], known[y[near]]
        return pa.table({"node": np.maximum(x, y), "centre": np.minimum(x, y)})

    return run


def _small(rows: DataFrame) -> DataFrame:
    """The rows (one or two numbers each), to be sent to every executor if they are few."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def _groups(texts: DataFrame, width: int, bands: Bands, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id``, ``size`` and ``component_id`` of every text; reads tables that ``stage`` writes."""
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stage(texts.mapInArrow(_signatures(width, bands), f"id {id_type}, size long, node long, blocks long, sketch binary"))
    every = stage(signed.where("size > 0").groupBy("node").agg(F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("size", "blocks", "sketch")]))
    elements = signed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    company = stage(with_company(texts, width, bands, elements).distinct())
    nodes = stage(every.join(_small(company), "node", "left_semi"))

    def read(ids: DataFrame) -> DataFrame:
        few = _small(ids)
        return texts.join(few, texts["id"].eqNullSafe(few["id"]), "left_semi")

    total = nodes.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    # keys are made from the texts again: written beside the sketches, they would take about as much disk as the texts
    dealt = read(nodes.select(F.col("first").alias("id"))).select("text").mapInArrow(_deal(width, bands, B.power_of_two(16 * total / B.SHARD_BYTES)), "shard long, keys binary, nodes binary, shared binary")
    # a node may have a key twice, from two tasks that saw the same set; that costs less than looking for it
    members = stage(dealt.groupBy("shard").applyInArrow(_shared_keys, "key long, node long"))

    def verified(pairs: DataFrame) -> DataFrame:
        """The similar ones among the pairs; only the texts that these name are read."""
        with scratch(texts.sparkSession, "similar") as hold:
            pairs = hold(pairs)
            named = pairs.select("node").union(pairs.select("centre")).distinct()
            wanted = hold(named.join(nodes, "node").select(F.col("first").alias("id")).distinct())
            sets = hold(read(wanted).mapInArrow(_sets(width), "node long, found binary"))
            centres = sets.join(_small(pairs.select("centre").distinct()), F.col("node") == F.col("centre"), "left_semi").groupBy(F.col("node").alias("centre")).agg(F.first("found").alias("centre_found"))
            both = sets.join(_small(pairs), "node").join(centres, "centre")
            return stage(both.select("node", "centre", "found", "centre_found").mapInArrow(_verify(bands), "node long, centre long").distinct())

    def near(tried: DataFrame, hold: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The pairs (node, centre) whose sketches are near.

        Nodes that have their most frequent centre in common are compared in one block, so that a block has few centres
        for its many pairs and each sketch is sent to few blocks. Many nodes of one centre are dealt over several blocks.
        """
        homes = hold(tried.groupBy("node").agg(F.max_by("centre", "known").alias("home")))
        sizes = homes.groupBy("home").agg(F.count("*").alias("n"))
        parts = 1 + tried.count() // BLOCK_PAIRS
        block = F.xxhash64("home", F.pmod("node", 1 + F.floor(F.col("n") / BLOCK_NODES)))
        placed = hold(homes.join(sizes, "home").select("node", F.pmod(block, F.lit(parts)).cast("int").alias("part")))
        pairs = tried.select("node", "centre").join(_small(placed), "node").select("part", "node", "centre")
        needed = placed.select("part", "node").unionByName(pairs.select("part", F.col("centre").alias("node"))).distinct()
        described = needed.withColumnRenamed("part", "block").join(nodes.select("node", "size", "sketch"), "node")
        both = pairs.repartition(parts, "part").groupBy("part").cogroup(described.repartition(parts, "block").groupBy("block"))
        return both.applyInArrow(_near(bands), "node long, centre long")

    links, alone = None, members
    while True:
        with scratch(texts.sparkSession, "similar") as hold:
            popular = _small(hold(alone.groupBy("node").agg((F.shiftleft(F.count("*"), 32) + F.col("node").bitwiseAND(F.lit((1 << 32) - 1))).alias("known"))))
            # the rows of a key lie together as long as they aren't moved, so that few partial results are
            centres = alone.join(popular, "node").groupBy("key").agg(F.max_by("node", "known").alias("centre"), F.max("known").alias("known"), F.count("*").alias("n")).where("n > 1").drop("n")
            tried = hold(alone.join(centres, "key").where("node != centre"))
            found = verified(near(tried, hold))
            links = found if links is None else links.unionByName(found)
            alone = stage(tried.join(_small(found), ["node", "centre"], "left_anti").select("key", "node"))
            if 8 * found.count() <= tried.select("node").distinct().count():
                break  # few members have found their centre; the rest is compared below

    rooted = members.join(components(links.toDF("a", "b"), stage), "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    split = rooted.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("n")).where("a != b and n > 2").select("key")
    apart = stage(rooted.join(split, "key"))
    parts = 1 + apart.count() // (1 << 16)
    apart = apart.withColumn("part", F.pmod("key", F.lit(parts)))
    described = stage(apart.select("part", "node").distinct().join(nodes.select("node", "size", "sketch"), "node"))
    # little data but much work: a fixed number of tasks, which aren't merged
    close = apart.repartition(parts, "part").groupBy("part").cogroup(described.repartition(parts, "part").groupBy("part")).applyInArrow(_apart(bands), "node long, centre long")
    links = links.unionByName(verified(close.distinct()))

    groups = every.join(components(links.toDF("a", "b"), stage), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "root").select("node", "component_id")
    empty = signed.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return signed.where("size > 0").join(named, "node").select("id", "size", "component_id").unionByName(empty)


def similar_documents(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word shingles, A-Z in lower case,
    is at least ``similarity``. Returns one row per row of ``documents``: ``id``, ``n_shingles`` (the size of its set)
    and ``component_id``, the smallest id that it reaches over links, itself included.

    A text of fewer than ``width`` words is one shingle. A null text or one without words has no shingles and is
    linked with nothing. A row without an id joins its group and doesn't name it.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    with scratch(documents.sparkSession, "similar") as stage:
        groups = stage_table(documents.sparkSession, _groups(texts, width, Bands(Fraction(str(similarity))), stage), "similar")
    return groups.select(F.col("id").alias(id), F.col("size").alias("n_shingles"), "component_id")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(table_path(folder, "documents")), width=3, similarity=0.9)
