"""Fingerprints of documents from which the passages that differ can be recovered.

A text is cut into short passages, at line breaks and after some words that their hash selects, so that an edit changes
only the passages near it. A fingerprint is an invertible Bloom lookup table of the passages' digests: every digest is
added to three cells. Subtracting two tables cancels the common passages, and peeling off cells that hold a single
digest recovers the others. A table that is too small for the differences fails to peel, and a larger one is tried.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfeat.llm import words as W
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import table_path

CELLS = 12  # of a fingerprint, a multiple of 3
CUT_EVERY = 12  # words in a passage, on average


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the digest of every passage. Repeats within a text count as different passages."""
    owners, digests, row = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for chunk in W.chunks(texts):
        hashes, owner = chunk.hashes(), chunk.owners()
        if len(hashes):
            lines = np.concatenate([[0], np.cumsum(chunk.data == 10)])[chunk.starts]
            new = np.ones(len(hashes), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (lines[1:] != lines[:-1]) | (hashes[:-1] % np.uint64(CUT_EVERY) == 0)
            first = np.flatnonzero(new)
            place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
            digest = W.mix(np.add.reduceat(W.mix(hashes + place.astype(np.uint64)), first))
            order = np.lexsort((digest, owner[first]))
            o, d = owner[first][order], digest[order]
            fresh = np.ones(len(d), bool)
            fresh[1:] = (d[1:] != d[:-1]) | (o[1:] != o[:-1])
            start = np.flatnonzero(fresh)
            copy = np.arange(len(d)) - np.repeat(start, np.diff(np.append(start, len(d))))
            owners.append(o + row)
            digests.append(W.mix(d + copy.astype(np.uint64)))
        row += len(chunk)
    return np.concatenate(owners), np.concatenate(digests)


class Tables:
    """Lookup tables side by side, one for each text or pair; ``cells`` gives the size of each, a multiple of 3."""

    def __init__(self, cells: np.ndarray):
        self.third = cells // 3
        self.start = np.cumsum(cells) - cells
        self.count, self.sum, self.check = np.zeros(int(cells.sum()), np.int64), *np.zeros((2, int(cells.sum())), np.uint64)

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray | int) -> None:
        check, times = W.mix(digest ^ np.uint64(0xC0FFEE)), np.broadcast_to(np.asarray(sign, np.int64), owner.shape)
        for k in range(3):
            third = self.third[owner]
            cell = self.start[owner] + k * third + (W.mix(digest + np.uint64(k)) % third.astype(np.uint64)).astype(np.int64)
            np.add.at(self.count, cell, times)
            np.add.at(self.sum, cell, digest * times.view(np.uint64))
            np.add.at(self.check, cell, check * times.view(np.uint64))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover the digests: their tables, the digests, their signs, and for every table whether nothing is left in it."""
        owners, digests, signs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        look = np.flatnonzero(self.count)
        while len(look):
            look = look[np.abs(self.count[look]) == 1]
            sign = self.count[look]
            digest = self.sum[look] * sign.view(np.uint64)
            pure = W.mix(digest ^ np.uint64(0xC0FFEE)) == self.check[look] * sign.view(np.uint64)
            owner = np.searchsorted(self.start, look[pure], "right") - 1
            digest, sign = digest[pure], sign[pure]
            _, one = np.unique(digest ^ W.mix(owner.astype(np.uint64)), return_index=True)
            if not len(one):
                break
            owners.append(owner[one])
            digests.append(digest[one])
            signs.append(sign[one])
            self.add(owner[one], digest[one], -sign[one])
            look = np.flatnonzero(self.count)
        left = np.add.reduceat(((self.count != 0) | (self.sum != 0)).astype(np.int64), self.start) if len(self.start) else self.start
        return np.concatenate(owners), np.concatenate(digests), np.concatenate(signs), left == 0


def differences(n: int, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages that only one text of each of ``n`` pairs has: pair, digest, and 1 for the first text or -1 for the second."""
    total = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    todo, cells, results = np.arange(n), np.full(n, CELLS), [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    while len(todo):
        place = np.full(n, -1)
        place[todo] = np.arange(len(todo))
        tables = Tables(cells[todo])
        for (owner, digest), sign in ((a, 1), (b, -1)):
            here = place[owner] >= 0
            tables.add(place[owner[here]], digest[here], sign)
        owner, digest, sign, whole = tables.peel()
        done = whole[owner]
        results.append((todo[owner[done]], digest[done], sign[done]))
        todo = todo[~whole]
        cells[todo] = np.maximum(2 * cells[todo], 3 * (total[todo] // 2))
    return tuple(np.concatenate(x) for x in zip(*results, strict=True))


def likeness(n: int, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For ``n`` pairs of texts, the share of their passages that the recovered differences leave in common."""
    total = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    return 1 - np.bincount(differences(n, a, b)[0], minlength=n) / np.maximum(total, 1)


def _strings(n: int, found: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The fingerprint of each text: the cells of its table."""
    tables = Tables(np.full(n, CELLS))
    tables.add(*found, 1)
    raw = np.column_stack([x.view(np.uint8).reshape(n, -1) for x in (tables.count.astype(np.int32), tables.sum, tables.check)])
    return [base64.b64encode(r.tobytes()).decode() for r in raw]


def describe(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Each text's fingerprint, and its likeness to its edited text and to the text that follows."""
    edited = [t[: len(t) - len(t) // 2] + f[: len(t) // 2] for t, f in zip(texts, following, strict=True)]
    own, other, after = (passages(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    n = len(texts)
    return pa.record_batch({"id": ids, "n_chars": pa.array([len(t) for t in texts], pa.int64()), "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited], "fingerprint": _strings(n, own), "edited_fingerprint": _strings(n, other), "near_edited": likeness(n, own, other), "near_next": likeness(n, own, after)})


_FIELDS = "id {id}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe consecutive texts. The last one's successor lies in the next partition: it is passed on with the first text."""
    first = last = None
    schema = None
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            ids, texts = part["id"], part["text"].to_pylist()
            first = texts[0] if first is None else first
            if last is not None:
                ids, texts = pa.concat_arrays([last[0], ids]), [last[1], *texts]
            last = ids.slice(len(ids) - 1), texts[-1]
            if len(texts) > 1:
                out = describe(ids.slice(0, len(ids) - 1), texts[:-1], texts[1:])
                yield pa.record_batch([*out.columns, *(pa.nulls(len(out), pa.string()),) * 2], [*out.schema.names, "first_text", "last_text"])
            else:
                schema = schema or describe(ids, texts, texts).schema
    if last is not None:
        schema = schema or describe(last[0], [""], [""]).schema
        yield pa.record_batch([last[0], *(pa.nulls(1, f.type) for f in list(schema)[1:]), pa.array([first]), pa.array([last[1]])], [*schema.names, "first_text", "last_text"])


def fingerprint_documents(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and the version of it whose last half comes from the next document.

    The edited text replaces the last floor(n_chars / 2) code points by the first as many of the next document by
    ascending id; the first follows the last. Returns ``id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the share of passages that a text has in common with its
    edited text and with the next document. Null texts are empty; two empty texts are alike. Rows with equal ids follow
    each other by text; null ids come first.
    """
    texts = documents.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    fields = _FIELDS.format(id=texts.schema["id"].dataType.simpleString())
    ranged = texts.repartitionByRange(max(1, texts.rdd.getNumPartitions()), "id").sortWithinPartitions("id", "text")
    described = ranged.mapInArrow(_sorted, fields + ", first_text string, last_text string").withColumn("part", F.spark_partition_id())
    staged = stage_table(documents.sparkSession, described, "fingerprints")
    order = Window.orderBy("part")  # one row for each partition
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = staged.where("last_text is not null").select("id", F.col("last_text").alias("text"), F.coalesce(F.lead("first_text").over(order), F.first("first_text").over(everything)).alias("following"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield describe(batch["id"], batch["text"].to_pylist(), batch["following"].to_pylist())

    done = staged.where("last_text is null").drop("first_text", "last_text", "part")
    return done.unionByName(edges.mapInArrow(finish, fields)).withColumnRenamed("id", id)


def changed_passages(older: DataFrame, newer: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The digests of the passages that only one of two versions of a document has.

    Returns a row for each ``id`` of either version, with the arrays ``removed`` and ``added`` in ascending order; both are
    empty where the passages are the same. A text that is null or missing from a version is empty. Rows that share an id,
    or have none, are paired by ascending text.
    """
    order = Window.partitionBy("id").orderBy("text")
    sides = [
        d.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn("copy", F.row_number().over(order)).alias(name)
        for d, name in ((older, "older"), (newer, "newer"))
    ]
    same = F.col("older.id").eqNullSafe(F.col("newer.id")) & (F.col("older.copy") == F.col("newer.copy"))
    pairs = sides[0].join(sides[1], same, "full").select(
        F.coalesce("older.id", "newer.id").alias("id"), F.coalesce("older.text", F.lit("")).alias("older"), F.coalesce("newer.text", F.lit("")).alias("newer")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                owner, digest, sign = differences(len(part), passages(part["older"]), passages(part["newer"]))
                lists = []
                for side in (1, -1):
                    own, found = owner[sign == side], digest[sign == side].view(np.int64)
                    places = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(part)))]).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(places, found[np.lexsort((found, own))]))
                yield pa.record_batch([part["id"], *lists], ["id", "removed", "added"])

    kind = pairs.schema["id"].dataType.simpleString()
    return pairs.mapInArrow(compare, f"id {kind}, removed array<long>, added array<long>").withColumnRenamed("id", id)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprint_documents(spark.read.parquet(table_path(folder, "documents")))
