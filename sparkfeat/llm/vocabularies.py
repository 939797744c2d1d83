"""How often the tokens of two vocabularies meet in a corpus.

Both tokenizers cut a text's bytes. Where a token of each ends at the same byte, the two are linked, and the text so far is
cut into groups of tokens that cover the same bytes.

The tasks that encode the texts keep their links as records of pair and document, sorted by pair and compressed, and send
the pairs, with their number of links, as sorted runs to partitions of the ids. A partition merges its runs with a heap.
All pairs of an id follow one another, so that the most frequent one is known before the next id begins, and each run gets
its counts back at once. A pair of every second document is one entry in each run, however many documents there are.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm import blocks as B
from sparkfeat.llm import words as W
from sparkfeat.session import scratch, stage_table
from sparkfeat.sources.tables import table_path

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # cuts texts for byte-level merges
ID_BITS = 18
PAGES = 16  # parts of a run that are unpacked one after another
LINKS = 1 << 21  # records that a task keeps before it writes them
DOCUMENTS = 1 << 16  # at most, in one set of records
SLICE = 1 << 18  # tokens whose bytes are laid out at once


class Vocabulary:
    """The bytes of each token."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, ids: np.ndarray, data: np.ndarray) -> bool:
        """Whether the joined tokens are these bytes."""
        ends = np.cumsum(self.size[ids])
        if (int(ends[-1]) if len(ids) else 0) != len(data):
            return False
        for a in range(0, len(ids), SLICE):
            some, end = ids[a : a + SLICE], int(ends[min(a + SLICE, len(ids)) - 1])
            if not np.array_equal(self.pool[_spans(self.first[some], self.size[some])], data[end - int(self.size[some].sum()) : end]):
                return False
        return True


class ByteLevel(Vocabulary):
    """Byte pairs merged in the order of their ids. Each printable character of the file's tokens stands for a byte."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        model = json.loads(definition)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if ids != sorted(ids):
            raise ValueError("the tokenizer merges bytes in another order than that of its ids")
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items()}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)
        self.encoding = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) for t in texts]


class Pieces(Vocabulary):
    """SentencePiece ids; the model itself puts a space before a text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        super().__init__([bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [self.library.id_to_piece(i)]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.library.encode(texts, num_threads=1)]


@lru_cache(1)
def _vocabularies(definition: str, model: bytes) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(definition), Pieces(model)


@lru_cache(1)
def _numbers(size: int) -> Vocabulary:
    """Each id in decimal digits and a comma."""
    return Vocabulary([b"%d," % i for i in range(size)])


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of consecutive elements from each ``first`` on."""
    stops = np.cumsum(size)
    return np.repeat(first - (stops - size), size) + np.arange(int(stops[-1]) if len(stops) else 0)


def align(a: np.ndarray, b: np.ndarray, left: Vocabulary, right: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The places of the tokens of ``a`` and ``b`` that end together. Both spell the same bytes."""
    ends_a, ends_b = np.cumsum(left.size[a]), np.cumsum(right.size[b])
    at = np.searchsorted(ends_b, ends_a)
    both = ends_b[np.minimum(at, len(ends_b) - 1)] == ends_a if len(b) else np.zeros(0, bool)
    return np.flatnonzero(both), at[both]


def listing(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, digits: Vocabulary) -> str:
    """The SHA-256 of all groups, written as ``a1,a2|b1;a3|b2,b3``."""
    sizes = np.stack([np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)], 1).ravel()
    order = _spans(np.stack([np.append(0, cut_a[:-1] + 1), len(a) + np.append(0, cut_b[:-1] + 1)], 1).ravel(), sizes)
    ids, marks = np.concatenate([a, b])[order], np.full(len(order), ord(","), np.uint8)
    last = np.cumsum(sizes) - 1
    marks[last[::2]], marks[last[1::2]] = ord("|"), ord(";")
    digest = hashlib.sha256()
    for i in range(0, len(ids), SLICE):
        size = digits.size[ids[i : i + SLICE]]
        out = digits.pool[_spans(digits.first[ids[i : i + SLICE]], size)]
        out[np.cumsum(size) - 1] = marks[i : i + SLICE]
        digest.update(out[: len(out) - (i + SLICE >= len(ids))].tobytes())
    return digest.hexdigest()


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _spread(ids: np.ndarray) -> np.ndarray:
    """Ids in another order, one to one, so that neighbours lie in different partitions."""
    return (ids * 0x9E3B5) & ((1 << ID_BITS) - 1)


def _encode(definition: str, model: bytes, shards: int):
    """For each set of documents: one row of their numbers and records, and one for each partition that gets a run."""
    shift = 2 * ID_BITS - (shards * PAGES).bit_length() + 1

    def records(docs: list[tuple], keys: list[np.ndarray], number: int) -> Iterator[dict]:
        block = (TaskContext.get().partitionId() << 32) + number
        key, size = np.concatenate(keys), [len(k) for k in keys]
        order = np.argsort(key, kind="stable")
        key, owner = key[order], np.repeat(np.arange(len(docs), dtype=np.uint16), size)[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        counts = np.diff(np.append(first, len(key))).astype(np.uint32)
        key = key[first]
        yield {"block": block, "shard": -1, "docs": [dict(zip(("n_a", "n_b", "n_links", "sha"), d, strict=True)) for d in docs], "pages": [_pack(np.diff(owner, prepend=np.uint16(0))), _pack(counts)]}
        page = key >> shift
        cuts = np.append(np.flatnonzero(np.diff(page, prepend=-1)), len(key))
        runs = [(int(page[a]), _pack(np.diff(key[a:b], prepend=0)), _pack(counts[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for shard, run in groupby(runs, lambda r: r[0] // PAGES):
            run = list(run)
            yield {"block": block, "shard": shard, "numbers": [r[0] for r in run], "pages": [x for r in run for x in r[1:]]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = _vocabularies(definition, model)
        digits = _numbers(max(len(left.size), len(right.size)))
        docs, keys, names, held, number = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            rows = list(records(docs, keys, number))
            listed = pa.ListArray.from_arrays(pa.array([0] + [len(docs)] * len(rows), pa.int32()), pa.concat_arrays(names))
            return pa.record_batch([pa.array([r.get(n) for r in rows], t) for n, t in _ROW] + [listed], [n for n, _ in _ROW] + ["ids"])

        for batch in batches:
            data, offsets = W.text_bytes(batch["text"])
            row = 0
            while row < len(batch):
                end = min(len(batch), row + DOCUMENTS - len(docs), max(row + 1, int(np.searchsorted(offsets, offsets[row] + W.CHUNK_BYTES, "right")) - 1))
                texts = [t or "" for t in batch["text"][row:end].to_pylist()]
                for i, a, b in zip(range(row, end), left.encode(texts), right.encode(texts), strict=True):
                    whole = np.concatenate([_SPACE, data[offsets[i] : offsets[i + 1]]])
                    if len(whole) > 1 and left.spells(a, whole) and right.spells(b, whole):
                        cut_a, cut_b = align(a, b, left, right)
                        docs.append((len(a), len(b), len(cut_a), listing(a, b, cut_a, cut_b, digits)))
                        keys.append((_spread(b[cut_b]) << ID_BITS) + a[cut_a])
                    else:
                        docs.append((0, 0, 0, ""))
                        keys.append(np.zeros(0, np.int64))
                    held += len(keys[-1])
                names.append(batch["id"].slice(row, end - row))
                row = end
                if held >= LINKS or len(docs) >= DOCUMENTS:
                    yield flush()
                    docs, keys, names, held, number = [], [], [], 0, number + 1
        if docs:
            yield flush()

    return run


_SPACE = np.array([32], np.uint8)
_DOC = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("sha", pa.string())])
_ROW = [("block", pa.int64()), ("shard", pa.int32()), ("docs", pa.list_(_DOC)), ("numbers", pa.list_(pa.int32())), ("pages", pa.list_(pa.binary()))]


def _count(table: pa.Table) -> pa.Table:
    """For each run of a partition, how often its pairs are linked in all runs, and whether the second id has no better pair."""
    blocks, back = table["block"].to_pylist(), [[] for _ in range(len(table))]
    runs = [[(n, i, pages[2 * k], pages[2 * k + 1]) for k, n in enumerate(numbers)] for i, (numbers, pages) in enumerate(zip(table["numbers"].to_pylist(), table["pages"].to_pylist(), strict=True))]
    for _, pages in groupby(heapq.merge(*runs), lambda p: p[0]):
        owners, keys, counts = [], [], []
        for _, i, key, count in pages:
            owners.append(i)
            keys.append(np.cumsum(_unpack(key, np.int64)))
            counts.append(_unpack(count, np.uint32).astype(np.int64))
        sizes = [len(k) for k in keys]
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, place, np.concatenate(counts))
        first = np.flatnonzero(np.diff(key >> ID_BITS, prepend=-1))
        best = np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(key))))
        answer = (2 * total + (total == best))[place]
        for i, part in zip(owners, np.split(answer, np.cumsum(sizes)[:-1]), strict=True):
            back[i].append(_pack(part))
    return pa.table({"block": pa.array(blocks, pa.int64()), "shard": table["shard"], "answers": pa.array(back, pa.list_(pa.binary()))})


def _sum(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one set, with what their links count."""
    answers = answers.sort_by("shard")["answers"].to_pylist()
    value = np.concatenate([np.zeros(0, np.int64), *(_unpack(x, np.int64) for pages in answers for x in pages)])
    steps, counts = docs["pages"][0].as_py()
    owner = np.cumsum(_unpack(steps, np.uint16), dtype=np.uint16)
    value = np.repeat(value, _unpack(counts, np.uint32))
    known, ids = (docs[c].combine_chunks().flatten() for c in ("docs", "ids"))
    out = np.zeros((2, len(known)), np.int64)
    np.add.at(out[0], owner, value & 1)
    np.add.at(out[1], owner, value >> 1)
    n = known.field("n_links")
    columns = {"id": ids, "n_a": known.field("n_a"), "n_b": known.field("n_b"), "n_groups": n, "n_links": n}
    return pa.table(columns | {"n_best": out[0], "count_sum": out[1], "groups_sha256": known.field("sha")})


def align_vocabularies(documents: DataFrame, byte_tokenizer: str, piece_model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a SentencePiece model (B) meet in each document.

    Both encode the text after a space, with the names of special tokens as plain text. A token of each that end at the same
    byte are linked; such ends cut the tokens into groups. A pair of ids counts as often as it is linked in all documents.

    Returns one row per row of ``documents``: ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` and ``n_links`` (one for each
    group), ``n_best`` (links that are the most frequent of their B id, ties included), ``count_sum`` (of all links), and
    ``groups_sha256``, the digest of the groups' ids.

    A null or empty text, and one that either tokenizer can't spell again byte by byte, has no tokens: zeros and an empty
    digest. Repeated rows and rows without an id count like any other.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    shards = min(1 << (ID_BITS - 4), B.power_of_two(B.text_size(texts) / 4 / B.SHARD_BYTES))
    encode = _encode(Path(byte_tokenizer).read_text(), Path(piece_model).read_bytes(), shards)
    fields = f"block long, shard int, docs array<struct<n_a:long,n_b:long,n_links:long,sha:string>>, numbers array<int>, pages array<binary>, ids array<{kind}>"
    with scratch(spark, "vocabularies") as stage:
        found = stage(texts.mapInArrow(encode, fields))
        answers = found.where("shard >= 0").select("shard", "block", "numbers", "pages").groupBy("shard").applyInArrow(_count, "block long, shard int, answers array<binary>")
        sets = found.where("shard < 0").select("block", "ids", "docs", "pages")
        result = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
        counted = stage_table(spark, sets.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_sum, result), "vocabularies")
    return counted.withColumnRenamed("id", id)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How byte-level and SentencePiece tokens meet in all documents; TOKENIZER_DIR names the folder of both."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_MODEL))
    return align_vocabularies(spark.read.parquet(table_path(folder, "documents")), *paths)
