"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The vocabulary is compiled into a machine that reads normalised characters and writes piece ids, with arcs that spell
characters outside the vocabulary in bytes. Composed with a text, its cheapest path in the tropical semiring (weights add
along a path, the least wins) is the encoding. In a byte-pair model, merging allows two pieces to stand side by side or it
doesn't: a step has the weight 0 or infinity, and a single path is left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
KEPT_PARTS = 250_000


class Transducer:
    """A byte-pair SentencePiece model with byte fallback, a leading space, and no other normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        every = range(vocabulary.get_piece_size())
        self.texts = [vocabulary.id_to_piece(i) for i in every]
        self.byte = {int(self.texts[i][3:5], 16): i for i in every if vocabulary.is_byte(i)}
        self.value = {i: b for b, i in self.byte.items()}
        plain = [i for i in every if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.score = {self.texts[i]: vocabulary.get_score(i) for i in plain}
        self.arcs: list[dict[str, int]] = [{}]
        self.accepts: list[str | None] = [None]
        for piece in self.ids:
            state = 0
            for c in piece:
                if c not in self.arcs[state]:
                    self.arcs[state][c] = len(self.arcs)
                    self.arcs.append({})
                    self.accepts.append(None)
                state = self.arcs[state][c]
            self.accepts[state] = piece
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("pieces that reach over a space or a line break are not supported")
        self.parts = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.beside: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Join the neighbours of the highest score, leftmost first, until none is left that forms a piece."""
        found = list(text)
        while len(found) > 1:
            best = max(range(len(found) - 1), key=lambda i: (self.score.get(found[i] + found[i + 1], -np.inf), -i))
            if found[best] + found[best + 1] not in self.score:
                break
            found[best : best + 2] = [found[best] + found[best + 1]]
        return found

    def weight(self, left: str, right: str) -> float:
        """The weight of writing ``right`` after ``left``."""
        pair = left, right
        fits = self.beside.get(pair)
        if fits is None:
            if len(self.beside) > KEPT_PARTS:
                self.beside.clear()
            fits = self.beside[pair] = self.merge(left + right) == [left, right]
        return 0.0 if fits else np.inf

    def shortest(self, text: str) -> tuple[int, ...]:
        """The ids on the cheapest path through the machine composed with ``text``."""
        n = len(text)
        last: list[str | None] = [None] * (n + 1)  # the piece that ends the cheapest path to each place
        reached = [True] + [False] * n
        arcs, accepts = self.arcs, self.accepts
        for at in range(n):
            if not reached[at]:
                continue
            left, state, end = last[at], 0, at
            while end < n and (state := arcs[state].get(text[end], -1)) >= 0:
                end += 1
                piece = accepts[state]
                if piece is not None and not reached[end] and (left is None or self.weight(left, piece) == 0.0):
                    last[end], reached[end] = piece, True
            if text[at] not in self.ids and not reached[at + 1]:
                last[at + 1], reached[at + 1] = text[at], True
        out: list[int] = []
        while n:
            piece = last[n]
            n -= len(piece)
            own = self.ids.get(piece)
            out += [own] if own is not None else [self.byte[b] for b in reversed(piece.encode())]
        return tuple(reversed(out))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. No piece reaches over the start of a word or a line break, so these parts are coded alone."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.known
        if len(known) > KEPT_PARTS:
            known.clear()
        for p in parts:
            if p not in known:
                known[p] = self.shortest(p)
        return np.fromiter(chain.from_iterable(map(known.__getitem__, parts)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids: the machine read from its output to its input."""
        if not hasattr(self, "written"):
            self.written = [bytes([self.value[i]]) if i in self.value else t.replace(SPACE, " ").encode() for i, t in enumerate(self.texts)]
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@lru_cache(1)
def transducer(model: bytes) -> Transducer:
    return Transducer(model)


def encode_pieces(documents: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``ids`` (32-bit little-endian piece ids of the whole text) and ``decoded`` (the text they decode to).

    ``model`` is the path of a SentencePiece byte-pair model that the driver reads. A null or empty text has no ids. The
    character U+2581 stands for a space, and decodes to one.
    """
    with open(model, "rb") as f:
        data = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(data)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [machine.encode(t or "") for t in part["text"].to_pylist()]
                yield pa.record_batch({"id": part["id"], "ids": pa.array([x.astype("<i4").tobytes() for x in ids], pa.binary()), "decoded": pa.array([machine.decode(x) for x in ids], pa.string())})

    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids binary, decoded string").withColumnRenamed("id", id)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document: their number and checksum, and a digest of the text they decode to."""
    coded = encode_pieces(spark.read.parquet(table_path(folder, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"), F.sha2("decoded", 256).alias("decoded_sha256"))
