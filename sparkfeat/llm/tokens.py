"""Token ids of whole texts, encoding each distinct piece of text once.

For tokenizers of lower-cased words that drop white space, such as ``word_bpe_49k.json``: a text's ids are those of its
parts one after another, wherever it is cut at white space or between an ASCII letter or digit and a mark such as a full
stop. Each worker keeps the ids of the parts it has seen, up to a bound, and looks them up by hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from sparkfeat.llm import words as W

KEPT_PARTS = 3 << 20
JOINED_PARTS = 4096  # encoded at a time: what the tokenizer returns takes hundreds of bytes an id
WORD_TOKENIZER = "word_bpe_49k.json"

_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[list(b".,!?;:")] = 2
_KIND[W.SPACE] = 0
_BREAK = "\x01"


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class Encoder:
    """Ids of texts, with the parts seen so far."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.stop = self._ids(_BREAK)
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Add distinct new parts, given by ascending hash."""
        if len(self.known) + len(parts) > KEPT_PARTS:
            self._forget()
        plain = len(self.stop) == 1
        groups = [parts[i : i + JOINED_PARTS] for i in range(0, len(parts), JOINED_PARTS)] if plain else []
        joined = [np.array(self._ids(f" {_BREAK} ".join("" if _BREAK in p else p for p in g)) + self.stop, np.uint32) for g in groups]
        ids = np.concatenate([*joined, np.zeros(0, np.uint32)])
        cuts = np.flatnonzero(ids == self.stop[0]) if plain else []
        if len(cuts) == len(parts):
            first = np.concatenate([[0], cuts[:-1] + 1])
            size = cuts - first
            for i in (i for i, p in enumerate(parts) if _BREAK in p):
                own = self._ids(parts[i])
                first[i], size[i] = len(ids), len(own)
                ids = np.append(ids, np.array(own, np.uint32))
        else:
            each = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            size = np.array([len(x) for x in each], np.int64)
            first = np.cumsum(size) - size
            ids = np.array([i for x in each for i in x], np.uint32)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, first + len(self.pool))
        self.size = np.insert(self.size, at, size)
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For consecutive texts, about a megabyte at a time: all their ids, and where each text's ids start and end."""
        for chunk in W.chunks(texts):
            data = chunk.data
            kind = _KIND[data]
            cut = np.zeros(len(kind) + 1, bool)
            cut[1:-1] = (kind[1:] * kind[:-1] == 2) & (kind[1:] != kind[:-1])
            starts, ends = W.runs(data, chunk.offsets, kind != 0, cut)
            hashes = W.span_hashes(data, starts, ends, W.byte_codes(1, True))
            marked = np.flatnonzero(data == ord("|"))  # special tokens keep their case
            if len(marked):
                own = np.unique(np.searchsorted(starts, marked, "right") - 1)
                hashes[own] = W.span_hashes(data, starts[own], ends[own], W.byte_codes(2, False))
            at = self._find(hashes)
            fresh = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
            if len(fresh):
                new, where = np.unique(hashes[fresh], return_index=True)
                spans = zip(starts[fresh[where]].tolist(), ends[fresh[where]].tolist(), strict=True)
                raw = data.tobytes()
                held = len(self.known)
                self._learn(new, [raw[a:b].decode() for a, b in spans])
                if len(self.known) < held + len(new):  # the store was emptied: learn this chunk's other parts again
                    rest, where = np.unique(hashes, return_index=True)
                    more = ~np.isin(rest, self.known)
                    self._learn(rest[more], [raw[starts[i] : ends[i]].decode() for i in where[more]])
                at = self._find(hashes)
            size = self.size[at]
            stops = np.cumsum(size)
            ids = self.pool[np.repeat(self.first[at] - (stops - size), size) + np.arange(int(size.sum()))]
            yield ids, np.concatenate([[0], stops])[np.searchsorted(starts, chunk.offsets)]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))


@lru_cache(1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition (the text of its file)."""
    return Encoder(definition)


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end`` after each text."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))
