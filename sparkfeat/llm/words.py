"""Words of Arrow text columns, found and hashed with array operations on the UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. All of
these are single ASCII bytes, so cutting UTF-8 at them never splits a character. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, size: int, name: str) -> np.ndarray:
    """The powers 0..size-1 of an odd base modulo 2^64."""
    known = _powers.get(name)
    if known is None or len(known) < size:
        known = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= 4 * CHUNK_BYTES:  # a very long text must not leave its table behind
            _powers[name] = known
    return known[:size]


def byte_codes(seed: int, fold: bool) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold``, A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1) + np.uint64(seed << 32))
    return codes[FOLD] if fold else codes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
    return run_hashes(codes[data], starts, ends)


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of consecutive 64-bit codes, the same wherever the run lies."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_ODD, len(codes), "up"), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(codes) + 1, "down")[starts])


@dataclass
class Chunk:
    """Consecutive texts: their bytes, the place of each text, and the place of each word.

    ``first`` is the row of the first text in its batch; words ``bounds[i]`` to ``bounds[i + 1]`` are those of text i.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, seed: int = 1, fold: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, byte_codes(seed, fold))

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each text starts and ends in them; null texts are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64, len(texts) + 1 + texts.offset)[texts.offset :] if places else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes; texts and ``breaks`` (places) also end a run."""
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if breaks is not None:
        cut |= breaks
    return np.flatnonzero(after & (cut | ~before)), np.flatnonzero(before & (cut | ~after))


def chunks(texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a column into chunks of whole texts of about ``size`` bytes; a longer text is a chunk by itself."""
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part, places = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        starts, ends = runs(part, places, ~SPACE[part])
        yield Chunk(row, part, places, starts, ends, np.searchsorted(starts, places))
        row = end


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, by doubling; windows that cross texts are for the caller to drop."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    size, out, done, span = len(hashes) - width + 1, None, 0, 1
    part, base = hashes, 0xD6E8FEB86659FD93
    while True:
        if width & span:
            rest = part[done : done + size]
            out = rest if out is None else out * np.uint64(base) + rest
            done += span
        if 2 * span > width:
            return mix(out)
        part = part[:-span] * np.uint64(base) + part[span:]
        span, base = 2 * span, base * base % (1 << 64)


def within(chunk_counts: np.ndarray, width: int) -> np.ndarray:
    """Of all windows of ``width`` words over consecutive texts, the places of those that lie in one text."""
    full = np.maximum(chunk_counts - width + 1, 0)
    first = np.cumsum(chunk_counts) - chunk_counts
    return np.repeat(first - (np.cumsum(full) - full), full) + np.arange(int(full.sum()))


def joined(chunk: Chunk, keep: np.ndarray) -> list[bytes]:
    """The words to keep of each text, with one space between them."""
    starts, ends = chunk.starts[keep], chunk.ends[keep]
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    take = np.repeat(starts - (stops - sizes), sizes) + np.arange(int(sizes.sum()))
    out = np.append(chunk.data, np.uint8(32))[take]
    out[stops - 1] = 32
    cuts = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(keep)])[chunk.bounds]]
    whole = out.tobytes()
    return [whole[a : max(a, b - 1)] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def without(chunk: Chunk, keep: np.ndarray) -> list[bytes]:
    """Each text without the other words and the white space between two of them; all else stays as it is."""
    gone = np.flatnonzero(~keep)
    owners = chunk.owners()[gone]
    ends = chunk.ends[gone]
    on = np.flatnonzero((np.diff(gone) == 1) & (np.diff(owners) == 0))
    ends[on] = chunk.starts[gone[on + 1]]
    cover = np.zeros(len(chunk.data) + 1, np.int8)
    cover[chunk.starts[gone]] += 1
    cover[ends] -= 1
    stay = np.cumsum(cover[:-1], dtype=np.int8) == 0
    cuts = np.concatenate([[0], np.cumsum(stay)])[chunk.offsets].tolist()
    whole = chunk.data[stay].tobytes()
    return [whole[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
