"""Fingerprint groups against a plain version that compares every pair."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkfeat.llm import simhash

SPACE = "\t\n\x0b\x0c\r"


def _plain(text: str | None, width: int = 3) -> int:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in text.translate(dict.fromkeys(map(ord, SPACE), " ")).split(" ") if w]
    parts = [words[k : k + width] for k in range(len(words) - width + 1)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _roots(prints: list[int]) -> list[int]:
    root = list(range(len(prints)))
    for _ in prints:
        before = list(root)
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            return root
    return root


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies with one changed word, and hardly any text at all."""
    draw = random.Random(8)
    some = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(400)]
    long = draw.choices(some, k=4000)
    out = [None, "", " \n", "One", "one ", "two words", "x\x0bY  z\r\n", " ".join(long), " ".join(long).upper()]
    for n in (5, 40, 300):
        out.append(" ".join(draw.choices(some, k=n)))
    for k in range(12):
        out.append(" ".join([*long[: 300 * k], "changed", *long[300 * k + 1 :]]))
    return out


def test_groups_equal_a_plain_version(spark):
    texts = _texts()
    rows = [(i * 3, t, 1, "c", "p") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, cell string, print string").repartition(3)
    prints = [_plain(t) for t in texts]
    root = _roots(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_documents(docs).collect()}
    assert found == {i * 3: (f"{p:016x}", 3 * root[i]) for i, p in enumerate(prints)}
    assert 3 < len(set(root)) < len(root) - 5


@pytest.mark.parametrize("cell", [simhash.CELL, 3])
def test_links_of_close_fingerprints(spark, monkeypatch, cell):
    """Also when every cell is taken for crowded and joined on the finest grid."""
    monkeypatch.setattr(simhash, "CELL", cell)
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1, 1 << 63, (1 << 63) | 3}
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(6):
            prints.add(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    rows = spark.createDataFrame([(int(x),) for x in np.array(prints, np.uint64).view(np.int64)], "print long")
    pairs = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_pairs(rows, lambda df: df.cache()).collect()]
    assert all(a != b and (a ^ b).bit_count() <= 2 for a, b in pairs)
    place = {p: i for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    for _ in prints:
        for a, b in pairs:
            i, j = place[a], place[b]
            root[i] = root[j] = min(root[i], root[j])
    assert root == _roots(prints)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_documents(empty).collect() == []
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None)]
    found = simhash.simhash_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where(F.col("fingerprint") != "0" * 16).select("doc_id", "component_id").collect().count((7, 7)) == 2
    assert sorted(map(str, (r.component_id for r in found.collect()))) == ["7", "7", "7", "None"]
