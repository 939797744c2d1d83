"""Alignment of two vocabularies against the tokenizer libraries and plain loops."""

import hashlib
import os
import random
from collections import Counter

import pytest

from sparkfeat.llm import vocabularies as V


def _texts() -> list[str | None]:
    """Made-up texts: words, odd characters, names of special tokens, and hardly any text at all."""
    draw = random.Random(6)
    some = ["the", "of", "unhappiness", "über", "naïve", "don't", "3.14", "日本語", "x=y", "A,", "end.\n", "\U0001f600"]
    odd = [None, "", " ", "\n\t ", "  a  ", "<|endoftext|> </s> <unk> <s>", "a\x00b \x01", "▁ a▁b", "\u00a0é\u0301", "a" * 3000, " " * 90]
    return [" ".join(draw.choices(some, k=n)) for n in (1, 5, 40, 700, 9000)] + odd * 2


def _plain(texts, a_path, b_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    left.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found, links = [], []
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in left.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append((0, 0, ""))
            links.append([])
            continue
        ends, at = {}, 0
        for j, t in enumerate(bytes_b):
            at += len(t)
            ends[at] = j
        own, groups, at, i0, j0 = [], [], 0, 0, 0
        for i, t in enumerate(bytes_a):
            at += len(t)
            if at in ends:
                own.append((a[i], b[ends[at]]))
                groups.append(",".join(map(str, a[i0 : i + 1])) + "|" + ",".join(map(str, b[j0 : ends[at] + 1])))
                i0, j0 = i + 1, ends[at] + 1
        found.append((len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    count, top = Counter(x for own in links for x in own), Counter()
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    return [(na, nb, len(own), len(own), sum(count[x] == top[x[1]] for x in own), sum(count[x] for x in own), sha) for (na, nb, sha), own in zip(found, links, strict=True)]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_the_libraries(spark, monkeypatch, small):
    """Also with many small sets of records and several partitions of ids."""
    if small:
        monkeypatch.setattr(V, "LINKS", 300)
        monkeypatch.setattr(V.B, "SHARD_BYTES", 4000)
    texts = _texts()
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (V.BYTE_TOKENIZER, V.PIECE_MODEL)]
    docs = spark.createDataFrame([(3 * i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, id int, block string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in V.align_vocabularies(docs, *paths).collect()}
    expected = _plain(texts, *paths)
    assert found == {3 * i: e for i, e in enumerate(expected)}
    assert any(e[0] == 0 for e in expected) and max(e[5] for e in expected) > 10**6


def test_long_texts_are_laid_out_in_slices(monkeypatch):
    words = V.Vocabulary([b"ab", b"c", b"abc", b"d"])
    a, b = V.np.array([0, 1, 3] * 50), V.np.array([2, 3] * 50)
    expected = hashlib.sha256(";".join(["0,1|2;3|3"] * 50).encode()).hexdigest()
    for size in (1, 7, 1000):
        monkeypatch.setattr(V, "SLICE", size)
        text = V.np.frombuffer(b"abcd" * 50, V.np.uint8)
        assert words.spells(a, text) and words.spells(b, text) and not words.spells(a[:-1], text) and not words.spells(a, text[::-1])
        assert V.listing(a, b, *V.align(a, b, words, words), V._numbers(4)) == expected


def test_odd_tables(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (V.BYTE_TOKENIZER, V.PIECE_MODEL)]
    assert V.align_vocabularies(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []
    rows = V.align_vocabularies(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string"), *paths).collect()
    assert sorted((r.doc_id is None, r.n_links, r.count_sum) for r in rows) == [(False, 0, 0), (True, 2, 4), (True, 2, 4)]
