"""Repaired conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from sparkfeat.llm import conversations as C

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _plain(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, added):
        """The least (cost, letters, lines) from row i on."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if added < 3:
            for who in "ua":
                if who in NEXT[last]:
                    cost, letters, lines = best(i, who, added + 1)
                    found.append((cost + 2, "I" + letters, ({"u": "user:", "a": "assistant:"}[who], *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, last, 0)
            found.append((cost + 3, "D" + letters, lines))
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                if role[:1] in NEXT[last]:
                    cost, letters, lines = best(i + 1, role[0], 0)
                    found.append((cost + late, "K" + letters, (f"{role}:{text}", *lines)))
                for who, name in (("u", "user"), ("a", "assistant")):
                    if who in NEXT[last]:
                        cost, letters, lines = best(i + 1, who, 0)
                        found.append((cost + 2 + late, "R" + letters, (f"{name}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _rows(seed, count, longest):
    draw = random.Random(seed)
    texts = ["Fine.", "Also fine! \n", "cut off", "", " \t", None, "é?", "again.", "x" * 70 + "1.", "x" * 70 + "2."]
    out = []
    for conv in [None, *range(count)]:
        size = draw.randint(1, longest)
        for t in range(size):
            turn = draw.choice([t, t, t, t, 2 * t, None])
            role = draw.choices(["user", "assistant", "system", "tool", None, "", "unknown"], [9, 9, 2, 1, 1, 1, 1])[0]
            row = (conv, turn, role, draw.choice([f"Made up {t}.", f"made up {t}", *texts]), 1, "p")
            out += [row] * draw.choice([1, 1, 1, 1, 2])
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("piece", [C.PIECE_ROWS, 3])
def test_repairs_equal_a_plain_search(spark, monkeypatch, piece):
    """Also when conversations are cut into pieces of three rows."""
    monkeypatch.setattr(C, "PIECE_ROWS", piece)
    given = _rows(5, 80, 14)
    turns = spark.createDataFrame(given, "conv_id long, turn long, role string, text string, id int, part string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in C.repair_conversations(turns).collect()}
    expected = {}
    for conv, turn, role, text, *_ in given:
        expected.setdefault(conv, []).append((turn, role, text))
    expected = {conv: _plain(rows) for conv, rows in expected.items()}
    assert found == expected
    assert {"D", "I", "K", "R"} == set("".join(r[6] for r in expected.values()))


@pytest.mark.parametrize("prime", [C.PRIME, 3])
def test_audits_compare_like_strings(prime):
    """Also when nearly all hashes collide."""
    draw, audits = random.Random(2), C.Audits(prime)
    nodes = [0]
    for _ in range(400):
        nodes.append(audits.add(draw.choice(nodes[-40:]), draw.choice(["D", "K", "IK", "R", "IR", "DDDD"])))
    for _ in range(4000):
        a, b = draw.choice(nodes), draw.choice(nodes)
        x, y = audits.text(a), audits.text(b)
        assert (audits.compare(a, b) > 0) - (audits.compare(a, b) < 0) == (x > y) - (x < y)


def test_one_long_conversation(spark):
    """A conversation of more rows than a piece holds, spread over all tasks, beside one that is blank throughout."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Made up {i}." if i % 50 else "cut") for i in range(10_001)]
    turns = spark.createDataFrame(rows + [(2, 4, "user", " ")] * 5000, "conv_id long, turn long, role string, text string").repartition(8)
    found = {r.conv_id: r for r in C.repair_conversations(turns).collect()}
    assert (found[2].blank, found[2].cost, found[2].audit) == (5000, 15_000, "D" * 5000)
    assert found[1].audit[:50] == "K" * 50 and found[1].duplicate + found[1].truncated == 201 and found[1].gaps == 0


def test_empty_table(spark):
    assert C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
