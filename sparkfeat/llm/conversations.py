"""Repair the turn structure of conversations with the cheapest edits.

Turns are kept, given another role, deleted or added until a conversation is empty or has an optional system turn and
then turns of user and assistant in pairs. The audit of a repair has one letter for each edit.

The cheapest edits are found turn by turn, with one audit for each state that the repaired conversation can be in.
Audits share their prefixes: each is a chain of linked letters that knows the links 1, 2, 4, ... letters before it and a
hash of all letters up to it, so that the first difference of two audits of like cost takes few steps to find.

Spark sorts all turns over ranges of conversation and place. A task repairs the conversations that lie within its range.
Longer ones are cut into pieces: each tells the cheapest way between any two states, the ways are chained, and the pieces
are then repaired on their own. Only the digest of a long conversation's text is taken in one task, in a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.session import scratch, stage_table

PIECE_ROWS = 4096
PIECE_CHARS = 8 << 20
SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn so far
NAMES = ("", "system", "user", "assistant")
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ADDED = (USER, USER, ASSISTANT, USER)  # the turn that may be added after each
TO_END = ("", "II", "I", "")  # what completes the last pair
REROLE, DELETE, INSERT = 2, 3, 2
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A1C3E5

Row = tuple[int | None, str, str | None, int]  # turn, role, text, fault


class Audits:
    """Strings of edits that share their prefixes. Number 0 is the empty one."""

    def __init__(self, prime: int = PRIME):
        self.prime = prime
        self.letter, self.size, self.hash, self.before = [""], [0], [0], [()]

    def add(self, at: int, letters: str) -> int:
        for letter in letters:
            before, link = [at], at
            while len(self.before[link]) >= len(before):
                link = self.before[link][len(before) - 1]
                before.append(link)
            self.letter.append(letter)
            self.size.append(self.size[at] + 1)
            self.hash.append((self.hash[at] * BASE + ord(letter)) % self.prime)
            self.before.append(before)
            at = len(self.letter) - 1
        return at

    def _back(self, at: int, steps: int) -> int:
        while steps > 0:
            k = steps.bit_length() - 1
            at, steps = self.before[at][k], steps - (1 << k)
        return at

    def compare(self, a: int, b: int) -> int:
        """Below 0 if ``a`` comes first in ASCII order, above 0 if ``b`` does. Equal hashes are checked letter by letter."""
        longer = self.size[a] - self.size[b]
        a, b = self._back(a, longer), self._back(b, -longer)
        for k in range(len(self.before[a]) - 1, -1, -1):
            if k < len(self.before[a]):
                x, y = self.before[a][k], self.before[b][k]
                if self.hash[x] != self.hash[y]:
                    a, b = x, y
        order = longer
        while a != b:  # mostly one step: from here on the hashes say that all is equal
            if self.letter[a] != self.letter[b]:
                order = -1 if self.letter[a] < self.letter[b] else 1
            a, b = self.before[a][0], self.before[b][0]
        return order

    def text(self, at: int) -> str:
        out = []
        while at:
            out.append(self.letter[at])
            at = self.before[at][0]
        return "".join(reversed(out))


@lru_cache(None)
def _edits(initial: str, fault: int) -> list[list[tuple[int, int, str]]]:
    """For each state after a turn: the states before it, the cost and the letters that lead there.

    Turns are added before a kept one, not before a deleted one: after it they cost the same and come first.
    """
    found = [[(state, DELETE, "D")] for state in range(4)]
    if fault not in (BLANK, DUPLICATE):
        for state in range(4):
            for added, now in (("", state), ("I", ADDED[state])):
                cost = INSERT * len(added) + (fault == TRUNCATED)
                if now in FOLLOWS.get(initial, ()):
                    found[FOLLOWS[initial][now]].append((state, cost, added + "K"))
                found[ADDED[now]].append((state, cost + REROLE, added + "R"))
    return found


def cheapest(rows: list[Row], start: int, audits: Audits) -> list[tuple[int, int] | None]:
    """For each state after ``rows``: the least cost from ``start`` and the first of the audits that have it."""
    best: list = [None] * 4
    best[start] = (0, 0)
    for _, role, _, fault in rows:
        fresh = []
        for options in _edits(role[:1] if role[:1] in FOLLOWS else "", fault):
            top = None
            for state, cost, letters in options:
                if best[state] is None:
                    continue
                cost += best[state][0]
                if top is None or cost < top[0]:
                    top = cost, state, letters
                elif cost == top[0] and (letters < top[2] if state == top[1] else audits.compare(best[state][1], best[top[1]][1]) < 0):
                    top = cost, state, letters
            fresh.append(top and (top[0], audits.add(best[top[1]][1], top[2])))
        best = fresh
    return best


def _ways(rows: list[Row]) -> bytes:
    """For each pair of states around ``rows``, the least cost (or -1) and the place of its audit among those from one state."""
    out = np.full((4, 4, 2), -1, np.int64)
    for start in range(4):
        audits = Audits()
        best = cheapest(rows, start, audits)
        ends = sorted((e for e in range(4) if best[e]), key=cmp_to_key(lambda a, b: audits.compare(best[a][1], best[b][1])))
        for place, end in enumerate(ends):
            out[start, end] = best[end][0], place
    return out.tobytes()


def _chain(table: pa.Table) -> pa.Table:
    """The states around each piece of a conversation on its cheapest way. All but the last audit letter end with a turn.

    Audits of different states differ before either ends, so that the first piece in which they differ decides.
    """
    table = table.sort_by([("part", "ascending"), ("piece", "ascending")])
    best, steps = {START: (0, 0)}, []  # cost and place of the audit in ASCII order
    for ways in table["ways"].to_pylist():
        ways = np.frombuffer(ways, np.int64).reshape(4, 4, 2).tolist()
        found = {}
        for end in range(4):
            options = [(cost + ways[q][end][0], place, q) for q, (cost, place) in best.items() if ways[q][end][0] >= 0]
            if options:
                found[end] = min(options)
        order = sorted(found, key=lambda e: (found[e][1], ways[found[e][2]][e][1]))
        best = {e: (found[e][0], order.index(e)) for e in found}
        steps.append({e: found[e][2] for e in found})
    end = min(best, key=lambda e: (best[e][0] + INSERT * len(TO_END[e]), best[e][1]))
    ends, starts = [], []
    for step in reversed(steps):
        ends.append(end)
        end = step[end]
        starts.append(end)
    n = len(steps)
    return table.select(["id", "part", "piece"]).append_column("start", pa.array(starts[::-1], pa.int32())).append_column("end", pa.array(ends[::-1], pa.int32())).append_column("last", pa.array([i == n - 1 for i in range(n)]))


def _apply(rows: list[Row], audit: str, state: int) -> str:
    """The turns that the edits leave, as lines."""
    lines, left = [], iter(rows)
    for edit in audit:
        if edit == "I":
            state = ADDED[state]
            lines.append(f"{NAMES[state]}:")
            continue
        _, role, text, _ = next(left)
        if edit == "K":
            state = FOLLOWS[role[0]][state]
            lines.append(f"{role}:{text}")
        elif edit == "R":
            state = ADDED[state]
            lines.append(f"{NAMES[state]}:{text}")
    return "\n".join(lines)


def _mended(rows: list[Row], start: int = START, end: int | None = None, last: bool = True) -> dict:
    """A repaired piece, and what its neighbours must know to count gaps and illegal successions."""
    audits = Audits()
    best = cheapest(rows, start, audits)
    if end is None:
        ends = [e for e in range(4) if best[e]]
        end = min(ends, key=cmp_to_key(lambda a, b: best[a][0] + INSERT * len(TO_END[a]) - best[b][0] - INSERT * len(TO_END[b]) or audits.compare(best[a][1], best[b][1])))
    tail = TO_END[end] if last else ""
    audit = audits.text(best[end][1]) + tail
    turns = [r[0] for r in rows if r[0] is not None]
    initials = [r[1][:1] for r in rows]
    faults = [r[3] for r in rows]
    return {
        "low": turns[0] if turns else None, "high": turns[-1] if turns else None, "turns": len(set(turns)), "first": initials[0], "final": initials[-1],
        "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": best[end][0] + INSERT * len(tail), "audit": audit, "repaired": _apply(rows, audit, start),
    }


class _Total:
    """A conversation from its repaired pieces, one after another."""

    COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self):
        self.counts, self.audit, self.digest = dict.fromkeys(self.COUNTS, 0), [], hashlib.sha256()
        self.low = self.high = self.final = None
        self.turns, self.lines = 0, False

    def add(self, piece: dict) -> None:
        for name in self.COUNTS:
            self.counts[name] += piece[name]
        if self.final is not None:
            self.counts["illegal"] += self.final + piece["first"] not in ("su", "ua", "au")
        self.final = piece["final"]
        if piece["turns"]:
            self.turns += piece["turns"] - (piece["low"] == self.high)
            self.low = piece["low"] if self.low is None else self.low
            self.high = piece["high"]
        if piece["repaired"]:
            self.digest.update(b"\n" * self.lines + piece["repaired"].encode())
            self.lines = True
        self.audit.append(piece["audit"])

    def result(self) -> dict:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _batch(fields: str, rows: list[dict], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r.get(n) for r in rows], kinds.field(n).type) for n in fields.split()], fields.split())


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "rows array<struct<turn:long,role:string,text:string,fault:int>>"
PIECE = "low long, high long, turns long, first string, final string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired string"
_KINDS = pa.schema(
    [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "low", "high", "turns")]
    + [(n, pa.string()) for n in ("audit", "repaired_sha256", "first", "final", "repaired")]
    + [("part", pa.int32()), ("piece", pa.int32()), ("ways", pa.binary())]
    + [("rows", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.int32())])))]
)


def _repair(longest: int):
    """Repair what lies within the task's sorted turns; the first and last conversation, and long ones, stay in pieces of ``longest`` turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece, out, size = TaskContext.get().partitionId(), 0, [], 0
        held, chars, now, seen, opened, kinds = [], 0, None, False, True, _KINDS

        def close(whole: bool) -> None:
            nonlocal held, chars, piece, size
            if whole:
                total = _Total()
                total.add(_mended(held))
                out.append({"id": now} | total.result())
            else:
                rows = [dict(zip(("turn", "role", "text", "fault"), r, strict=True)) for r in held]
                out.append({"id": now, "part": part, "piece": piece, "ways": _ways(held), "rows": rows})
                piece += 1
            size += len(held) if whole else chars + len(held)
            held, chars = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal out, size
            rows, out, size = out, [], 0
            return _batch("id gaps blank duplicate truncated illegal cost audit repaired_sha256 part piece ways rows", rows, kinds)

        for batch in batches:
            kinds = _KINDS.append(pa.field("id", batch.schema.field("id").type))
            for i, turn, role, text, fault, n in zip(*(batch[c].to_pylist() for c in ("id", "turn", "role", "text", "fault", "n")), strict=True):
                if not seen or i != now:
                    if held:
                        close(not opened)
                    opened, now, seen = not seen, i, True
                while n:
                    some = min(n, longest - len(held))
                    held += [(turn, role, text, fault)] * some
                    chars, n = chars + len(text or ""), n - some
                    if len(held) >= longest or chars >= PIECE_CHARS:
                        close(False)
                        opened = True
                if size >= PIECE_CHARS:
                    yield flush()
        if held:
            close(False)
        if out:
            yield flush()

    return run


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = _KINDS.append(pa.field("id", batch.schema.field("id").type))
        for r in batch.to_pylist():
            rows = [(x["turn"], x["role"], x["text"], x["fault"]) for x in r["rows"]]
            yield _batch("id part piece low high turns first final blank duplicate truncated illegal cost audit repaired", [r | _mended(rows, r["start"], r["end"], r["last"])], kinds)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations from their pieces in order."""
    total, now, kinds = None, None, _KINDS
    for batch in batches:
        kinds = _KINDS.append(pa.field("id", batch.schema.field("id").type))
        for r in batch.to_pylist():
            if total and r["id"] != now:
                yield _batch("id gaps blank duplicate truncated illegal cost audit repaired_sha256", [{"id": now} | total.result()], kinds)
                total = None
            total, now = total or _Total(), r["id"]
            total.add(r)
    if total:
        yield _batch("id gaps blank duplicate truncated illegal cost audit repaired_sha256", [{"id": now} | total.result()], kinds)


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with their first fault, sorted over ranges. Equal turns of a conversation are one row with their number ``n``.

    Later copies are found by digest and carry no text: they are deleted in any case.
    """
    keys = ["id", "turn", "role", "head", "digest"]
    head, digest = F.left("text", F.lit(64)).alias("head"), F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("digest")
    trimmed = F.rtrim("text", F.lit(SPACE))
    blank = (trimmed == "").alias("blank")
    first_turn = F.min(F.struct(F.col("turn").isNotNull(), F.col("turn").alias("turn")))["turn"]

    texts = turns.groupBy("id", "role", "text").agg(first_turn.alias("turn"))
    fault = F.when(blank, BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    first = texts.select("id", "turn", "role", head, digest, F.lit(0).alias("again"), "text", fault.alias("fault"), F.lit(1).cast("long").alias("n"))

    places = turns.select("id", "turn", "role", head, digest, blank)
    copied = places.groupBy(F.col("id").alias("copied_id"), F.col("digest").alias("copied")).agg(F.count("*").alias("copies"), first_turn.alias("first_turn"))
    copied = copied.where("copies > 1").drop("copies")
    every = places.groupBy(*keys, "blank").agg(F.count("*").alias("n"))
    every = every.join(copied, every["id"].eqNullSafe(copied["copied_id"]) & (every["digest"] == copied["copied"]))
    later = every.withColumn("n", F.col("n") - F.col("turn").eqNullSafe(F.col("first_turn")).cast("long")).where("n > 0")
    later = later.select(*keys, F.lit(1).alias("again"), F.lit(None).cast("string").alias("text"), F.when(F.col("blank"), BLANK).otherwise(DUPLICATE).alias("fault"), "n")

    order = [*keys, "again"]
    return first.unionByName(later).repartitionByRange(*order).sortWithinPartitions(*order).select("id", "turn", "role", "text", "fault", "n")


def repair_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repair each conversation with the cheapest edits, and describe its faults.

    The first letter of a role tells who speaks. A repaired conversation is empty or has an optional system turn and then
    one or more pairs of user and assistant. Keeping a turn (K) costs nothing, making it the user's or the assistant's (R)
    2, deleting it (D) 3, adding an empty turn (I) 2. Blank turns and later copies of a turn must go; a turn that stays
    without a closing mark adds 1. Of edits that cost the same, those first in ASCII order are taken.

    Returns one row per ``id``: ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by first
    fault), ``illegal`` (neighbours that may not follow each other), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256`` (of the repaired turns, a line ``role:text`` each).

    Turns are taken by number, nulls first; those with one number by role, then by text. A null role or text is one space,
    so that a null text is blank. A null id is a conversation of its own.
    """
    spark = turns.sparkSession
    spoken = [F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"), *spoken)
    kind = f"id {rows.schema['id'].dataType.simpleString()}"
    with scratch(spark, "conversations") as stage:
        found = stage(_ordered_turns(rows).mapInArrow(_repair(PIECE_ROWS), f"{kind}, {RESULT}, part int, piece int, ways binary, {TURNS}"))
        pieces = found.where("piece is not null").select("id", "part", "piece", "ways", "rows")
        ways = pieces.drop("rows").groupBy("id").applyInArrow(_chain, f"{kind}, part int, piece int, start int, end int, last boolean")
        mended = pieces.drop("ways").join(ways.drop("id"), ["part", "piece"]).mapInArrow(_mend, f"{kind}, part int, piece int, {PIECE}")
        joined = mended.repartition("id").sortWithinPartitions("id", "part", "piece").mapInArrow(_join, f"{kind}, {RESULT}")
        whole = found.where("piece is null").select(joined.columns)
        result = stage_table(spark, whole.unionByName(joined), "conversations")
    return result.withColumnRenamed("id", id)
