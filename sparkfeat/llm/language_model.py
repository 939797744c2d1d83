"""Score texts with a neural language model learned from the corpus.

Every word above a count has vectors of its own. The count grows with the square root of the corpus, and so does the
number of such words. Rarer words share vectors with others of the same hash range, and a word's share in the count of its
range gives the rest, so that the probabilities of all words, one unseen word included, sum to 1. Words seen once are
learned from as if they were unseen.

The model (see :mod:`sparkfeat.llm.log_bilinear`) learns from every training text once, in two rounds: in each, every
partition learns from its own texts, and the weights are averaged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm import blocks as B
from sparkfeat.llm import log_bilinear as L
from sparkfeat.llm import words as W
from sparkfeat.llm.quality import held_out
from sparkfeat.session import stage_table
from sparkfeat.sources.tables import table_path

RARE = 1 / 40  # words seen less often than this times the root of the corpus's bytes share their vectors
RANGES = 1 / 16  # hash ranges of rare words, times the same root
SLICE = 128  # rows of weights that travel together
END = np.uint64(0x0FF1CE)  # stands for the end of a text


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of a block's texts, each text followed by its end, and the number of tokens of each text."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in W.chunks(table["text"]):
        hashes.append(np.insert(chunk.hashes(fold=True), chunk.bounds[1:], END))
        counts.append(chunk.counts + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    found = np.sort(hashes)
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _coded(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a batch's tokens, and where its texts start."""
    each = B.arrays(part["codes"], np.uint32)
    size = np.array([len(x) for x in each], np.int64)
    return np.concatenate(each).astype(np.int64), np.cumsum(size) - size


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def _merge_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what partitions learned about the same rows, without holding more than the sums."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for k, change, seen in zip(batch["slice"].to_pylist(), B.arrays(batch["change"], np.float32), B.arrays(batch["seen"], np.int64), strict=True):
            if k in sums:
                sums[k][0] += change
                sums[k][1] += seen
            else:
                sums[k] = [change.astype(np.float64), seen.copy()]
    for k, (change, seen) in sums.items():
        yield pa.record_batch({"slice": pa.array([k], pa.int64()), "change": pa.array([change.astype(np.float32).tobytes()], pa.binary()), "seen": pa.array([seen.tobytes()], pa.binary())})


def train(texts: DataFrame, vocabulary: L.Vocabulary, unseen: int) -> np.ndarray:
    """Weights learned from the ``codes`` of all ``texts``; tokens marked in ``moved`` count as the word ``unseen``.

    A quarter of the texts, by ``warm``, gives common weights from which the partitions learn the others.
    """
    spark, weights = texts.sparkSession, vocabulary.start()
    fields = "slice long, change binary, seen binary"
    for warm in (True, False):
        sent = spark.sparkContext.broadcast((vocabulary, weights))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            learner = None
            for part in _pieces(batches):
                learner = learner or L.Learner(*sent.value)
                codes, first = _coded(part)
                sizes = np.diff(np.append(first, len(codes)))
                moved = np.concatenate([np.unpackbits(m, count=n) for m, n in zip(B.arrays(part["moved"], np.uint8), sizes.tolist(), strict=True)])
                learner.learn(np.where(moved == 1, unseen, codes), first)
            if learner:
                change = (learner.weights - sent.value[1]) * learner.seen[:, None].astype(np.float32)
                for k, at in enumerate(range(0, len(change), SLICE)):
                    seen = learner.seen[at : at + SLICE]
                    if seen.any():
                        yield pa.record_batch({"slice": pa.array([k], pa.int64()), "change": pa.array([change[at : at + SLICE].tobytes()], pa.binary()), "seen": pa.array([seen.tobytes()], pa.binary())})

        learned = texts.where(F.col("warm") == warm).select("codes", "moved").mapInArrow(learn, fields)
        for r in learned.repartition("slice").mapInArrow(_merge_weights, fields).collect():  # once the size of the weights
            seen = np.maximum(np.frombuffer(r["seen"], np.int64), 1)
            at = r["slice"] * SLICE
            weights[at : at + SLICE] += np.frombuffer(r["change"], np.float32).reshape(len(seen), -1) / seen[:, None]
        sent.unpersist()
    return weights


def score_texts(documents: DataFrame, held: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text, under the model and under smoothed word counts.

    Tokens are the words, A-Z in lower case, and one end. Texts where ``held`` is true are scored and not learned from.
    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (sum of log10((c + 1) / (N + V + 1))) and ``score``. A null text is empty: its only token is the end. Every row is
    scored and learned from by itself, also if it repeats another one.
    """
    spark = documents.sparkSession
    size = B.text_size(documents, text)
    shards = B.power_of_two(size / 6 / (1 << 22))
    ranges = max(shards, B.power_of_two(RANGES * size**0.5))
    enough = max(2, int(RARE * size**0.5))
    texts = F.coalesce(text, F.lit(""))
    dealt = B.in_blocks(documents, -(-size // B.BLOCK_BYTES) or 1, deal=F.xxhash64(id, texts), id=id, text=texts, held=F.coalesce(held, F.lit(False)))
    kind = dealt.schema["id"].dataType.simpleString()

    def range_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(1) >> np.uint64(63 - (ranges.bit_length() - 1))).astype(np.int64)

    def count(table: pa.Table) -> pa.Table:
        hashes, sizes = _tokens(table)
        learned = np.sort(hashes[np.repeat(~table["held"].to_numpy(), sizes)])
        found = _distinct(hashes)
        times = np.searchsorted(learned, found, "right") - np.searchsorted(learned, found)
        rows = [(s, table["block"][0].as_py(), found[p].tobytes(), times[p].tobytes()) for s, p in B.shares(found, shards)]
        return pa.table(list(zip(*rows, strict=True)), ["shard", "block", "words", "times"])

    def merge(table: pa.Table) -> pa.Table:
        words, times = B.arrays(table["words"], np.uint64), B.arrays(table["times"], np.int64)
        every = np.concatenate(words)
        found = _distinct(every)
        place = np.searchsorted(found, every)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, np.concatenate(times))
        cuts = np.cumsum([0, *map(len, words)])
        often = total >= enough
        each = ranges // shards
        first = table["shard"][0].as_py() * each
        rare = np.bincount(range_of(found[~often]) - first, total[~often], each).astype(np.int64)
        none = [None] * (len(table) - 1)
        facts = {"known": pa.array([int((total > 0).sum()), *none], pa.int64()), "once": pa.array([int((total == 1).sum()), *none], pa.int64())}
        facts |= {k: pa.array([v.tobytes(), *none], pa.binary()) for k, v in (("often", found[often]), ("often_times", total[often]), ("rare", rare))}
        answers = pa.array([total[place[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
        return pa.table({"block": table["block"], "shard": table["shard"], "totals": answers} | facts)

    asked = dealt.groupBy("block").applyInArrow(count, "shard long, block long, words binary, times binary")
    merged = stage_table(spark, asked.groupBy("shard").applyInArrow(merge, "block long, shard long, totals binary, known long, once long, often binary, often_times binary, rare binary"), "language_model")
    rare, often, often_times, known, once = np.zeros(ranges, np.int64), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0, 0
    for r in merged.where("known is not null").drop("block", "totals").collect():  # grows with the root of the corpus
        known, once = known + r["known"], once + r["once"]
        at = r["shard"] * (ranges // shards)
        rare[at : at + ranges // shards] = np.frombuffer(r["rare"], np.int64)
        often.append(np.frombuffer(r["often"], np.uint64))
        often_times.append(np.frombuffer(r["often_times"], np.int64))
    common, times = np.concatenate(often), np.concatenate(often_times)
    order = np.argsort(common)
    common, times = common[order], times[order]
    tokens = int(times.sum() + rare.sum())
    counts = np.concatenate([times, rare, [once]])
    order = np.argsort(-counts, kind="stable")
    number = np.empty(len(counts), np.uint32)
    number[order] = np.arange(len(counts))
    vocabulary = L.Vocabulary(counts[order])
    lists = spark.sparkContext.broadcast((common, rare, number))

    def code(table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["id", "held", "warm", "n_tokens", "n_known", "base_score", "inner", "codes", "moved"]
        if not len(table):
            return pa.table([pa.array([], t) for t in (table["id"].type, pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.binary())], names)
        common, rare, number = lists.value
        hashes, sizes = _tokens(table)
        found = _distinct(hashes)
        total = np.concatenate(B.arrays(answers.sort_by("shard")["totals"], np.int64))
        mass = rare[range_of(found)]
        inner = np.where(total > 0, np.log10(np.maximum(total, 1) / np.maximum(mass, 1)), 0.0)
        of = np.where(total > 0, len(common) + range_of(found), len(number) - 1)
        own = np.searchsorted(found, common)
        here = own < len(found)
        here[here] = found[own[here]] == common[here]
        of[own[here]], inner[own[here]] = np.flatnonzero(here), 0.0
        at = np.searchsorted(found, hashes)
        first = np.cumsum(sizes) - sizes
        codes, once = number[of[at]], (total == 1)[at]
        spans = list(zip(first.tolist(), (first + sizes).tolist(), strict=True))
        base = np.log10((total + 1) / (tokens + known + 1))
        per_text = [np.add.reduceat(x[at], first) for x in ((total > 0).astype(np.int64), base, inner)]
        warm = W.mix(np.add.reduceat(hashes, first)) % np.uint64(4) == 0
        return pa.table([table["id"], table["held"], warm, sizes, *per_text, pa.array([codes[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([np.packbits(once[a:b]).tobytes() for a, b in spans], pa.binary())], names)

    coded = dealt.groupBy("block").cogroup(merged.select("block", "shard", "totals").groupBy("block")).applyInArrow(code, f"id {kind}, held boolean, warm boolean, n_tokens long, n_known long, base_score double, inner double, codes binary, moved binary")
    coded = stage_table(spark, coded, "language_model")
    model = spark.sparkContext.broadcast((vocabulary, train(coded.where("not held"), vocabulary, int(number[-1]))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            codes, first = _coded(part)
            each = L.log_probabilities(*model.value, codes, *L.contexts(codes, first, model.value[0].size)) / np.log(10)
            yield pa.record_batch([*(part[c] for c in ("id", "held", "n_tokens", "n_known", "base_score")), pa.array(np.add.reduceat(each, first) + part["inner"].to_numpy())], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = coded.select("id", "held", "n_tokens", "n_known", "base_score", "inner", "codes").mapInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    return score_texts(spark.read.parquet(table_path(folder, "documents")), held_out("doc_id", 7, 2))
