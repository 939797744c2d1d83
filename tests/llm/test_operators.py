"""Every training-data operator on small tables with odd rows, against a plain version of what it does."""

import os
import random
import tracemalloc
import uuid
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

import corpus_pipeline
from sparkfeat.llm import fingerprints, language_model, lines, log_bilinear, neighbours, packing, passages, pieces, quality, similar, token_files, tokens, words

SCHEMA = "doc_id long, text string, block string, id int"  # the last two clash with names that the operators use


def _texts() -> list[str | None]:
    """Made-up texts: random words, near copies, repeated rows, odd white space, and hardly any text at all."""
    draw = random.Random(4)
    some = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) + draw.choice(["", "", ",", "."]) for _ in range(300)]
    base = [" ".join(draw.choices(some, k=n)) for n in (3, 25, 60, 200, 3000)]
    edited = base[3].split(" ")
    edited[7] = "Other"
    shared = " ".join(base[2].split(" ")[10:45])
    odd = [None, "", " ", "\n\t", "one", "two words", "x\x0bY  z\r\n", "é" * 50, "A " * 90, "don't <|endoftext|> | \x01 a.b,c"]
    return [*base, " ".join(edited), base[1], base[1].upper(), "start " + shared + "\nend", f"{base[0]}\n{base[2]}\nlast line here", *odd]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "b", 1) for i, t in enumerate(_texts())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t or "" for i, t in enumerate(_texts())}


def _words(text: str, fold: bool = False) -> list[str]:
    text = "".join(chr(ord(c) + 32) if fold and "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def test_similar_documents(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = _words(t, True)
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, width=3, similarity=0.9).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len(set(root.values())) < len(root)


def test_texts_with_words_of_their_own_are_not_compared(spark):
    """Made-up texts: all share a phrase, but only 0 and 1, and 2 and 3, have four fifths of their words in common."""
    common = [f"all{i}" for i in range(60)]
    texts = [" ".join(common + [f"t{n // 2 if n < 4 else n}w{i}" for i in range(100)] + [f"own{n}"]) for n in range(200)]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "id long, text string").repartition(3)
    nodes = [int(similar._node(x)) for x in similar.shingle_sets(pa.array(texts), 1)]
    kept = similar.with_company(rows, 1, similar.Bands(Fraction(4, 5)), 200 * 161).distinct().collect()
    assert sorted(r.node for r in kept) == sorted(nodes[:4])


@pytest.mark.parametrize("similarity", [0.5, 0.6, 0.8])
def test_links_at_lower_similarities(spark, similarity):
    """Sets of one word a shingle, of all sizes, cut from each other or with words changed; some share a large part with all."""
    draw = random.Random(9)
    every = [f"w{i}" for i in range(4000)]
    sets = []
    for size in (1, 2, 3, 5, 8, 13, 20, 33, 60, 100, 180):
        for common in (0, size // 2, size):
            base = every[:common] + draw.sample(every, size)
            sets += [base, base[: max(1, int(size * draw.uniform(0.5, 1)))], base + draw.sample(every, draw.randint(0, size))]
    sets = [set(s) for s in sets]
    root = list(range(len(sets)))
    for _ in sets:
        before = list(root)
        for a in range(len(sets)):
            for b in range(a):
                if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    rows = spark.createDataFrame([(i, " ".join(sorted(s))) for i, s in enumerate(sets)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar.similar_documents(rows, width=1, similarity=similarity).collect()}
    assert found == dict(enumerate(root)) and len(set(root)) < len(root)


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        w = _words(t)
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.repeated_passages(docs, keep_breaks=False, carry=["block", "id"]).collect()}
    assert found == expected and sum(x[1] for x in found.values()) > 100


def test_passages_are_cut_out_of_the_given_text(spark, docs, texts):
    passage = " ".join(f"w{i}" for i in range(24))
    rows = [(1, f"  a \n\n\tb  c\n{passage}\n"), (2, f"x \n{passage}\n\n  y  z "), (3, None), (4, passage), (5, "é \n é")]
    found = {r.doc_id: (r.text, r.n_removed) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("x \n\n\n  y  z ", 24), 3: (None, 0), 4: ("", 24), 5: ("é \n é", 0)}
    for r in passages.repeated_passages(docs).collect():
        assert r.n_removed or (r.text or "") == texts[r.doc_id]


def test_places_of_repeats_are_spread_over_the_shards(spark, monkeypatch):
    monkeypatch.setattr(passages.B, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(passages, "SHARD_WINDOWS", 600)
    copies = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(30))) for i in range(400)], "doc_id long, text string")
    grouped, frame = [], type(copies)
    group = frame.groupBy
    monkeypatch.setattr(frame, "groupBy", lambda self, *c: (grouped.append(self) if "known" in self.columns else None, group(self, *c))[1])
    found = passages.repeated_passages(copies)
    assert found.where("n_removed = 30").count() == 399
    sent = [r.n for r in group(grouped[0].where("length(known) > 0"), "shard").agg(F.count("*").alias("n")).collect()]
    assert len(sent) > 5 and max(sent) <= 3


def test_passages_of_a_block_take_little_memory(spark, monkeypatch, tmp_path):
    apply = PandasCogroupedOps.applyInArrow

    def measured(self, step, schema):
        def run(left, right):
            tracemalloc.start()
            out = step(left, right)
            (tmp_path / f"{step.__name__}-{uuid.uuid4().hex}").write_text(str(tracemalloc.get_traced_memory()[1]))
            tracemalloc.stop()
            return out

        return apply(self, run, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", measured)
    texts = spark.range(400).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 4000), x -> substr(md5(concat(id, ' ', x)), 1, 4)), ' ') AS text")
    assert passages.repeated_passages(texts).where("n_words = 4000 and n_removed = 0").count() == 400
    peaks = {p.name.split("-")[0]: int(p.read_text()) / (400 * 4000) for p in tmp_path.iterdir()}
    assert peaks.keys() == {"candidates", "cut"} and max(peaks.values()) < 75, peaks  # bytes a word


def test_pieces_equal_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    for r in pieces.encode_pieces(docs, path).collect():
        assert np.frombuffer(r.ids, "<i4").tolist() == library.encode(texts[r.doc_id])
        assert r.decoded == texts[r.doc_id]


def test_language_model(docs, texts):
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 1).collect()}
    learned = [w for i, t in texts.items() if i % 2 == 0 for w in [*_words(t, True), None]]
    n, v = len(learned), len(set(learned))
    for i, t in texts.items():
        own = [*_words(t, True), None]
        assert np.isclose(found[i].base_score, sum(np.log10((learned.count(w) + 1) / (n + v + 1)) for w in own))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in learned for w in own), n)


def test_word_probabilities_sum_to_one():
    draw = np.random.default_rng(1)
    vocabulary = log_bilinear.Vocabulary(np.sort(draw.integers(0, 500, 70))[::-1])
    learner = log_bilinear.Learner(vocabulary, vocabulary.start())
    learner.learn(draw.integers(0, 70, 3000), np.arange(0, 3000, 50))
    every = np.arange(70)
    for before, earlier in ((3, 5), (70, 70), (69, 0)):
        found = log_bilinear.log_probabilities(vocabulary, learner.weights, every, np.full(70, before), np.full(70, earlier), 32)
        assert np.isclose(np.exp(found).sum(), 1, atol=1e-4)
        w = learner.weights.astype(float)
        state = w[before, :-1] + w[earlier + vocabulary.far, :-1]
        heads, words = (np.exp(r[:, :-1] @ state + r[:, -1]) for r in (w[vocabulary.heads :], w[vocabulary.words : vocabulary.heads]))
        plain = [heads[k] / heads.sum() * words[i] / words[vocabulary.of == k].sum() for i, k in enumerate(vocabulary.of)]
        assert np.allclose(np.exp(found), plain, atol=1e-5)


def test_language_model_predicts_held_out_texts(spark, data_dir):
    scored = language_model.score_texts(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), quality.held_out("doc_id", 7, 2))
    total = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.85 * total[1]


def test_language_model_knows_the_order_of_words(spark):
    """Made-up sentences: each name is followed by its own verb, and all names and verbs are equally frequent."""
    draw = random.Random(8)
    said = [" ".join(f"name{k} verb{k} ." for k in draw.choices(range(40), k=60)) for _ in range(300)]
    right, wrong = "name3 verb3 . name9 verb9 .", "name3 verb9 . name9 verb3 ."
    rows = [*((i, t) for i, t in enumerate(said)), (-1, right), (-2, wrong)]
    found = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 0).collect()}
    assert found[-1] > found[-2] + 1


def test_fingerprints(docs, texts):
    order = sorted(texts)
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        t, r = texts[i], found[i]
        half = len(t) // 2
        edited = t[: len(t) - half] + texts[after][:half]
        assert r.n_chars == len(t) and r.edited_sha256 == fingerprints.hashlib.sha256(edited.encode()).hexdigest()
        sets = [set(fingerprints.passages(pa.array([x]))[1].tolist()) for x in (t, edited, texts[after])]
        for near, other in ((r.near_edited, sets[1]), (r.near_next, sets[2])):
            assert np.isclose(near, 1 - len(sets[0] ^ other) / max(1, len(sets[0]) + len(other)))
    assert found[3].fingerprint == found[18].fingerprint  # equal texts


def test_changed_passages(spark, docs, texts):
    order = sorted(texts)
    newer = {i: texts[j] for i, j in zip(order[2:], order[:-2], strict=True)} | {order[4]: texts[order[4]] + " and one more", 1000: "new\nlines", None: None}
    found = {r.doc_id: r for r in fingerprints.changed_passages(docs, spark.createDataFrame(list(newer.items()), "doc_id long, text string")).collect()}
    assert set(found) == set(texts) | set(newer)
    for i, r in found.items():
        old, new = (set(fingerprints.passages(pa.array([t.get(i) or ""]))[1].view(np.int64).tolist()) for t in (texts, newer))
        assert (r.removed, r.added) == (sorted(old - new), sorted(new - old))
    assert fingerprints.changed_passages(docs.limit(0), docs.limit(0)).isEmpty()


def test_patience_and_shared_lines(spark):
    assert lines.patience([1, 2, 3, 9, 4], [7, 1, 2, 8, 9, 4]) == [(0, 1), (1, 2), (3, 4), (4, 5)]
    rows = [(1, "a b c\nd e f\ng h i"), (2, "new one here\nd e f\ng h i\n\nx"), (3, None), (4, ""), (5, "x\ny"), (None, "a b c")]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 3, 0), 2: ("new one here\n\nx", 4, 2), 3: (None, 0, 0), 4: ("", 0, 0), 5: ("x\ny", 2, 0), None: ("", 1, 1)}


def test_copies_of_repeated_lines_are_removed(spark):
    draw = random.Random(5)
    for size in (lines.TABLE_BITS, 20):  # in one table, and halved
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(lines, "TABLE_BITS", size)
            for _ in range(200):
                a, b = (draw.choices(range(3), k=draw.randint(0, 12)) for _ in "ab")
                best = np.zeros((len(a) + 1, len(b) + 1), int)
                for i, x in enumerate(a):
                    for j, y in enumerate(b):
                        best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
                found = lines.longest_common(a, b)
                assert len(found) == best[-1, -1] and all(a[i] == b[j] for i, j in found)
                assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found[:-1], found[1:], strict=True))
    text = "a b c\nd e f\na b c\nd e f"
    rows = [(1, text), (2, text), (3, "new one here\n" + text + "\nlast one here")]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (text, 0), 2: ("", 4), 3: ("new one here\nlast one here", 4)}


def test_lines_are_compared_with_every_earlier_document(spark):
    one, two = "a b c", "d e f"
    rows = [(1, f"{two}\n{one}"), (2, f"{one}\n{two}"), (3, f"{one}\n{two}")]
    found = {r.doc_id: r.text for r in lines.without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3] == "" and found[2] in (one, two)

    draw = random.Random(6)
    some = ["a b c", "d e f g", "h", "i j", " ", "k l m"]
    texts = ["\n".join(draw.choices(some, k=draw.randint(1, 6))) for _ in range(60)]
    gone: dict[int, set] = {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        b = text.split("\n")
        for other in texts[:i]:
            block: list = []
            for x, y in [*lines.patience(other.split("\n"), b), (-9, -9)]:
                if block and (x, y) != (block[-1][0] + 1, block[-1][1] + 1):
                    gone[i] |= {k for _, k in block} if sum(len(b[k].split()) for _, k in block) >= 3 else set()
                    block = []
                block.append((x, y))
    found = {r.doc_id: r.text for r in lines.without_shared_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in enumerate(texts)}


def test_token_files_and_packing(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokens.tokenizer_path())
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    token_files.write_tokens(docs, f"{tmp_path}/ids", tokens.tokenizer_path())
    start = 0
    for r in token_files.read_tokens(spark, f"{tmp_path}/ids").orderBy("id").collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.id], 2] and r.start == start
        start += len(ids[r.id]) + 1
    packed = packing.pack_documents(docs, tokens.tokenizer_path(), capacity=64).collect()
    bins: dict[int, list] = {}
    for r in packed:
        part = np.array([*ids[r.doc_id], 0], "<u4")[r.start : r.start + 64]
        assert (r.length, r.ids_crc32, r.start) == (len(part), zlib.crc32(part.tobytes()), 64 * r.piece)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(bins) <= -(-start // 64) + 1


def coded_row(lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    symbols, share, blocks = token_files.encode_row(ids)
    names = pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.array(range(len(lengths))))
    coded = [pa.array([x], pa.binary()) for x in (lengths.astype(np.uint32).tobytes(), symbols, share)]
    return pa.record_batch([names, pa.array([100]), *coded, pa.array([blocks])], ["doc_ids", "first", "lengths", "symbols", "share", "blocks"])


def test_documents_over_several_token_blocks():
    draw = np.random.default_rng(3)
    lengths = np.array([1, 5, 2 * token_files.BLOCK_IDS + 9, 1, *draw.integers(1, 400, 2500), token_files.BLOCK_IDS])
    ids = draw.zipf(1.3, int(lengths.sum())) % 40_000
    row = coded_row(lengths, ids)
    found = pa.Table.from_batches(token_files._read(iter([row])))
    stops = np.cumsum(lengths)
    assert found["id"].to_pylist() == list(range(len(lengths))) and found["start"].to_pylist() == (100 + stops - lengths).tolist()
    assert all(x == ids[b - n : b].astype("<u4").tobytes() for x, b, n in zip(found["ids"].to_pylist(), stops, lengths, strict=True))


def test_reading_token_rows_frees_their_memory():
    def kept() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    row = coded_row(np.full(1024, 1024), np.random.default_rng(4).zipf(1.3, 1 << 20) % 40_000)
    sizes = []
    for _ in range(2):
        assert sum(len(b) for b in token_files._read(iter([row] * 30))) == 30 * 1024
        sizes.append(kept())
    assert sizes[1] - sizes[0] < 40 << 20  # of 120 MB of ids


def test_token_blocks_can_be_read_from_their_middle():
    ids = np.random.default_rng(2).zipf(1.3, 3 * token_files.LANES + 5) % 40_000
    symbols, share, blocks = token_files.encode_row(ids)
    assert (np.concatenate(list(token_files.decode_row(symbols, share, blocks))) == ids).all()
    assert (next(token_files.decode_row(symbols, share, blocks, second_half=True)) == ids[2 * token_files.LANES :]).all()
    blocks[0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.decode_row(symbols, share, blocks))


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = [*draw.normal(size=(1500, 8)).tolist(), *[[1.0] * 8] * 40, None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    x, hits = np.array(vectors[:1540]), 0
    for q in range(0, 1540, 100):
        away = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(x)), away)) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11)) and all(np.isclose(s, away[i]) for _, i, s in own)
        hits += len(set(best) & {i for _, i, _ in own})
    assert hits >= 0.9 * 160


def test_quality_on_held_out_labels(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = quality.held_out("doc_id", 5, 0)
    rows = quality.score_documents(documents, labels, ~held).join(labels, "doc_id").where(held).collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in rows]) > 0.9
    none = quality.score_documents(documents.limit(3).withColumn("text", F.lit(None).cast("string")), labels.limit(0), ~held)
    assert {r.score for r in none.collect()} == {0.5}


def test_empty_tables(spark, docs):
    empty, path = docs.limit(0), tokens.tokenizer_path()
    for found in (similar.similar_documents(empty), passages.repeated_passages(empty), lines.without_shared_lines(empty), language_model.score_texts(empty, F.lit(False)), fingerprints.fingerprint_documents(empty), packing.pack_documents(empty, path)):
        assert found.isEmpty()
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()


def test_long_text_equals_its_parts():
    text = "ab cd " * 200_000
    assert [len(c.starts) for c in words.chunks(pa.array([text, None, "x"]), 1000)] == [400_000, 1]


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(40)) for c in "abcd")
    rows = [(1, one), (1, two), (2, one + " more"), (3, three), (3, three), (None, four), (None, four + " more"), (None, two), (None, "alone"), (None, None), (None, None), (4, ""), (4, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    found = [(r.doc_id, r.text) for r in kept.collect()]
    either = [x for x in found if x in rows[5:7]]
    assert len(either) == 1
    expected = [*rows[:2], rows[3], *rows[8:]]
    assert sorted(map(str, found)) == sorted(map(str, expected + either))


def test_stages_keep_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
