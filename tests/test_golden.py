"""Small hand-built inputs with results worked out by hand or by brute force."""

import datetime as dt
import itertools
import random

import pytest

from sparkfeat.operators import clean as cl
from sparkfeat.operators import features as ft
from sparkfeat.operators import labelled as lb
from sparkfeat.operators import metrics as mt
from sparkfeat.operators import registry as rg
from sparkfeat.operators import scoring as sc
from sparkfeat.operators import stats as st
from sparkfeat.schemas import CLICK_LOG, EVAL_SCORES, SCORING_REQUESTS
from tests.compare import assert_same_rows, spark_rows


def ts(*args):
    return dt.datetime(*args)


CLICKS = [
    (1, 10, ts(2024, 1, 5, 10), 2.0, 4, 10.0, "pc", "home"),
    (1, 10, ts(2024, 1, 5, 10), 2.0, 4, 10.0, "pc", "home"),  # repeated key
    (1, 11, ts(2025, 1, 6, 11), 4.0, 0, 20.0, "mobile", "food"),  # same month, other year
    (1, 10, ts(2024, 2, 1, 0), 6.0, 9, 30.0, "pc", "home"),
    (2, 10, ts(2024, 1, 7, 9), 10.0, 1, 50.0, "tablet", "home"),
    (2, 10, ts(2024, 1, 8, 9), 10.0, 1, 50.0, "tablet", "home"),  # counted, then merged by distinct
    (2, 12, ts(2024, 3, 1, 0), 0.0, 3, 5.0, "pc", "beauty"),  # zero duration
    (3, 12, ts(2024, 3, 2, 0), 1.0, -1, 5.0, "pc", "beauty"),  # negative views
    (3, 12, ts(2024, 3, 3, 0), 1.0, 2, None, "pc", "beauty"),  # null amount
]

EXPECTED_FEATURES = [
    (1, 10, 1, 1, 0.0, 4 / 9, 0.0, 13, 20.0, 3, 4, 15.0, 35.0, 4, 4, 2, 8.0, 2.0),
    (1, 11, 0, 0, 0.25, 0.0, 0.25, 13, 20.0, 3, 4, 15.0, 20.0, 1, 1, 1, 0.0, 20.0),
    (1, 10, 1, 1, 0.5, 1.0, 0.5, 13, 20.0, 3, 9, 30.0, 35.0, 4, 4, 2, 54.0, 3.0),
    (2, 10, 2, 1, 1.0, 1 / 9, 1.0, 2, 50.0, 2, 2, 50.0, 35.0, 4, 4, 2, 10.0, 25.0),
]


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame(CLICKS, CLICK_LOG)


def test_cleaning_keeps_five_of_nine(clicks):
    report = st.cleaning_report(clicks, cl.clean_clicks(clicks)).first()
    assert tuple(report) == (9, 5, 4, 44.44)


@pytest.mark.parametrize("strategy", ["window", "join"])
def test_feature_rows_worked_by_hand(clicks, strategy):
    out = ft.click_features(cl.clean_clicks(clicks), strategy=strategy)
    assert out.columns == ft.FEATURE_COLUMNS
    assert_same_rows(spark_rows(out), EXPECTED_FEATURES, rel=1e-12)


def test_strategies_agree_when_one_user_holds_most_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = 42 if i % 3 else rng.randint(1, 50)  # user 42 holds two thirds of the rows
        rows.append((user, rng.randint(1, 30), ts(2024, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23)),
                     round(rng.uniform(0.5, 9), 2), rng.randint(0, 9), round(rng.uniform(1, 90), 2),
                     rng.choice(["pc", "mobile", None, "Tablet "]), rng.choice(["home", "food", None, " électronique"])))
    rows.append((42, 1, None, 1.0, 1, 1.0, None, None))  # null timestamp and null group keys
    clean = cl.clean_clicks(spark.createDataFrame(rows, CLICK_LOG))
    by_window = spark_rows(ft.click_features(clean, strategy="window"))
    by_join = spark_rows(ft.click_features(clean, strategy="join"))
    assert_same_rows(by_join, by_window, rel=1e-9)


def test_ordinal_index_sorts_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",)], "device_type string")
    got = {r.value: r.idx for r in ft.ordinal_dictionary(df, ["device_type"]).collect()}
    assert got == {None: 0, "a": 1, "b": 2}


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "click_duration double")
    out = ft.minmax_scale(df, measures=["click_duration"])
    assert [r.click_duration_norm for r in out.collect()] == [0.0, 0.0, 0.0]


def test_standard_scale_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "sample_id long, sepal_length double")
    out = {r.sample_id: r.sepal_length for r in lb.standard_scale(df, columns=["sepal_length"]).collect()}
    assert out[1] == pytest.approx(-1.224745, abs=1e-6) and out[2] == 0.0 and out[3] == pytest.approx(1.224745, abs=1e-6)


def _scores(spark, rows):
    return spark.createDataFrame(rows, EVAL_SCORES)


def test_metrics_worked_example(spark):
    labels, preds = [0, 0, 0, 0, 1, 2], [0, 0, 0, 1, 1, 1]
    rows = [("r", i, split, y, p, [0.2, 0.3, 0.5]) for split in ("test", "train") for i, (y, p) in enumerate(zip(labels, preds))]
    got = mt.evaluate_runs(_scores(spark, rows)).first()
    assert (got.accuracy, got.f1_macro, got.train_loss) == (0.6667, 0.4524, 0.3333)


def _auc_brute(rows, c):
    pos = [p[c] for _, _, s, y, _, p in rows if s == "test" and y == c]
    neg = [p[c] for _, _, s, y, _, p in rows if s == "test" and y != c]
    if not pos or not neg:
        return None
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return won / (len(pos) * len(neg))


def _f1_brute(rows):
    test = [(y, p) for _, _, s, y, p, _ in rows if s == "test"]
    if not test:
        return None
    classes = {y for y, _ in test} | {p for _, p in test}
    f1 = []
    for c in classes:
        tp = sum(1 for y, p in test if y == c and p == c)
        fp = sum(1 for y, p in test if y != c and p == c)
        fn = sum(1 for y, p in test if y == c and p != c)
        f1.append(2 * tp / (2 * tp + fp + fn))
    return sum(f1) / len(f1)


def test_auc_and_f1_match_brute_force_with_ties(spark):
    rng = random.Random(3)
    rows = []
    for run in ["a", "b", "c", "d"]:
        for i in range(60 if run != "d" else 5):
            y = rng.randint(0, 2) if run != "c" else rng.randint(0, 1)  # run c never sees class 2
            p = [round(rng.random(), 1) for _ in range(3)]
            rows.append((run, i, "test" if i % 4 else "train", y, rng.randint(0, 2), p))
    rows.append(("e", 0, "train", 1, 1, [0.1, 0.8, 0.1]))  # a run with no test rows
    scores = _scores(spark, rows)
    auc = {r.run_id: r.auc_ovr for r in mt.auc_ovr(scores).collect()}
    f1 = {r.run_id: r.f1_macro for r in mt.f1_macro(scores).collect()}
    for run in ["a", "b", "c", "d", "e"]:
        mine = [r for r in rows if r[0] == run]
        per_class = [_auc_brute(mine, c) for c in range(3)]
        want = None if any(v is None for v in per_class) else sum(per_class) / 3
        assert (auc[run] is None and want is None) or auc[run] == pytest.approx(want, abs=1e-12)
        want_f1 = _f1_brute(mine)
        assert (f1[run] is None and want_f1 is None) or f1[run] == pytest.approx(want_f1, abs=1e-12)


def test_auc_single_class_example(spark):
    rows = [("r", 0, "test", 0, 0, [0.9, 0.0, 0.1]), ("r", 1, "test", 0, 0, [0.5, 0.0, 0.5]),
            ("r", 2, "test", 1, 0, [0.5, 1.0, 0.0]), ("r", 3, "test", 2, 0, [0.1, 0.0, 0.9])]
    assert _auc_brute(rows, 0) == 0.875
    got = mt.auc_ovr(_scores(spark, rows)).first().auc_ovr
    assert got == pytest.approx(sum(_auc_brute(rows, c) for c in range(3)) / 3, abs=1e-12)


def test_gate_thresholds_pass_on_equality(spark):
    runs = spark.createDataFrame(
        [("ok", {"accuracy": 0.90, "f1_macro": 0.85, "auc_ovr": 0.95}), ("bad", {"accuracy": 0.8999, "f1_macro": 0.90})],
        "run_id string, metrics map<string,double>",
    )
    got = {r.run_id: (r.passed, list(r.failures)) for r in rg.quality_gate(runs).collect()}
    assert got == {"ok": (True, []), "bad": (False, ["accuracy", "auc_ovr"])}


def test_request_validation_examples(spark):
    # Request bodies made up for the test.
    bodies = [
        (1, '{"sepal_length": "5.1", "sepal_width": 3.5, "petal_length": 1.4, "petal_width": 0.2}'),
        (2, '{"sepal_length": 5.1, "sepal_width": 3.5, "petal_width": 0.2}'),
        (3, "{}"),
        (4, '{"sepal_length": 5.1, "sepal_wid'),
        (5, '{"sepal_length": " 5.1 ", "sepal_width": "n/a", "petal_length": 1.4, "petal_width": 0.2}'),
        (6, '[5.1, 3.5, 1.4, 0.2]'),
        (7, '{"sepal_length": -1, "sepal_width": 1e400, "petal_length": 1.4, "petal_width": 0.2}'),
        (8, '{"sepal_length": null, "sepal_width": 3.5, "petal_length": 1.4, "petal_width": 0.2}'),
        (9, ""),
    ]
    df = spark.createDataFrame([(i, ts(2024, 1, 1), "test", b) for i, b in bodies], SCORING_REQUESTS)
    got = {r.request_id: (r.valid, r.error, r.sepal_length) for r in sc.validate_requests(df).collect()}
    assert got == {
        1: (True, None, 5.1),
        2: (False, "missing:petal_length", None),
        3: (False, "missing:sepal_length", None),
        4: (False, "malformed", None),
        5: (False, "invalid:sepal_width", None),
        6: (False, "malformed", None),
        7: (False, "invalid:sepal_width", None),
        8: (False, "missing:sepal_length", None),
        9: (False, "malformed", None),
    }


def test_dedup_survivor_is_smallest_with_nulls_first(spark):
    rows = [
        (1, 1, None, 2.0, 1, 1.0, "b", "x"),
        (1, 1, None, None, 5, 1.0, "a", "x"),
        (1, 1, None, 2.0, 1, 1.0, "B", "x"),
    ]
    out = cl.dedup_by_key(spark.createDataFrame(rows, CLICK_LOG)).collect()
    assert len(out) == 1 and out[0].click_duration is None and out[0].page_views == 5
    two = cl.dedup_by_key(spark.createDataFrame([rows[0], rows[2]], CLICK_LOG)).collect()
    assert two[0].device_type == "B"
