"""Physical plan checks: built-in expressions only, partitioned windows, pushed-down filters."""

import re

import pytest

from sparkfeat.plans import clicks, evaluation, events, labelled, registry, scoring

PLANNED = [
    (clicks, "clean_clicks"), (clicks, "click_features"), (clicks, "click_features_by_join"),
    (clicks, "ordinal_encode"), (clicks, "key_skew_report"), (labelled, "standard_scale"),
    (evaluation, "auc_ovr"), (evaluation, "evaluate_runs"), (registry, "registry_state"),
    (registry, "run_leaderboard"), (scoring, "predict_proba"), (scoring, "production_scoring"),
    (events, "event_dedup"), (events, "decode_events"),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PLANNED, ids=[n for _, n in PLANNED])
def test_no_python_udf_and_no_unpartitioned_window(spark, tiny, module, name):
    plan = _plan(getattr(module, name)(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    unpartitioned = [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[\], \[", line)]
    assert not unpartitioned, unpartitioned


@pytest.fixture
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cleaning_filters_reach_the_scan(spark, tiny, full_metadata):
    plan = _plan(clicks.clean_clicks(spark, tiny))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThan(purchase_amt,0.0)" in scan and "GreaterThan(click_duration,0.0)" in scan


def test_aggregates_read_only_needed_columns(spark, tiny, full_metadata):
    plan = _plan(evaluation.accuracy(spark, tiny))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    schema = scan.split("ReadSchema:")[1]
    assert "proba" not in schema and "sample_id" not in schema
