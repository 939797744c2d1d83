"""Sources, sinks, partitioning and merge laws."""

import os

import pytest
from pyspark.sql import functions as F

from sparkfeat.operators import registry as rg
from sparkfeat.plans import clicks, evaluation, io, labelled, registry
from sparkfeat.schemas import CLICK_LOG
from sparkfeat.session import scratch, stage_table
from sparkfeat.sources import files
from sparkfeat.sources.tables import read_table, scan_parquet
from tests.compare import assert_matches_sql, spark_rows


def test_parquet_scan_guards(spark, sf001, tmp_path):
    assert_matches_sql(io.parquet_scan(spark, sf001), sf001, io.PARQUET_SCAN_SQL)
    with pytest.raises(FileNotFoundError):
        scan_parquet(spark, str(tmp_path / "absent.parquet"), CLICK_LOG)
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], CLICK_LOG).write.parquet(empty)
    with pytest.raises(ValueError):
        scan_parquet(spark, empty, CLICK_LOG)


def test_parquet_sink_replaces_output(spark, odd, tmp_path):
    out = str(tmp_path / "sink")
    io.parquet_sink_roundtrip(spark, odd, out)
    again = io.parquet_sink_roundtrip(spark, odd, out)
    assert_matches_sql(again, odd, io.PARQUET_SINK_ROUNDTRIP_SQL, rel=0)
    assert all(p.name.endswith(".snappy.parquet") for p in (tmp_path / "sink").glob("part-*"))
    assert not [p for p in (tmp_path / "sink").iterdir() if p.is_dir()]


def test_csv_roundtrip_keeps_types_nulls_and_nan(spark, odd):
    back = io.csv_roundtrip(spark, odd)
    assert back.schema == read_table(spark, odd, "flower_samples").schema
    assert_matches_sql(back, odd, io.CSV_ROUNDTRIP_SQL, rel=0)


def test_versioned_sink_is_immutable(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = io.versioned_sink(spark, sf001, "20240101_000000", store)
    assert first.where(F.col("data_version") != "20240101_000000").count() == 0
    assert first.count() == read_table(spark, sf001, "flower_samples").count()
    with pytest.raises(FileExistsError):
        io.versioned_sink(spark, sf001, "20240101_000000", store)
    io.versioned_sink(spark, sf001, "20250101_000000", store)
    assert files.latest_version(spark, store) == "20250101_000000"
    assert files.read_version(spark, store, first.schema, "20240101_000000").count() == first.count()


def test_table_stats(spark, odd):
    assert_matches_sql(io.table_stats(spark, odd), odd, io.TABLE_STATS_SQL)


def test_repartition_by_key_law(spark, odd):
    out = clicks.repartition_by_key(spark, odd, 5)
    per_user = out.groupBy("user_id").agg(F.countDistinct("partition").alias("n"))
    assert per_user.where(F.col("n") > 1).count() == 0
    assert out.where(~F.col("partition").between(0, 4)).count() == 0
    assert_matches_sql(out.drop("partition"), odd, "SELECT * FROM click_log", rel=0)


def test_rebalance_law(spark, sf001):
    out = clicks.rebalance(spark, sf001, 8)
    sizes = [r["count"] for r in out.groupBy("partition").count().collect()]
    total = out.count()
    assert len(sizes) == 8
    assert all(0.95 * total / 8 <= s <= 1.05 * total / 8 for s in sizes)


def test_train_test_split_law(spark, sf001):
    a = labelled.train_test_split(spark, sf001)
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= 3 * (0.16 / n) ** 0.5 + 1 / n
    b = labelled.train_test_split(spark, sf001).repartition(3)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    assert a.select("sample_id").distinct().count() == n


def test_run_metrics_upsert_is_idempotent(spark, odd):
    runs = read_table(spark, odd, "training_runs")
    evals = evaluation.evaluate_runs(spark, odd)
    once = rg.run_metrics_upsert(runs, evals)
    twice = rg.run_metrics_upsert(once, evals)
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))
    assert once.count() == runs.count()
    by_run = {r.run_id: r for r in evals.collect()}
    for row in once.collect():
        ev = by_run.get(row.run_id)
        if ev is None:
            continue
        for k in rg.METRIC_KEYS:
            if ev[k] is None:
                assert k not in row.metrics
            else:
                assert row.metrics[k] == ev[k]


def test_registry_has_one_holder_per_stage(spark, odd):
    for df in (registry.registry_state(spark, odd), registry.registry_update_job(spark, odd)):
        held = df.where(F.col("stage").isin("Production", "Staging")).groupBy("model_name", "stage").count()
        assert held.where(F.col("count") > 1).count() == 0


def test_registry_worked_example(spark):
    rows = [
        (1, "m", 1, "r1", "register", "Staging"),
        (2, "m", 1, "r1", "transition", "Production"),
        (3, "m", 2, "r2", "register", "Staging"),
        (4, "m", 3, "r3", "register", "Staging"),
        (5, "m", 3, "r3", "transition", "production"),
    ]
    events = spark.createDataFrame(
        [(s, m, v, r, a, st, None, {}, None) for s, m, v, r, a, st in rows],
        "seq long, model_name string, model_version int, run_id string, action string, stage string, "
        "description string, tags map<string,string>, event_ts timestamp",
    )
    state = {r.model_version: r.stage for r in rg.registry_state(events).collect()}
    assert state == {1: "Archived", 2: "Archived", 3: "Production"}


def test_run_table_upsert_writes_versions(spark, odd, tmp_path):
    from sparkfeat.sources.run_table import RunTable

    path = str(tmp_path / "runs")
    first = evaluation.run_metrics_upsert(spark, odd, path)
    table = RunTable(spark, path)
    assert table.version() == 2
    second = evaluation.run_metrics_upsert(spark, odd, path)
    assert table.version() == 3
    assert sorted(spark_rows(first)) == sorted(spark_rows(second))
    original = RunTable(spark, path)
    assert spark.read.parquet(f"{path}/version=1").count() == read_table(spark, odd, "training_runs").count()
    assert original.read().count() == read_table(spark, odd, "training_runs").count()


def test_scratch_tables_go_and_others_stay(spark):
    with pytest.raises(KeyError), scratch(spark, "scratch-test") as stage:
        held = stage(spark.range(5))
        left = stage_table(spark, held.where("id > 2"), "scratch-test")
        folder = os.path.dirname(held.inputFiles()[0]).removeprefix("file://")
        assert os.path.isdir(folder)
        raise KeyError
    assert not os.path.exists(os.path.dirname(folder))
    assert left.count() == 2
