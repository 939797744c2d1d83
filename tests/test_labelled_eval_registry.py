import pytest

from sparkfeat.plans import evaluation, labelled, registry
from tests.compare import assert_matches_sql

SQL_CHECKED = [
    (labelled, "drop_missing", labelled.DROP_MISSING_SQL),
    (labelled, "distinct_rows", labelled.DISTINCT_ROWS_SQL),
    (labelled, "assemble_features", labelled.ASSEMBLE_FEATURES_SQL),
    (labelled, "latest_version_scan", labelled.LATEST_VERSION_SCAN_SQL),
    (labelled, "version_manifest", labelled.VERSION_MANIFEST_SQL),
    (labelled, "column_moments", labelled.COLUMN_MOMENTS_SQL),
    (labelled, "standard_scale", labelled.STANDARD_SCALE_SQL),
    (evaluation, "accuracy", evaluation.ACCURACY_SQL),
    (evaluation, "f1_macro", evaluation.F1_MACRO_SQL),
    (evaluation, "auc_ovr", evaluation.AUC_OVR_SQL),
    (evaluation, "train_loss", evaluation.TRAIN_LOSS_SQL),
    (evaluation, "evaluate_runs", evaluation.EVALUATE_RUNS_SQL),
    (evaluation, "confusion_counts", evaluation.CONFUSION_COUNTS_SQL),
    (evaluation, "split_leakage_report", evaluation.SPLIT_LEAKAGE_REPORT_SQL),
    (registry, "quality_gate", registry.QUALITY_GATE_SQL),
    (registry, "run_leaderboard", registry.RUN_LEADERBOARD_SQL),
    (registry, "run_lineage", registry.RUN_LINEAGE_SQL),
    (registry, "registry_state", registry.REGISTRY_STATE_SQL),
    (registry, "register_versions", registry.REGISTER_VERSIONS_SQL),
    (registry, "gated_registration", registry.GATED_REGISTRATION_SQL),
    (registry, "promote_versions", registry.PROMOTE_VERSIONS_SQL),
    (registry, "registry_update_job", registry.REGISTRY_UPDATE_JOB_SQL),
    (registry, "rejected_registrations", registry.REJECTED_REGISTRATIONS_SQL),
    (registry, "rejected_requests", registry.REJECTED_REQUESTS_SQL),
]


@pytest.mark.parametrize("module,name,sql", SQL_CHECKED, ids=[n for _, n, _ in SQL_CHECKED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, module, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(module, name)(spark, folder)
    assert_matches_sql(df, folder, sql, rel=1e-6)
