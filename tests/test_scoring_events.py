import pytest
from pyspark.sql import functions as F

from sparkfeat.plans import events, scoring
from sparkfeat.streaming import events as ev
from tests.compare import assert_matches_sql, spark_rows

SQL_CHECKED = [
    (scoring, "validate_requests", scoring.VALIDATE_REQUESTS_SQL),
    (scoring, "predict_proba", scoring.PREDICT_PROBA_SQL),
    (scoring, "score_with_confidence", scoring.SCORE_WITH_CONFIDENCE_SQL),
    (scoring, "request_scoring_job", scoring.REQUEST_SCORING_JOB_SQL),
    (scoring, "production_scoring", scoring.PRODUCTION_SCORING_SQL),
    (events, "decode_events", events.DECODE_EVENTS_SQL),
    (events, "event_dedup", events.EVENT_DEDUP_SQL),
    (events, "event_reject_report", events.EVENT_REJECT_REPORT_SQL),
    (events, "stream_user_totals_batch", events.STREAM_USER_TOTALS_SQL),
    (events, "event_click_features", events.EVENT_CLICK_FEATURES_SQL),
    (events, "event_quarantine", events.EVENT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("module,name,sql", SQL_CHECKED, ids=[n for _, n, _ in SQL_CHECKED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, module, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(module, name)(spark, folder)
    assert_matches_sql(df, folder, sql, rel=1e-6)


def test_encode_then_decode_gives_back_the_events(spark, sf001):
    decoded = events.decode_events(spark, sf001).where(F.col("valid")).drop("valid", "reason")
    encoded = events.encode_events(spark, sf001)
    wire = encoded.join(decoded.select("kafka_partition", "kafka_offset", "broker_ts"), ["kafka_partition", "kafka_offset"])
    again = ev.decode_events(wire).drop("valid", "reason")
    assert sorted(spark_rows(again)) == sorted(spark_rows(decoded.select(*again.columns)))


def test_probabilities_sum_to_one_and_confidence_floor(spark, sf001):
    p = scoring.predict_proba(spark, sf001).where(F.col("proba").isNotNull())
    bad = p.where(F.abs(F.aggregate("proba", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9).count()
    assert bad == 0
    c = scoring.score_with_confidence(spark, sf001).where(F.col("confidence").isNotNull())
    assert c.where(F.col("confidence") < 1 / 3 - 1e-12).count() == 0
