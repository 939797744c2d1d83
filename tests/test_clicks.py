import pytest

from sparkfeat.plans import clicks
from tests.compare import assert_matches_sql

SQL_CHECKED = [
    ("filter_positive", clicks.FILTER_POSITIVE_SQL),
    ("dedup_by_key", clicks.DEDUP_BY_KEY_SQL),
    ("filter_non_negative", clicks.FILTER_NON_NEGATIVE_SQL),
    ("clean_clicks", clicks.CLEAN_CLICKS_SQL),
    ("cleaning_report", clicks.CLEANING_REPORT_SQL),
    ("column_ranges", clicks.COLUMN_RANGES_SQL),
    ("user_totals", clicks.USER_TOTALS_SQL),
    ("user_month_totals", clicks.USER_MONTH_TOTALS_SQL),
    ("product_totals", clicks.PRODUCT_TOTALS_SQL),
    ("category_click_counts", clicks.CATEGORY_CLICK_COUNTS_SQL),
    ("device_category_counts", clicks.DEVICE_CATEGORY_COUNTS_SQL),
    ("ordinal_encode", clicks.ORDINAL_ENCODE_SQL),
    ("calendar_features", clicks.CALENDAR_FEATURES_SQL),
    ("interaction_features", clicks.INTERACTION_FEATURES_SQL),
    ("minmax_scale", clicks.MINMAX_SCALE_SQL),
    ("click_features", clicks.CLICK_FEATURES_SQL),
    ("click_features_by_join", clicks.CLICK_FEATURES_BY_JOIN_SQL),
    ("click_preview", clicks.CLICK_PREVIEW_SQL),
    ("key_skew_report", clicks.KEY_SKEW_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_click_query_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(clicks, name)(spark, folder)
    assert_matches_sql(df, folder, sql)
