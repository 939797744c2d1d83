"""What was known about a click's user and product just before the click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.functions.running import totals_before

HISTORY_COLUMNS = [
    "user_id", "product_id", "click_ts", "user_clicks_before", "user_views_before", "user_avg_purchase_before",
    "seconds_since_last_click", "product_clicks_before", "product_avg_purchase_before",
]


def click_history_features(clean: DataFrame) -> DataFrame:
    """Features of each cleaned click that look only at strictly earlier clicks, so that a model can be tested on later ones.

    Of the same user: number of clicks, sum of page views, mean purchase amount, and seconds since the latest click. Of the
    same product, whoever clicked: number of clicks and mean purchase amount. Clicks at one instant don't see each other.
    Counts and sums without a history are 0, means and seconds null. Clicks without a timestamp have no place and go.
    """
    amount = F.col("purchase_amt")
    rows = clean.where("click_ts is not null").select(
        "user_id", "product_id", F.unix_micros("click_ts").alias("at"), F.col("page_views").alias("views"), amount.alias("amount"), amount.isNotNull().cast("long").alias("paid"), F.lit(1).cast("long").alias("one")
    )
    rows = totals_before(rows, ["user_id"], "at", {"user_clicks_before": "one", "user_views_before": "views", "_user_amount": "amount", "_user_paid": "paid"}, last="_last")
    rows = totals_before(rows, ["product_id"], "at", {"product_clicks_before": "one", "_product_amount": "amount", "_product_paid": "paid"})
    return rows.withColumns({
        "click_ts": F.timestamp_micros("at"),
        "seconds_since_last_click": (F.col("at") - F.col("_last")) / 1_000_000,
        "user_avg_purchase_before": F.try_divide("_user_amount", "_user_paid"),
        "product_avg_purchase_before": F.try_divide("_product_amount", "_product_paid"),
    }).select(*HISTORY_COLUMNS)
