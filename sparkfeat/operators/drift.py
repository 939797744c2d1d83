"""How far the measurements that clients send differ from those that a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeat.functions.running import totals_before
from sparkfeat.operators.scoring import validate_requests
from sparkfeat.schemas import MEASUREMENTS


def _values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, measurement, value, n): how many rows have each value of each measurement."""
    each = F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("value")) for m in MEASUREMENTS])
    return rows.select(*keys, F.inline(each)).groupBy(*keys, "measurement", "value").agg(F.count("*").alias("n"))


def request_drift(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare each client's valid requests with the ``baseline`` rows, measurement by measurement.

    ``mean_shift`` is the distance of the means in standard deviations of the baseline, ``outside_share`` the share of
    requests outside the baseline's range, ``distribution_gap`` the greatest difference between the shares of requests and
    of baseline rows that are at most v, over all v. All three are null without baseline rows.

    Values are counted first; the counts then run over sorted ranges, so that neither a busy client nor the baseline has to
    fit into one task. The gap is greatest at a value that the client sent or just below one: only these are looked up.
    """
    sent = _values(validate_requests(requests, ("client",)).where("valid"), ["client"])
    known = _values(baseline, [])
    levels = known.unionByName(sent.select("measurement", "value", F.lit(0).cast("long").alias("n")))
    levels = levels.groupBy("measurement", "value").agg(F.sum("n").alias("known"))
    levels = totals_before(levels, ["measurement"], "value", {"known_below": "known"})
    shape = baseline.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("value")) for m in MEASUREMENTS])))
    shape = shape.groupBy("measurement").agg(
        F.count("*").alias("rows"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    totals = sent.groupBy("client", "measurement").agg(F.sum("n").alias("requests"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("sent_mean"))

    ranked = totals_before(sent, ["client", "measurement"], "value", {"below": "n"})
    ranked = ranked.join(levels, ["measurement", "value"]).join(totals.drop("sent_mean"), ["client", "measurement"]).join(shape, "measurement", "left")
    under = F.abs(F.col("below") / F.col("requests") - F.col("known_below") / F.col("rows"))
    upto = F.abs((F.col("below") + F.col("n")) / F.col("requests") - (F.col("known_below") + F.col("known")) / F.col("rows"))
    outside = F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("n")).otherwise(0)
    gaps = ranked.groupBy("client", "measurement").agg(F.max(F.greatest(under, upto)).alias("distribution_gap"), F.sum(outside).alias("outside"))

    sd = F.when(F.col("sd") == 0, 1.0).otherwise(F.col("sd"))
    return totals.join(gaps, ["client", "measurement"]).join(shape, "measurement", "left").select(
        "client",
        "measurement",
        "requests",
        ((F.col("sent_mean") - F.col("mean")) / sd).alias("mean_shift"),
        F.when(F.col("rows") > 0, F.col("outside") / F.col("requests")).alias("outside_share"),
        "distribution_gap",
    )
