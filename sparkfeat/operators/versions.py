"""What changed in labelled data from each dataset version to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeat.schemas import MEASUREMENTS
from sparkfeat.session import stage_table

CONTENT = [*MEASUREMENTS, "target"]
RANGES = 4096  # ranges of content hashes that are compared before the rows


def _against_next(rows: DataFrame, pairs: DataFrame, numbers: list[str]) -> DataFrame:
    """Each row twice: as ``<number>_after`` of its own version, and as ``<number>_before`` of the next one."""
    rest = [c for c in rows.columns if c not in numbers and c != "data_version"]
    none = F.lit(0).cast("long")
    after = rows.join(pairs.select("data_version"), "data_version")
    after = after.select("data_version", *rest, *[none.alias(f"{n}_before") for n in numbers], *[F.col(n).alias(f"{n}_after") for n in numbers])
    before = rows.join(pairs.select(F.col("previous_version").alias("data_version"), F.col("data_version").alias("_next")), "data_version")
    before = before.select(F.col("_next").alias("data_version"), *rest, *[F.col(n).alias(f"{n}_before") for n in numbers], *[none.alias(f"{n}_after") for n in numbers])
    return after.unionByName(before)


def version_diff(samples: DataFrame) -> DataFrame:
    """The contents (measurements and target) whose number of rows differs between a version and the one before it.

    Samples keep no id over versions, so rows are compared by content: nulls are equal, so are NaNs, and 0.0 equals -0.0.
    Rows that repeat a ``sample_id`` count once. Versions mostly agree: their contents are dealt into ranges by hash, and
    only ranges whose sums of hashes differ are compared row by row.
    """
    counted = samples.dropDuplicates(["sample_id"]).groupBy("data_version", *CONTENT).agg(F.count("*").alias("rows"))
    counted = stage_table(samples.sparkSession, counted.withColumn("range", F.pmod(F.xxhash64(*CONTENT), F.lit(RANGES))), "version-diff")
    # one row for each version, so that one task can order them
    pairs = counted.select("data_version").distinct().withColumn("previous_version", F.lag("data_version").over(Window.orderBy("data_version"))).where("previous_version is not null")

    # contents with nulls in different columns must not look alike
    code = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in CONTENT], "rows")
    halves = [F.sum(code.bitwiseAND(F.lit((1 << 32) - 1))).alias("low"), F.sum(F.shiftrightunsigned(code, 32)).alias("high")]
    sums = counted.groupBy("data_version", "range").agg(*halves)
    sums = _against_next(sums, pairs, ["low", "high"]).groupBy("data_version", "range").agg(*[F.sum(f"{n}_{s}").alias(f"{n}_{s}") for n in ("low", "high") for s in ("before", "after")])
    changed = sums.where("low_before != low_after or high_before != high_after").select("data_version", "range")

    both = _against_next(counted, pairs, ["rows"]).join(changed, ["data_version", "range"], "left_semi")
    found = both.groupBy("data_version", *CONTENT).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    return found.where("rows_before != rows_after").join(pairs, "data_version").select("data_version", "previous_version", *CONTENT, "rows_before", "rows_after")
