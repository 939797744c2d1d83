"""Distributed ranking helpers.

A window without ``partitionBy`` moves every row to one task. These helpers keep ranking parallel:
values are split into buckets that are contiguous in sort order, ranked inside each bucket, and shifted by
the sizes of the buckets before them. The offset table has one row per bucket, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def string_order_bucket(value: Column) -> Column:
    """A bucket id that is monotone in UTF-8 byte order: the first code point, and -1 for null.

    UTF-8 preserves code point order, so every value in bucket b sorts before every value in bucket b + 1.
    There are at most 1,114,113 buckets, which bounds the offset table.
    """
    return F.when(value.isNull(), F.lit(-1)).otherwise(F.ascii(value))


def dense_indexes(values: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, idx) for several string columns at once, each ranked on its own.

    Values of all columns are ranked in one pass: buckets are (column, first code point), ranked inside,
    then shifted by the sizes of the earlier buckets of the same column.
    """
    tagged = None
    for c in columns:
        part = values.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    distinct = tagged.distinct().withColumn("_bucket", string_order_bucket(F.col("value")))
    in_bucket = Window.partitionBy("column", "_bucket").orderBy(F.col("value").asc_nulls_first())
    local = distinct.select(
        "column",
        "value",
        "_bucket",
        (F.row_number().over(in_bucket) - 1).alias("_local"),
        F.count(F.lit(1)).over(Window.partitionBy("column", "_bucket")).alias("_size"),
    )
    sizes = local.select("column", "_bucket", "_size").distinct()
    offsets = sizes.select(
        "column",
        "_bucket",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy("column").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), ["column", "_bucket"]).select(
        "column", "value", (F.col("_offset") + F.col("_local")).cast("int").alias("idx")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = 64,
    salt_source: Column | None = None,
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their rank 1..k.

    A hot group would put all its rows into one window task, so candidates are first cut to ``k`` inside
    (group, salt) sub-groups; the top ``k`` of a group is always among the top ``k`` of its sub-groups.
    The final window sees at most ``k * salt_buckets`` rows per group. ``order`` must be a total order
    (end it with a unique column) for the ranks to be deterministic.
    """
    salt = F.pmod(F.xxhash64(salt_source if salt_source is not None else F.struct(*df.columns)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    pre = salted.withColumn("_pre", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
    candidates = pre.where(F.col("_pre") <= k).drop("_pre", "_salt")
    ranked = candidates.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= k)
