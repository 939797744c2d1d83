"""Running totals over sorted groups of any size.

A window holds all rows of a group in one task. Here the rows are sorted over ranges of about like size, which may cut a
large group into many; totals run inside each range, and what the earlier ranges of a group add up to is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeat.operators.features import null_safe_join
from sparkfeat.session import stage_table


def totals_before(rows: DataFrame, keys: list[str], order: str, sums: dict[str, str], last: str | None = None) -> DataFrame:
    """Add to each row what the rows of its group with a strictly smaller ``order`` add up to.

    ``sums`` names the new columns and the columns that they sum, nulls left out; without earlier rows they are 0.
    ``last`` names a column for the greatest earlier ``order``. Nulls are equal as ``keys``; ``order`` must not be null.

    If ``order`` is a whole number, rows may be equal in it and then don't count for each other. Otherwise each value may
    occur once in a group.
    """
    ranged = rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id())
    ranged = stage_table(rows.sparkSession, ranged, "running-totals")

    whole = rows.schema[order].dataType.typeName() in ("byte", "short", "integer", "long")
    inside = Window.partitionBy(*keys, "_range").orderBy(order)
    inside = inside.rangeBetween(Window.unboundedPreceding, -1) if whole else inside.rowsBetween(Window.unboundedPreceding, -1)

    totals = {name: F.sum(column) for name, column in sums.items()} | ({last: F.max(order)} if last else {})
    each = ranged.groupBy(*keys, "_range").agg(*[total.alias(name) for name, total in totals.items()], F.lit(True).alias("_carried"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    merged = {name: (F.max if name == last else F.sum)(name).over(earlier).alias(f"_{name}") for name in totals}
    carried = each.select(*keys, "_range", *merged.values(), F.first("_carried").over(earlier).alias("_carried")).where("_carried")

    # a border between two ranges cuts one group at most, so that there is less than one row for each range
    both = null_safe_join(ranged, F.broadcast(carried), [*keys, "_range"], "left")
    found = [F.coalesce(total.over(inside), F.lit(0)) + F.coalesce(f"_{name}", F.lit(0)) if name != last else F.coalesce(total.over(inside), f"_{name}") for name, total in totals.items()]
    return both.select(*rows.columns, *[column.alias(name) for name, column in zip(totals, found, strict=True)])
