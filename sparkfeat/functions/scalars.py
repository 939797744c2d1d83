"""Reading one-row results as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row DataFrame (a global aggregate, a fitted model) as a scalar expression.

    The subqueries run once per query; Catalyst merges those that read the same plan. An empty
    DataFrame gives nulls, more than one row is an error.
    """
    return {c: one_row.select(c).scalar() for c in one_row.columns}


def scalar_struct(one_row: DataFrame) -> Column:
    """The single row of ``one_row`` as one struct-valued scalar; null when there is no row."""
    return one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
