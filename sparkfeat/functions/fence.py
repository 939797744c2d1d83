"""Keeping expensive per-row work from being repeated by predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows, behind a node that filters are not pushed through.

    Catalyst pushes a filter below a projection by substituting the projected expressions into the
    predicate. When a predicate tests a column derived from parsed JSON, that copies the parse into the
    filter once per reference. Passing each row through a one-element ``inline`` keeps later filters above
    the projection, so every row is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
