"""Splits into train and test rows of an exact size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfeat.session import scratch

BITS = 16  # of a hash that each step looks at: up to 65,536 counts reach the driver


def _draw(seed: int, key: str) -> Column:
    """A number from 0 to 2^63 - 1 that depends on the seed and the key alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)


def smallest(values: DataFrame, count: int) -> int:
    """The greatest of the ``count`` smallest ``values`` (one column, 0 to 2^63 - 1), or a number up to the next one.

    Each step counts the values in 65,536 ranges, keeps the range in which the count is reached and looks closer there, so
    that nothing is sorted. It ends once a range is needed as a whole; 63 bits take four steps at most.
    """
    value = F.col(values.columns[0])
    low, bits, left = 0, 63, count
    while count > 0:
        now = max(0, bits - BITS)
        inside = values.where((value >= low) & (value <= low + (1 << bits) - 1))
        counts = inside.groupBy(F.shiftright(value - low, now).alias("range")).count().collect()
        for place, found in sorted(map(tuple, counts)):
            if found >= left:
                break
            left -= found
        if found == left or now == 0:
            return low + ((place + 1) << now) - 1
        low, bits = low + (place << now), now
    return -1


def exact_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2, key: str = "sample_id") -> DataFrame:
    """Add ``split``: exactly the share ``test_fraction`` of the rows, rounded up, is 'test' and the rest 'train'.

    The rows with the smallest hashes of seed and key are taken, so the split doesn't depend on partitioning or row order.
    ``key`` must tell rows apart: rows that share a key share a side, and the size is then exact only up to them.
    """
    with scratch(df.sparkSession, "split") as hold:
        draws = hold(df.select(_draw(seed, key).alias("draw")))
        bound = smallest(draws, ceil(round(test_fraction * draws.count(), 9)))
    return df.withColumn("split", F.when(_draw(seed, key) <= F.lit(bound), "test").otherwise("train"))
