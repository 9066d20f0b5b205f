"""Expressions that compare two texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def common_prefix_length(a: Column, b: Column) -> Column:
    """Code points that ``a`` and ``b`` have in common from their start.

    The length is put together from powers of two, largest first: a power is
    added when the next so many characters are equal. That takes 31 comparisons
    at most, whatever the length. NULL if either text is.
    """
    shorter = F.least(F.length(a), F.length(b))

    def add(done: Column, power: Column) -> Column:
        equal = F.substring(a, done + 1, power) == F.substring(b, done + 1, power)
        return F.when(power > shorter - done, done).when(equal, done + power).otherwise(done)

    powers = F.array(*(F.lit(1 << k) for k in range(30, -1, -1)))
    return F.when(shorter.isNotNull(), F.aggregate(powers, F.lit(0), add))
