"""Combining aggregates of different grains without a cartesian product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side as one row.

    Each input is a global aggregate with its own columns.  They are stacked
    with ``unionByName`` (missing columns become null) and folded by one more
    aggregate that keeps each column's only non-null value.  This needs no
    join, so no cartesian product appears in the plan.
    """
    names = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
