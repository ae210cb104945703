"""Stratified random samples of a fixed size per stratum.

Each row gets a pseudo-random key, a 64-bit hash of its id and the seed, so
the same seed picks the same rows on any cluster layout.  The sample of a
stratum is its ``k`` rows with the smallest keys: every subset of size ``k``
is equally likely.  ``row_number() <= k`` over a window partitioned by the
stratum lets Spark keep only the first ``k`` rows per stratum inside every
map task before the shuffle (a window group limit), so even a stratum with
a third of all rows sends at most ``k`` rows per task to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, strata: list[str], k: int, seed: int, id_col: str) -> DataFrame:
    """min(k, stratum size) rows of every stratum, chosen at random by ``seed``."""
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    w = Window.partitionBy(*strata).orderBy(key, F.col(id_col))
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= k).drop("_pick")
