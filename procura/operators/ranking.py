"""Gap-free global numbering without funnelling rows through one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task.  Here the rows are range-partitioned on the sort keys instead (Spark
samples the keys to pick balanced split points, so a hot value of the first
key is split by the later keys), sorted within each partition, and tagged
with ``monotonically_increasing_id``, whose upper bits are the partition
index and lower bits the position inside the partition.  Counting rows per
partition gives a table with one row per partition; a running sum over it
yields each partition's offset, and offset + position is the global number.

The tagged rows are checkpointed before they are counted.  Split points are
sampled, so a second evaluation could place rows elsewhere; counts and numbers
have to come from the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.session import shared_folder

_POSITION_BITS = 33


def _placed(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` in order, with each row's partition ``_part`` and its place ``_pos`` there."""
    shared_folder(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    ).drop("_mid").checkpoint()


def _with_offset(placed: DataFrame, size: Column) -> DataFrame:
    """``placed`` with ``_offset``: the sum of ``size``, an aggregate, over all earlier partitions."""
    sizes = placed.groupBy("_part").agg(size.alias("_size"))
    # One row per partition, so this window and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part")


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based position under ``order`` over all rows.

    ``order`` should be a total order (add a unique key last); equal sort
    keys are numbered in an arbitrary but consistent order.
    """
    numbered = _with_offset(_placed(df, order, partitions), F.count(F.lit(1)))
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_part", "_pos", "_offset")


def global_total_before(df: DataFrame, order: list[Column], amount: str, name: str = "before",
                        partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = sum of ``amount`` over all rows ahead under ``order``; 0 for the first."""
    ahead = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    summed = _with_offset(_placed(df, order, partitions), F.sum(amount))
    total = F.col("_offset") + F.coalesce(F.sum(amount).over(ahead), F.lit(0))
    return summed.withColumn(name, total).drop("_part", "_pos", "_offset")
