"""Stream sources, and sinks that each micro-batch appends to.

Extracts arrive as Parquet files in a landing folder, named after their
extract (``goods_receipt*.parquet``), either single files or folders of part
files.  A stream reads them with the declared schema, in file arrival order.

Spark hands a micro-batch to ``foreachBatch`` at least once, with the same number
each time.  Sinks only append, and every row carries that number; what a batch
writes does not depend on earlier tries.  So readers, which take the newest row of
each key, see each batch once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procura.sources import schemas

# Order ids in one folder of an order snapshot.
ORDER_RANGE = 1_000_000


def stream_extract(spark: SparkSession, landing_folder: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the ``name`` extract's files arriving in ``landing_folder``."""
    reader = spark.readStream.schema(schemas.EXTRACTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_folder.rstrip('/')}/{name}*.parquet")


def touched_values(batch: DataFrame, column: Column) -> list:
    """The values of ``column`` in a micro-batch: months or ranges of ids, a few at most."""
    return [row["value"] for row in batch.select(column.alias("value")).distinct().collect()]


def order_snapshot(orders: DataFrame, root: str) -> Callable[[DataFrame], DataFrame]:
    """Write ``orders`` (one row per ``po_id``) once, split by ranges of order ids.

    Returns a function that gives the stored rows of the ranges that a
    micro-batch touches, so that a batch neither prepares nor reads all orders.
    """
    place = F.floor(F.col("po_id") / ORDER_RANGE).cast("long")
    placed = orders.withColumn("order_range", place)
    folder = f"{root.rstrip('/')}/orders/{uuid.uuid4().hex}"
    placed.repartition("order_range").write.partitionBy("order_range").parquet(folder)

    def near(batch: DataFrame) -> DataFrame:
        touched = [row["place"] for row in batch.select(place.alias("place")).distinct().collect()]
        stored = batch.sparkSession.read.schema(placed.schema).parquet(folder)
        return stored.filter(F.col("order_range").isin(touched)).drop("order_range")

    return near


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
