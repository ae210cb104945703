"""Result tables that only ever grow, written with Spark's own writers.

Jobs add rows and never replace or remove any.  A full build writes a folder of
its own for each run.  A table that is kept current gets the changed rows again,
stamped with the run or micro-batch that wrote them, and readers take the newest
row of each key.  So a job can stop anywhere and run again: rows that it wrote
twice are equal, and rows of a run that never finished are passed over.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS = "run long, marks map<string,string>"


def new_run() -> int:
    """A number for a run, above those of all earlier runs."""
    return time.time_ns()


def write_run(df: DataFrame, folder: str, *split_by: str) -> DataFrame:
    """Write ``df`` to a folder of its own below ``folder`` and return what it now holds."""
    path = f"{folder.rstrip('/')}/run={new_run()}"
    df.write.partitionBy(*split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_rows(df: DataFrame, folder: str, split_by: str | None = None) -> None:
    """Append ``df`` to the table in ``folder``, with files of even size for each value of ``split_by``."""
    if split_by:
        df.hint("rebalance", split_by).write.mode("append").partitionBy(split_by).parquet(folder)
    else:
        df.write.mode("append").parquet(folder)


def read_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the table in ``folder``; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest(rows: DataFrame, key: str, stamp: str) -> DataFrame:
    """The row of each ``key`` with the highest ``stamp``, without the stamp."""
    kept = [c for c in rows.columns if c != stamp]
    return rows.groupBy(key).agg(F.max_by(F.struct(*kept), stamp).alias("row")).select("row.*")


def finish_run(spark: SparkSession, folder: str, run: int, marks: dict[str, str]) -> None:
    """Note that all rows of ``run`` are written, and how far it has read its sources."""
    add_rows(spark.createDataFrame([(run, marks)], MARKS).coalesce(1), folder)


def finished_runs(spark: SparkSession, folder: str) -> dict[int, dict[str, str]]:
    """The marks of all finished runs, oldest first; one small row for each run."""
    return {row["run"]: row["marks"] for row in read_table(spark, folder, MARKS).orderBy("run").collect()}
