"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library is written against.  Adaptive execution
# sizes shuffle partitions from runtime statistics, turns joins whose measured
# side is small into broadcast joins, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "procura",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stream state and written tables there, since it is
    reachable from every executor.  When the setting is absent, the session's
    warehouse folder (the shared home of managed tables) is used instead; on a
    cluster it must not be a folder of one machine.
    ``DataFrame.checkpoint`` is pointed at the same place.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/procura_work"
        on_one_machine = folder.startswith(("file:", "/")) and not folder.startswith("//")
        if on_one_machine and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder.rstrip('/')}/checkpoints")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of ``purpose``."""
    return f"{shared_folder(spark)}/procura/{purpose}/{uuid.uuid4().hex}"
