"""Session helpers: a tuned local session and the shared staging folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package: AQE sizes shuffles at run time
# and splits skewed join partitions, and all date logic is in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "newsloom") -> SparkSession:
    """A local session with the recommended settings (tests and small runs)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Staging tables, snapshots, stream checkpoints and ``DataFrame.checkpoint``
    data live under it, so that any executor can reach them and a lost
    executor loses nothing. When the session names none, a local session uses
    a folder under its SQL warehouse; on a cluster that is an error, since
    executors could not see each other's files there.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        value = f"{warehouse.rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/newsloom/{name}-{uuid.uuid4().hex[:12]}"
