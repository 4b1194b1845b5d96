"""Spark session settings and shared storage locations.

Jobs never pick machine-local scratch space: intermediate tables, stream
checkpoints and staged outputs go under the folder named by the
session's ``spark.checkpoint.dir`` (a shared file system on a cluster).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: ANSI arithmetic (overflow fails the job),
# UTC timestamps, adaptive execution for skewed keys and small shuffles, and
# small batches for Python workers, which hold several copies of each.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's semantics depend on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ludex")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Call-site capture for every Column call costs milliseconds of
        # driver time per expression; plans here are built from many.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None and not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from the session; a job cannot run without it, because a
    machine-local fallback would not survive the loss of an executor.
    """
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root

