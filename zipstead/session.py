"""Session settings for running the jobs.

The jobs never change session settings themselves; these are the settings
they are written for.  ``CLUSTER_CONF`` suits large inputs on many
executors; :func:`local_session` is for a single machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones,
    # and turn joins into broadcasts once a side's real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Start wide; adaptive execution coalesces what is not needed.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Keys and stamps are read and written in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (one entry per ZIP-year or tracker period) kept on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(app: str = "zipstead", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session sized for one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in CLUSTER_CONF.items():
        builder = builder.config(k, v)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
