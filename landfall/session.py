"""A local Spark session with the settings the jobs are tuned for.

On a cluster, build the session with the cluster's own settings instead; the
jobs only read ``spark.checkpoint.dir`` from it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "landfall") -> SparkSession:
    """A ``local[cores]`` session: adaptive execution on, UI off.

    A cluster session should carry the same SQL settings.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Broadcast only what is measured: no broadcast from file-size estimates
        # at planning time; adaptive execution broadcasts a side whose shuffle
        # output it has measured below the threshold, and the jobs broadcast
        # dimensions whose row count they have checked.
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.sql.session.timeZone", "UTC")
        # Stream state (every cicid ever seen, every reading ever seen) can grow
        # past memory; RocksDB keeps it on local disk and checkpoints it.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
