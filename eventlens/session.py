"""Spark session configuration that the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_DEFAULTS = {
    # Keep window and session state off-heap.
    _STATE_STORE: _ROCKSDB,
    # Pre-aggregate so hot keys reach the state store as partial sessions instead of raw rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let adaptive query execution (AQE) also resize the partitions of cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached micro-batches are bounded and short-lived, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_ROCKSDB_DEFAULTS = {
    # Upload only the changelog on commit, and avoid a read before each write.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_DEFAULTS = {
    # On local disk, the default checkpoint file manager spawns a process for every rename, and
    # the file system already writes a checksum for every file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Let consecutive streaming queries reuse generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding the caller's settings."""
    set_config_defaults(spark, _DEFAULTS)
    if spark.conf.get(_STATE_STORE) == _ROCKSDB:
        set_config_defaults(spark, _ROCKSDB_DEFAULTS)
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        set_config_defaults(spark, {**_LOCAL_DEFAULTS, SHUFFLE_PARTITIONS: cores})
    return spark


def build_session(app_name: str = "eventlens") -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())


def set_config_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Set each config key in ``defaults`` that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
