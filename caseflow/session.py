"""A SparkSession configured for the caseflow jobs.

The settings that matter at scale:

* Adaptive query execution, with partition coalescing and skew-join splitting, so batch
  plans adapt shuffle sizes at run time.
* The RocksDB state store for streaming aggregations: state (dates x provinces, the item
  catalogue) lives on local disk with changelog checkpoints instead of executor heap.
* ``spark.sql.shuffle.partitions`` fixes the number of state partitions of every stateful
  query when its checkpoint is first created; choose it for the largest expected state.
* ``spark.checkpoint.dir`` must name shared storage on a cluster; the streaming plans keep
  their checkpoints and tables under it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_settings(shuffle_partitions: int, rocksdb_state: bool = True) -> dict[str, str]:
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    return settings


def build_session(
    app_name: str = "caseflow",
    master: str | None = None,
    shuffle_partitions: int = 2000,
    checkpoint_dir: str | None = None,
    rocksdb_state: bool = True,
) -> SparkSession:
    """Get or create a session with the settings above.

    ``checkpoint_dir`` is used only when the cluster has not set ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in session_settings(shuffle_partitions, rocksdb_state).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
