"""Session helpers: shared work folders and reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this is a distributed file system path.  The library never
    falls back to a machine-local temporary folder: a job that needs scratch
    space fails with a clear message when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root, unique to this call."""
    return f"{shared_root(spark)}/featloom/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(fresh_dir(spark, "checkpoint"))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used where later steps depend on partition assignments or row positions
    that must not change if an executor is lost and a task recomputed.  The
    data is persisted while the checkpoint is written, so writing the
    checkpoint files does not compute it a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


# Session settings for large clusters.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and broadcasts join sides
# only once their measured size is small; the RocksDB state store keeps
# streaming state off the JVM heap.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_conf(spark: SparkSession, conf: dict[str, str] | None = None) -> None:
    """Set runtime SQL settings (by default :data:`LARGE_CLUSTER_CONF`)."""
    for k, v in (conf or LARGE_CLUSTER_CONF).items():
        spark.conf.set(k, v)


# Prefix of a data location naming a catalog database instead of a folder.
CATALOG_PREFIX = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data location.

    ``data_dir`` is a folder holding ``<name>.parquet``, or
    ``catalog:<database>`` to read the catalog table ``<database>.<name>``
    (whose partitions and statistics the catalog then supplies).
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(table_path(data_dir, name))
