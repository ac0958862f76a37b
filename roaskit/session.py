"""Session helpers: shared folders taken from the session, and a local builder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def warehouse_dir(spark: SparkSession) -> str:
    """The shared warehouse folder the session writes managed tables to."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    return path[len("file:"):] if path.startswith("file:") else path


def resolve_checkpoint_folder(configured: str | None, warehouse: str) -> str:
    """The checkpoint folder: the configured one, else ``_checkpoints`` under the warehouse."""
    return configured or os.path.join(warehouse, "_checkpoints")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``. Only when the session names none
    (as in local tests) is a folder under the warehouse used, which is shared
    storage on a cluster; it is registered with the SparkContext, since the
    setting itself cannot change while the application runs.
    """
    path = resolve_checkpoint_folder(spark.conf.get(CHECKPOINT_CONF, None), warehouse_dir(spark))
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's files."""
    return os.path.join(checkpoint_dir(spark), purpose, uuid.uuid4().hex)


def local_session(app: str = "roaskit", cores: int = 8, **conf: str) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster the session comes from the deployment; the jobs only read the
    warehouse and checkpoint folders from it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the cluster file system; empty if absent."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def move_entries(spark: SparkSession, source: str, target: str, names: list[str]) -> None:
    """Move files or folders from one folder of the cluster file system to another."""
    for name in names:
        old, fs = _fs_path(spark, os.path.join(source, name))
        new, _ = _fs_path(spark, os.path.join(target, name))
        fs.mkdirs(new.getParent())
        if not fs.rename(old, new):
            raise OSError(f"could not move {old} to {new}")


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in memory (spilling to disk) while the block runs, then release it.

    For inputs a job reads several times before it writes its results; lost
    blocks are recomputed from the lineage, so an executor loss is harmless.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
