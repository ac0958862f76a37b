"""Exactly-once batch folders for ``foreachBatch`` sinks.

A micro-batch writes to ``<root>/batch_id=<n>/attempt=<uuid>``; Spark's
``_SUCCESS`` marker makes the attempt committed. A batch that already has a
committed attempt is not written again, so replaying it after a restart adds
nothing, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roaskit.session import list_dir


def per_trigger_options(files_per_batch: int | None) -> dict[str, str]:
    """File-source options: all new files per trigger unless a limit is given.

    By default Spark passes over files a week older than the newest one it has
    seen; a late delivery must count however old it is.
    """
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    return {"maxFileAge": "36500d", **limit}


def _committed(spark: SparkSession, batch_dir: str) -> str | None:
    for attempt in sorted(list_dir(spark, batch_dir)):
        if "_SUCCESS" in list_dir(spark, os.path.join(batch_dir, attempt)):
            return os.path.join(batch_dir, attempt)
    return None


def write_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch's rows unless that batch is already committed."""
    spark = df.sparkSession
    batch_dir = os.path.join(root, f"batch_id={batch_id:012d}")
    if _committed(spark, batch_dir):
        return False
    df.write.mode("errorifexists").parquet(os.path.join(batch_dir, f"attempt={uuid.uuid4().hex}"))
    return True


def batch_of(path: str) -> int:
    """The batch id in the path of a committed batch."""
    return int(path.split("batch_id=")[1].split("/")[0])


def committed_paths(spark: SparkSession, root: str, after: int = -1) -> list[str]:
    """Folders of the committed batches under ``root`` with ids above ``after``, in batch order."""
    names = sorted(n for n in list_dir(spark, root) if n.startswith("batch_id=") and batch_of(n) > after)
    return [path for n in names if (path := _committed(spark, os.path.join(root, n)))]


def newest_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed batch (below batch ``before``), or None. Looks no further back than needed."""
    for name in sorted(list_dir(spark, root), reverse=True):
        if name.startswith("batch_id=") and (before is None or batch_of(name) < before):
            if path := _committed(spark, os.path.join(root, name)):
                return path
    return None


def newest_snapshot(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows of the newest committed batch (below batch ``before``); no rows if there is none."""
    path = newest_path(spark, root, before)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, root: str, schema: StructType, after: int = -1) -> DataFrame:
    """The committed batches above ``after`` in one scan, with a ``batch_id`` column taken from the path."""
    paths = committed_paths(spark, root, after)
    if not paths:
        return spark.createDataFrame([], StructType(schema.fields)).withColumn("batch_id", F.lit(0).cast("long"))
    scan = spark.read.schema(schema).parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("long")
    return scan.select(*schema.fieldNames(), batch.alias("batch_id"))
