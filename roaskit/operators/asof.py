"""As-of joins: what events had already happened when a row did.

Rows and events are sorted together by key and time in one pass over many tasks.
Within a task a window keeps the running value of each key; what a key's events came
to in earlier tasks is then added. A key with very many rows fills several tasks,
and nothing is paired row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit.session import checkpoint_dir


def add(a: Column, b: Column) -> Column:
    """a + b, where a null counts as nothing."""
    return F.coalesce(a + b, a, b)


def as_of(rows: DataFrame, events: DataFrame, key: str, time: str, value: str,
          total: Callable[[Column], Column] = F.sum, join: Callable[[Column, Column], Column] = add) -> DataFrame:
    """``rows`` with ``value``: the total over all ``events`` (key, time, value) of the same key up to the row's time.

    Events at the same moment count; a null key has none, and without events the
    value is null. ``total`` aggregates values and ``join`` puts two totals together:
    F.sum and ``add``, or F.max and F.greatest. Every row stays, copies included.
    """
    checkpoint_dir(rows.sparkSession)
    happened = events.where(F.col(key).isNotNull()).groupBy(key, time).agg(total(F.col(value)).alias(value))
    both = happened.withColumn("_row", F.lit(False)).unionByName(rows.withColumn("_row", F.lit(True)), allowMissingColumns=True)
    order = [key, time, "_row"]
    placed = (
        both.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order, "_tie")
        .withColumn("_task", F.spark_partition_id()).checkpoint()
    )
    in_task = Window.partitionBy("_task", key).orderBy(time, "_row").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_key").orderBy("_of_task").rowsBetween(Window.unboundedPreceding, -1)
    # a task holds whole runs of keys but for its first and last, so few keys have totals in several tasks
    earlier = placed.groupBy(F.col(key).alias("_key"), F.col("_task").alias("_of_task")).agg(total(F.col(value)).alias("_total")).select(
        "_key", "_of_task", total(F.col("_total")).over(before).alias("_earlier")).where(F.col("_earlier").isNotNull())
    running = placed.withColumn("_running", total(F.col(value)).over(in_task)).where("_row")
    joined = running.join(earlier, (F.col("_task") == F.col("_of_task")) & (F.col(key) == F.col("_key")), "left")
    return joined.select(*rows.columns, join(F.col("_running"), F.col("_earlier")).alias(value))
