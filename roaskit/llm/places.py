"""Running totals along a sorted table, without one task seeing all of it."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_earlier_tasks(placed: DataFrame, amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows whose ``task`` is lower.

    ``placed`` must be written or checkpointed already. One number a task passes
    through the driver.
    """
    totals = sorted(tuple(r) for r in placed.groupBy("task").agg(F.sum(amount).cast("long")).collect())
    before = itertools.accumulate((total for _, total in totals), initial=0)
    table = placed.sparkSession.createDataFrame(
        [(task, start) for (task, _), start in zip(totals, before, strict=False)], f"task int, {name} long")
    return placed.join(F.broadcast(table), "task")
