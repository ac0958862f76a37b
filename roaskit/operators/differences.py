"""The difference of two versions of a table, copies counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that occur more or less often in ``after``, with ``copies_before`` and ``copies_after``.

    Rows are equal as in a GROUP BY: null equals null, NaN equals NaN, and 0.0 equals -0.0.
    """
    def counted(rows: DataFrame, before: int) -> DataFrame:
        return rows.select("*", F.lit(before).cast("long").alias("copies_before"), F.lit(1 - before).cast("long").alias("copies_after"))

    both = counted(before, 1).unionByName(counted(after, 0))
    return both.groupBy(*before.columns).agg(
        F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"),
    ).where(F.col("copies_before") != F.col("copies_after"))
