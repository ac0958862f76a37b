"""Random samples of an exact size, without sorting the table.

Every row draws a number from a seeded hash of its values, and the rows with the
smallest draws form the sample. The draw up to which rows are taken is found from
counts: the range of draws is split into equal parts, the part holding the last
wanted row is split again, and so on until one value is left.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.session import scratch_path

#: Copies of one row that a task writes out at a time, and the bits by which each step narrows the draws.
COPIES_A_TASK, STEP_BITS = 1_000_000, 16


def counted_copies(rows: DataFrame) -> DataFrame:
    """The distinct rows with ``_hash``, a hash of their values, and ``_copies``, how often each occurs.

    Rows are equal as in a GROUP BY: null equals null, NaN equals NaN, and a negative zero becomes zero.
    """
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_hash", F.xxhash64(*rows.columns))


def each_copy(counted: DataFrame) -> DataFrame:
    """One row per copy with its number ``_copy`` from 1; rows with very many copies are spread over tasks."""
    few = counted.where(F.col("_copies") <= COPIES_A_TASK).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    starts = F.sequence(F.lit(1).cast("long"), F.col("_copies"), F.lit(COPIES_A_TASK).cast("long"))
    many = counted.where(F.col("_copies") > COPIES_A_TASK).withColumn("_start", F.explode(starts)).repartition("_hash", "_start")
    last = F.least(F.col("_copies"), F.col("_start") + COPIES_A_TASK - 1)
    return few.unionByName(many.withColumn("_copy", F.explode(F.sequence("_start", last))).drop("_start"))


def smallest_draws(draws: DataFrame, size: int, bits: int = 63) -> tuple[int, int]:
    """(cut, more): all rows with a ``draw`` below ``cut`` and ``more`` of those at it are the ``size`` smallest.

    Draws are whole numbers of ``bits`` bits. At most 2 ** STEP_BITS counts a step reach the driver.
    """
    low, more = 0, size
    while bits:
        step = min(STEP_BITS, bits)
        bits -= step
        part = F.shiftright(F.col("draw") - low, bits)
        counts = sorted(tuple(r) for r in draws.where((part >= 0) & (part < 1 << step)).groupBy(part.alias("part")).count().collect())
        before = itertools.accumulate((n for _, n in counts), initial=0)
        # the last part that starts before all wanted rows are taken
        chosen, taken = max(((p, b) for (p, _), b in zip(counts, before, strict=False) if b < more), default=(0, 0))
        low, more = low + (chosen << bits), more - taken
    return low, more


def exact_sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``fraction`` of the rows, rounded to a whole number (halves to even), every set of that size equally likely.

    Copies are rows of their own. The sample depends on the rows and the seed only,
    not on files or partitions. The distinct rows are kept in the shared checkpoint
    folder, and finding the cut reads only their hashes.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "sample")
    # as text, which gives the same number back, a negative zero stays one
    doubles = [name for name, kind in rows.dtypes if kind == "double"]
    rows = rows.withColumns({name: F.col(name).cast("string") for name in doubles})
    counted_copies(rows).write.parquet(path)
    counted = spark.read.parquet(path)
    size = round(fraction * (counted.agg(F.sum("_copies")).first()[0] or 0))

    def drawn(table: DataFrame) -> DataFrame:
        draw: Column = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("exact sample"), "_hash", "_copy"), 1)
        return each_copy(table).withColumn("draw", draw)

    def restored(sample: DataFrame) -> DataFrame:
        return sample.select(*rows.columns).withColumns({name: F.col(name).cast("double") for name in doubles})

    if size == 0:
        return restored(rows.limit(0))
    cut, more = smallest_draws(drawn(counted.select("_hash", "_copies")), size)
    sure = drawn(counted).where(F.col("draw") < cut).select(*rows.columns)
    # nearly always a single row: others only if two rows draw the same 63 bits
    last = drawn(counted).where(F.col("draw") == cut).orderBy(*rows.columns, "_copy").limit(more)
    return restored(sure.unionByName(last.select(*rows.columns)))
