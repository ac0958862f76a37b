"""Row numbers within groups that stay parallel when one group is huge.

``row_number()`` over a window needs each group in one task. That is fine
for ordinary groups, but a key holding a large share of all rows would be
sorted by a single task. Groups are therefore split by size:

* hot keys, those with more than ``hot_rows`` rows, are found in two steps:
  a row sample large enough that a key at the threshold is expected about a
  hundred times names the candidates, and the candidates are then counted
  exactly. The sample only chooses the plan; every row is numbered. The
  number of hot keys is at most rows / hot_rows and is checked before the set
  is broadcast;
* cold keys are numbered by the ordinary window;
* hot keys are range-partitioned on (key, sort order, random tie-break) over
  enough tasks that each holds about ``hot_rows`` rows, and sorted. Each row's
  position in its task plus the number of its key's rows in earlier tasks
  gives its row number. The per-task counts form a table of at most
  (tasks + hot keys) rows.

The hot rows are checkpointed after numbering so that positions are fixed
even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit.session import checkpoint_dir

HOT_ROWS_CONF = "spark.roaskit.hotKeyRows"
DEFAULT_HOT_ROWS = 2_000_000
MAX_BROADCAST_KEYS = 200_000
SAMPLE_ROWS = 1_000_000
EXPECTED_HITS = 100


def hot_keys(df: DataFrame, key: str, limit: int, seed: int = 17, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Keys with more than ``limit`` rows, with their exact row counts (``_n``).

    Candidates are keys whose estimated count in a row sample exceeds half the
    limit; the sampling fraction makes a key with ``limit`` rows appear about
    EXPECTED_HITS times, so missing one is vanishingly unlikely (and would only
    leave that key on the ordinary window). Candidates are at most
    2 x rows / limit and are counted exactly.
    """
    def counts_of(keys: DataFrame) -> DataFrame:
        """Row count per key."""
        return keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))

    n = df.count()
    if n <= limit:
        return counts_of(df.select(key)).where(F.lit(False))
    fraction = min(1.0, max(sample_rows / n, EXPECTED_HITS / limit))
    keys = df.select(key)
    if fraction < 1.0:
        sampled = keys.sample(False, fraction, seed).groupBy(key).agg(F.count(F.lit(1)).alias("_s"))
        candidates = sampled.where(F.col("_s") / fraction > limit / 2).select(key)
        if candidates.count() <= MAX_BROADCAST_KEYS:
            candidates = F.broadcast(candidates)
        keys = keys.join(candidates, key, "left_semi")
    return counts_of(keys).where(F.col("_n") > limit)


def number_rows(df: DataFrame, key: str, order: list[Column], name: str = "row_num",
                hot_rows: int | None = None, seed: int = 17, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within ``key`` in ``order`` (ties in any order)."""
    spark = df.sparkSession
    limit = int(hot_rows or spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
    hot = hot_keys(df, key, limit, seed, sample_rows)
    stats = hot.agg(F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("rows")).first()
    window = Window.partitionBy(key).orderBy(*order)
    if not stats["keys"]:
        return df.withColumn(name, F.row_number().over(window))
    hot_set = hot.select(key)
    if stats["keys"] <= MAX_BROADCAST_KEYS:
        hot_set = F.broadcast(hot_set)
    cold = df.join(hot_set, key, "left_anti").withColumn(name, F.row_number().over(window))
    tasks = max(1, -(-int(stats["rows"]) // limit))
    tie = F.rand(seed).alias("_tie")
    hot_rows_df = df.join(hot_set, key, "left_semi").withColumn("_tie", tie)
    sort = [F.col(key).asc(), *order, F.col("_tie").asc()]
    checkpoint_dir(spark)
    placed = (
        hot_rows_df.repartitionByRange(tasks, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    segments = placed.groupBy("_task", key).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_len"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_offset", F.coalesce(F.sum("_len").over(before), F.lit(0))).select(
        "_task", key, "_first", "_offset")
    # A task's range holds whole runs of keys, so there are at most tasks + hot keys segments.
    if tasks + stats["keys"] <= MAX_BROADCAST_KEYS:
        segments = F.broadcast(segments)
    numbered = placed.join(segments, ["_task", key])
    hot_numbered = numbered.withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    ).drop("_task", "_pos", "_first", "_offset", "_tie")
    return cold.unionByName(hot_numbered.select(*cold.columns))
