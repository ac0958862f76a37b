"""Latest row per order.

Raw orders can hold many rows per order_id: exact copies, re-sent rows and
revisions. The latest row is the first in ``latest_first_order``.

``dedup_latest`` keeps it with ``row_number() == 1`` over a window on
order_id. Spark plans this as a partial top-1 before the shuffle and a final
one after it, so each map task sends at most one row per order: an order with
a huge number of rows (a hot key) never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit.functions.ordering import latest_first_order, latest_rank_key
from roaskit.operators.numbering import number_rows

ORDER_COLUMNS = ["order_id", "customer_email", "amount", "transaction_date"]


def _latest_window(key: str):
    return Window.partitionBy(key).orderBy(*latest_first_order())


def rank_rows(raw: DataFrame, key: str = "order_id", columns: list[str] | None = None,
              hot_rows: int | None = None) -> DataFrame:
    """Number every raw row within its key from latest (1) to oldest.

    Rows equal on the three sort columns take their numbers in any order.
    Keys with very many rows are numbered across many tasks (see
    ``operators.numbering``).
    """
    cols = columns or ORDER_COLUMNS
    return number_rows(raw.select(*cols), key, latest_first_order(), "row_num", hot_rows)


def dedup_latest(raw: DataFrame, key: str = "order_id", columns: list[str] | None = None) -> DataFrame:
    """Keep one whole row per key, the latest, before any validation."""
    cols = columns or ORDER_COLUMNS
    return (
        raw.select(*cols)
        .withColumn("_rn", F.row_number().over(_latest_window(key)))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def order_changes(latest: DataFrame, new_rows: DataFrame, unchanged: bool = False) -> DataFrame:
    """order_id, before, after: the latest raw row of each order with new rows, without and with them.

    ``latest`` has one row per order. ``before`` is null for orders not seen yet. With
    ``unchanged``, the orders without new rows are returned too.

    The stored rows are shuffled once and streamed past the new ones, so they are neither
    sorted nor kept in memory, however many there are.
    """
    def side(name: str) -> tuple[Column, Column]:
        return (F.struct(*(F.col(f"{name}.{c}") for c in ORDER_COLUMNS)),
                latest_rank_key(f"{name}.transaction_date", f"{name}.amount", f"{name}.customer_email"))

    (old_row, old_rank), (new_row, new_rank) = side("stored"), side("landed")
    stored, landed = (rows.select(*ORDER_COLUMNS, F.lit(True).alias("there")) for rows in (latest, dedup_latest(new_rows)))
    both = stored.alias("stored").join(
        landed.alias("landed").hint("shuffle_hash"), F.col("stored.order_id") == F.col("landed.order_id"), "full" if unchanged else "right")
    known, new = F.col("stored.there").isNotNull(), F.col("landed.there").isNotNull()
    return both.select(
        F.coalesce("landed.order_id", "stored.order_id").alias("order_id"), F.when(known, old_row).alias("before"),
        F.when(~new, old_row).when(known & (old_rank >= new_rank), old_row).otherwise(new_row).alias("after"))
