"""Top-k reports ranked without a global window.

The k rows are found by a distributed top-k (each task keeps its best k, one
merge), then gathered into one sorted array of at most k entries and exploded
with their positions, which are the ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from roaskit.functions.ordering import descending_text_key


def _ascending_key(df: DataFrame, name: str, descending: bool) -> list[Column]:
    """Sort keys whose ascending order is the wanted order of ``name`` (non-null values)."""
    c = F.col(name)
    if not descending:
        return [c]
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        # NaN sorts above every number, so it comes first when descending.
        return [F.when(F.isnan(c.cast("double")), 0).otherwise(1), -c]
    if isinstance(dtype, DateType):
        return [-F.unix_date(c)]
    if isinstance(dtype, StringType):
        return [descending_text_key(c)]
    raise TypeError(f"cannot rank descending on {dtype}")


def top_ranked(df: DataFrame, n: int, order: list[tuple[str, bool]], columns: list[str]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` ((column, descending) pairs) with ``rank`` 1..n.

    Order columns must be non-null.
    """
    sort = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    top = df.orderBy(*sort).limit(n)
    keys = [k for c, d in order for k in _ascending_key(df, c, d)]
    entry = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(c) for c in columns])
    gathered = top.agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    exploded = gathered.select(F.posexplode("_rows").alias("_pos", "_row"))
    return exploded.select((F.col("_pos") + 1).cast("int").alias("rank"), *[F.col(f"_row.{c}").alias(c) for c in columns])
