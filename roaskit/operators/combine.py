"""Combine one-row summaries into a single row without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_row(*summaries: DataFrame) -> DataFrame:
    """Place the columns of several one-row summaries side by side.

    Each summary is widened with nulls for the other columns, the summaries are
    appended, and one aggregate takes each column's only non-null value.
    """
    names: list[str] = []
    types = {}
    for s in summaries:
        for f in s.schema.fields:
            names.append(f.name)
            types[f.name] = f.dataType
    widened = [
        s.select(*[F.col(n) if n in s.columns else F.lit(None).cast(types[n]).alias(n) for n in names])
        for s in summaries
    ]
    stacked = reduce(DataFrame.unionByName, widened)
    return stacked.agg(*[F.max(n).alias(n) for n in names])
