"""The ROAS model with an effect for each day of the week and each calendar month.

Least squares from sums of products over the rows, which Spark adds up; only their
small table is solved on the driver. Effects that the rows can't tell apart share
their part, which leaves the fitted values as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit.operators.model import FEATURES, LABEL


@dataclass(frozen=True)
class SeasonalModel:
    """Coefficients by term: the features, ``weekday_1`` (Sunday) to ``weekday_7`` and ``month_1`` to ``month_12``."""

    coefficients: dict[str, float]

    def predict(self) -> Column:
        """The fitted value of a gold row."""
        return sum((value * F.lit(self.coefficients[name]) for name, value in terms().items()), F.lit(0.0))


def terms() -> dict[str, Column]:
    """The model's terms over gold rows."""
    weekdays = {f"weekday_{k}": (F.dayofweek("date") == k).cast("double") for k in range(1, 8)}
    months = {f"month_{k}": (F.month("date") == k).cast("double") for k in range(1, 13)}
    return {name: F.col(name).cast("double") for name in FEATURES} | weekdays | months


def fit(rows: DataFrame) -> SeasonalModel:
    """Fit on complete gold rows."""
    names = [*terms(), LABEL]
    values = rows.select(F.array(*terms().values(), F.col(LABEL).cast("double")).alias("x"))
    pairs = values.select("x", F.posexplode("x").alias("i", "a")).select("i", "a", F.posexplode("x").alias("j", "b"))
    products = np.zeros((len(names), len(names)))
    for r in pairs.groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("s")).collect():
        products[r["i"], r["j"]] = r["s"]
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1.0))[:-1]
    left = products[:-1, :-1] / np.outer(scale, scale)
    found = np.linalg.pinv(left, rcond=1e-12, hermitian=True) @ (products[:-1, -1] / scale) / scale
    return SeasonalModel(dict(zip(names, found.tolist(), strict=False)))


def save(spark: SparkSession, model: SeasonalModel, folder: str) -> None:
    """Save a model's coefficients for later scoring."""
    spark.createDataFrame(list(model.coefficients.items()), "term string, coefficient double").coalesce(1).write.parquet(folder)


def load(spark: SparkSession, folder: str) -> SeasonalModel:
    """The model saved in ``folder``."""
    return SeasonalModel({r["term"]: r["coefficient"] for r in spark.read.parquet(folder).collect()})
