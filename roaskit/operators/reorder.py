"""How likely each customer is to order again soon, learnt from earlier orders.

The model looks back twice: it learns from who ordered in the last ``days`` before
the cutoff, given what was known before them, and scores with what is known at the
cutoff. Orders after the cutoff only say who did reorder.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["orders", "recent_orders", "recency", "tenure"]


def customer_history(staging: DataFrame, cutoffs: dict[str, date], days: int = 30) -> DataFrame:
    """customer_email and, for each named cutoff, the features up to it and whether an order follows within ``days``."""
    day, measures = F.col("transaction_date"), []
    for name, cutoff in cutoffs.items():
        known = day <= F.lit(cutoff)
        recent = known & (day > F.lit(cutoff - timedelta(days=3 * days)))
        follows = ~known & (day <= F.lit(cutoff + timedelta(days=days)))
        age = F.datediff(F.lit(cutoff), day)
        measures.append(F.struct(
            F.log1p(F.sum(known.cast("long"))).alias("orders"), F.log1p(F.sum(recent.cast("long"))).alias("recent_orders"),
            F.log1p(F.min(F.when(known, age))).alias("recency"), F.log1p(F.max(F.when(known, age))).alias("tenure"),
            F.max(follows.cast("int")).alias("reordered")).alias(name))
    return staging.groupBy("customer_email").agg(*measures)


def _rows(history: DataFrame, cutoff: str) -> DataFrame:
    return history.select("customer_email", f"{cutoff}.*").where(F.col("orders") > 0)


def fit(history: DataFrame, cutoff: str) -> LogisticRegressionModel | None:
    """A logistic model of who reordered after the named cutoff; None if all customers did or none."""
    rows = _rows(history, cutoff)
    if rows.agg(F.count_distinct("reordered")).first()[0] < 2:
        return None
    return LogisticRegression(featuresCol="x", labelCol="reordered", regParam=1e-4).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="x").transform(rows))


def scores(history: DataFrame, cutoff: str, model: LogisticRegressionModel | None) -> DataFrame:
    """customer_email, reordered and score (log-odds; the number of orders without a model) at the named cutoff."""
    score: Column = F.col("orders")
    if model is not None:
        score = sum((F.lit(float(b)) * F.col(name) for name, b in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return _rows(history, cutoff).select("customer_email", "reordered", score.alias("score"))
