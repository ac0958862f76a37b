"""Linear model of daily ROAS on spend, clicks and conversions.

Ordinary least squares with an intercept, no regularization and unscaled
features, fitted with MLlib's normal-equation solver: the Gram matrix is
aggregated across the cluster and the small system is solved once. Rows with
a null label or feature are not used. Scoring is a plain column expression,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("total_spend", "total_clicks", "total_conversions")
LABEL = "ROAS"
MIN_ROWS = len(FEATURES) + 1


@dataclass(frozen=True)
class RoasModel:
    """Fitted coefficients of the ROAS model and the number of rows they were fitted on, if known."""

    intercept: float
    coefficients: tuple[float, ...]
    training_rows: int | None = None
    features: tuple[str, ...] = FEATURES

    def terms(self) -> list[tuple[str, float]]:
        """(term, coefficient) pairs, intercept first."""
        return [("intercept", self.intercept)] + list(zip(self.features, self.coefficients))

    def predict(self) -> Column:
        """intercept + sum(b_i * x_i); null when any feature is null."""
        expr = F.lit(self.intercept)
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(name).cast("double")
        return expr


def complete_rows(gold: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows whose label and features are all non-null: the rows the model trains and scores on."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return gold.where(cond)


def _check_rank(rows: DataFrame, features) -> int:
    """Row count; fail on fewer than len(features)+1 rows or collinear features."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            if j >= i:
                aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c{i}{j}"))
    stats = rows.agg(*aggs).first()
    n = int(stats["n"])
    if n < len(features) + 1:
        raise ValueError(f"the ROAS model needs at least {len(features) + 1} complete rows, found {n}")
    k = len(features)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = stats[f"c{i}{j}"] or 0.0
    scale = np.sqrt(np.clip(np.diag(cov), 0, None))
    if np.any(scale == 0):
        raise ValueError("the ROAS model features are collinear: a feature is constant")
    corr = cov / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < k:
        raise ValueError("the ROAS model features are collinear")
    return n


def fit(gold: DataFrame, features=FEATURES, label: str = LABEL) -> tuple[RoasModel, LinearRegressionModel]:
    """Fit the model on the complete rows of ``gold``."""
    rows = complete_rows(gold, features, label)
    n = _check_rank(rows, features)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(
        rows.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double"))
    )
    lr = LinearRegression(featuresCol="_x", labelCol=label, fitIntercept=True, regParam=0.0,
                          elasticNetParam=0.0, standardization=False, solver="normal")
    mllib = lr.fit(assembled)
    model = RoasModel(float(mllib.intercept), tuple(float(c) for c in mllib.coefficients), n, tuple(features))
    return model, mllib


def load(folder: str) -> RoasModel:
    """The model saved in ``folder``, ready for scoring."""
    saved = LinearRegressionModel.load(folder)
    return RoasModel(float(saved.intercept), tuple(float(c) for c in saved.coefficients))


def coefficients(spark: SparkSession, model: RoasModel) -> DataFrame:
    """One row per term (intercept, then each feature) with its coefficient and the training row count."""
    return spark.createDataFrame(
        [(t, float(c), model.training_rows) for t, c in model.terms()],
        "term string, coefficient double, training_rows bigint",
    )


def evaluate(model: RoasModel, rows: DataFrame, label: str = LABEL) -> DataFrame:
    """rows, r2, rmse, mae of the model over ``rows`` (complete rows)."""
    scored = rows.select(F.col(label).alias("y"), model.predict().alias("p")).select(
        "y", (F.col("y") - F.col("p")).alias("r"))
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("r") * F.col("r")).alias("ssr"),
        F.var_pop("y").alias("var_y"),
        F.avg(F.abs("r")).alias("mae"),
    )
    sst = F.col("var_y") * F.col("rows")
    return stats.select(
        "rows",
        F.when(sst > 0, F.lit(1.0) - F.try_divide(F.col("ssr"), sst)).alias("r2"),
        F.sqrt(F.try_divide(F.col("ssr"), F.col("rows"))).alias("rmse"),
        "mae",
    )


def predict(model: RoasModel, gold: DataFrame, label: str = LABEL) -> DataFrame:
    """date, actual ROAS, predicted_ROAS and residual for every gold row."""
    return gold.select("date", label, model.predict().alias("predicted_ROAS")).select(
        "date", label, "predicted_ROAS", (F.col(label) - F.col("predicted_ROAS")).alias("residual"))
