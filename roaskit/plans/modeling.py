"""Jobs of the ROAS regression over the gold daily table."""

from __future__ import annotations

import os
import time
from datetime import timedelta
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit.operators import model as roas
from roaskit.operators import reorder, seasonal
from roaskit.plans.core import gold_rows, staging_rows
from roaskit.plans.incremental import incremental_gold_refresh
from roaskit.session import checkpoint_dir, persisted, warehouse_dir
from roaskit.sources.zones import Zones

PREDICTIONS = ("gold", "roas_predictions")
REFRESHED_SCORES = ("gold", "refreshed_roas_scores")
SEASONAL_FIT = ("gold", "roas_model_comparison")
HOLDOUT_START = "2026-01-01"


def new_model_folder(spark: SparkSession, kind: str = "roas") -> str:
    """A new version folder for a fitted model of this kind, in the shared warehouse."""
    return os.path.join(warehouse_dir(spark), "models", kind, f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")


def fit_and_save(spark: SparkSession, gold: DataFrame) -> tuple[roas.RoasModel, str]:
    """Fit on gold and save the MLlib model for later scoring; returns the model and its new version folder."""
    model, mllib = roas.fit(gold)
    folder = new_model_folder(spark)
    mllib.write().save(folder)
    return model, folder


def roas_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the ROAS model fitted on the complete gold rows."""
    with persisted(gold_rows(spark, tables_dir)) as gold:
        return roas.coefficients(spark, fit_and_save(spark, gold)[0])


def roas_model_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R squared, RMSE and MAE of the model on its training rows."""
    checkpoint_dir(spark)
    gold = gold_rows(spark, tables_dir).checkpoint()
    model, _ = roas.fit(gold)
    return roas.evaluate(model, roas.complete_rows(gold))


def roas_model_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every gold date; write the predictions next to gold."""
    checkpoint_dir(spark)
    gold = gold_rows(spark, tables_dir).checkpoint()
    model, _ = roas.fit(gold)
    return Zones(spark).replace(roas.predict(model, gold), *PREDICTIONS)


def score_refreshed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score gold with the landed files merged, by the model saved before they arrived; write the scores next to gold."""
    with persisted(gold_rows(spark, tables_dir)) as gold:
        _, folder = fit_and_save(spark, gold)
    scores = roas.predict(roas.load(folder), incremental_gold_refresh(spark, tables_dir))
    return Zones(spark).replace(scores.drop("residual"), *REFRESHED_SCORES)


def roas_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on gold days before 2026 and measure fit and error on 2026 days."""
    checkpoint_dir(spark)
    # One row per day: checkpointed so fitting and scoring both splits read it once.
    complete = roas.complete_rows(gold_rows(spark, tables_dir)).checkpoint(eager=True)
    split_day = F.lit(HOLDOUT_START).cast("date")
    train = complete.where(F.col("date") < split_day)
    test = complete.where(F.col("date") >= split_day)
    model, _ = roas.fit(train)
    parts = [roas.evaluate(model, rows).select(F.lit(name).alias("split"), "rows", "r2", "rmse")
             for name, rows in (("train", train), ("test", test))]
    b = model.coefficients
    return parts[0].unionByName(parts[1]).select(
        "split", "rows", "r2", "rmse",
        F.lit(model.intercept).alias("intercept"), F.lit(b[0]).alias("b_spend"),
        F.lit(b[1]).alias("b_clicks"), F.lit(b[2]).alias("b_conversions"),
    )


def roas_model_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and fit of the ROAS model before and after the landed files refreshed gold; saves the new model."""
    checkpoint_dir(spark)
    before, after = gold_rows(spark, tables_dir).checkpoint(), incremental_gold_refresh(spark, tables_dir)
    models = roas.fit(before)[0], fit_and_save(spark, after)[0]
    r2 = [roas.evaluate(model, roas.complete_rows(gold)).first()["r2"] for model, gold in zip(models, (before, after), strict=True)]
    rows = [(term, old, new, *(m.training_rows for m in models), *r2)
            for (term, old), (_, new) in zip(*(m.terms() for m in models), strict=True)]
    return spark.createDataFrame(rows, (
        "term string, coefficient_before double, coefficient_after double, rows_before bigint, rows_after bigint, r2_before double, r2_after double"))


def roas_model_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted ROAS per training date without and with seasonal effects; saves the seasonal model and both models' R squared."""
    checkpoint_dir(spark)
    rows = roas.complete_rows(gold_rows(spark, tables_dir)).checkpoint()
    base, _ = roas.fit(rows)
    model = seasonal.fit(rows)
    seasonal.save(spark, model, new_model_folder(spark, "roas_seasonal"))
    fits = [roas.evaluate(m, rows).select(F.lit(name).alias("model"), "rows", "r2") for name, m in (("base", base), ("seasonal", model))]
    Zones(spark).replace(fits[0].unionByName(fits[1]), *SEASONAL_FIT)
    return rows.select("date", "ROAS", base.predict().alias("base_ROAS"), model.predict().alias("seasonal_ROAS"))


def customer_reorder_scores(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """How likely each customer is to order again within 30 days of the cutoff, 30 days before the latest order; saves the model."""
    checkpoint_dir(spark)
    staging = staging_rows(spark, tables_dir).where(F.col("transaction_date").isNotNull()).select("customer_email", "transaction_date").checkpoint()
    latest = staging.agg(F.max("transaction_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "customer_email string, reordered int, score double")
    cutoffs = {"now": latest - timedelta(days=days), "earlier": latest - timedelta(days=2 * days)}
    history = reorder.customer_history(staging, cutoffs, days).checkpoint()
    model = reorder.fit(history, "earlier")
    if model is not None:
        model.write().save(new_model_folder(spark, "reorder"))
    return reorder.scores(history, "now", model)
