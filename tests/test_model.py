"""The ROAS regression: exact recovery, agreement with least squares, failures."""

import os

import numpy as np
import pytest

from roaskit.operators import model as roas
from roaskit.plans import core, modeling
from tests.frames import duck

GOLD = "total_spend double, total_clicks bigint, total_conversions bigint, ROAS double"
# Made-up rows lying exactly on ROAS = 2.5 - 0.01 spend + 0.02 clicks + 0.5 conversions.
EXACT = [(100.0, 50, 1, 3.0), (200.0, 50, 1, 2.0), (100.0, 150, 1, 5.0), (100.0, 50, 3, 4.0), (300.0, 250, 5, 7.0), (400.0, 100, 2, 1.5)]


def test_recovers_known_coefficients(spark):
    m, _ = roas.fit(spark.createDataFrame(EXACT, GOLD))
    assert m.intercept == pytest.approx(2.5, abs=1e-9)
    assert m.coefficients == pytest.approx((-0.01, 0.02, 0.5), abs=1e-9)
    r = roas.evaluate(m, spark.createDataFrame(EXACT, GOLD)).first()
    assert r.r2 == pytest.approx(1.0, abs=1e-12) and r.rmse == pytest.approx(0.0, abs=1e-9)


def test_too_few_rows_fail(spark):
    with pytest.raises(ValueError):
        roas.fit(spark.createDataFrame(EXACT[:3], GOLD))


def test_collinear_features_fail(spark):
    rows = [(float(s), 2 * s, 1 + i % 2, 1.0 + i) for i, s in enumerate(range(10, 80, 10))]
    with pytest.raises(ValueError):
        roas.fit(spark.createDataFrame(rows, GOLD))


def test_matches_least_squares_on_gold(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    g = duck(d).sql(f"SELECT * FROM ({core.GOLD_DAILY_SQL}) WHERE ROAS IS NOT NULL AND total_spend IS NOT NULL "
                    "AND total_clicks IS NOT NULL AND total_conversions IS NOT NULL").df()
    x = np.column_stack([np.ones(len(g)), g.total_spend, g.total_clicks, g.total_conversions])
    beta = np.linalg.lstsq(x, g.ROAS.values, rcond=None)[0]
    fit = {r.term: (r.coefficient, r.training_rows) for r in modeling.roas_model_fit(spark, d).collect()}
    got = [fit[t][0] for t in ("intercept", "total_spend", "total_clicks", "total_conversions")]
    assert np.allclose(got, beta, rtol=1e-7, atol=1e-12)
    assert fit["intercept"][1] == len(g)
    res = g.ROAS.values - x @ beta
    ev = modeling.roas_model_evaluate(spark, d).first()
    assert ev.rows == len(g)
    assert ev.r2 == pytest.approx(1 - (res ** 2).sum() / ((g.ROAS - g.ROAS.mean()) ** 2).sum(), rel=1e-7)
    assert ev.mae == pytest.approx(np.abs(res).mean(), rel=1e-7)
    pred = modeling.roas_model_predict(spark, d)
    assert pred.count() == duck(d).sql(f"SELECT count(*) FROM ({core.GOLD_DAILY_SQL})").fetchall()[0][0]
    hold = {r.split: r for r in modeling.roas_model_holdout(spark, d).collect()}
    assert hold["train"].rows + hold["test"].rows == len(g)


def test_holdout_matches_least_squares(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    g = duck(d).sql(f"SELECT * FROM ({core.GOLD_DAILY_SQL}) WHERE ROAS IS NOT NULL AND total_spend IS NOT NULL "
                    "AND total_clicks IS NOT NULL AND total_conversions IS NOT NULL").df()
    train = g[g.date < np.datetime64("2026-01-01")]
    test = g[g.date >= np.datetime64("2026-01-01")]

    def design(df):
        return np.column_stack([np.ones(len(df)), df.total_spend, df.total_clicks, df.total_conversions])

    beta = np.linalg.lstsq(design(train), train.ROAS.values, rcond=None)[0]
    rows = {r.split: r for r in modeling.roas_model_holdout(spark, d).collect()}
    for split, df in (("train", train), ("test", test)):
        res = df.ROAS.values - design(df) @ beta
        assert rows[split].rows == len(df)
        assert rows[split].rmse == pytest.approx(np.sqrt((res ** 2).mean()), rel=1e-7)
        assert rows[split].r2 == pytest.approx(1 - (res ** 2).sum() / ((df.ROAS - df.ROAS.mean()) ** 2).sum(), rel=1e-6)
    got = [rows["train"].intercept, rows["train"].b_spend, rows["train"].b_clicks, rows["train"].b_conversions]
    assert np.allclose(got, beta, rtol=1e-7, atol=1e-12)
