"""Sketches of customers, the reorder scores and the seasonal ROAS model against plain calculations."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from roaskit.plans import core, modeling, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def orders(spark, tables_dir):
    return [r for r in core.staging_rows(spark, tables_dir).collect() if r.transaction_date]


def test_active_customers_are_close_to_exact(spark, tables_dir, orders):
    of_day = defaultdict(list)
    for r in orders:
        of_day[r.transaction_date].append(r.customer_email)
    found = reports.active_customers_30d_approx(spark, tables_dir).collect()
    assert len(found) == (max(of_day) - min(of_day)).days + 1 == len({r.date for r in found})
    for r in found:
        emails = [e for k in range(30) for e in of_day.get(r.date - timedelta(days=k), [])]
        assert r.orders == len(emails)
        assert r.active_customers == pytest.approx(len(set(emails)), rel=0.07, abs=2)


def _chance(scores, labels) -> float:
    """The chance that a random 1 has a higher score than a random 0, ties counting half."""
    ranks = {s: np.mean(np.flatnonzero(np.sort(scores) == s)) for s in set(scores)}
    places = np.array([ranks[s] for s in scores])
    ones = labels.sum()
    return (places[labels == 1].sum() - ones * (ones - 1) / 2) / (ones * (len(labels) - ones))


def test_reorder_scores_rank_customers(spark, tables_dir, orders):
    cutoff = max(r.transaction_date for r in orders) - timedelta(days=30)
    known = Counter(r.customer_email for r in orders if r.transaction_date <= cutoff)
    again = {r.customer_email for r in orders if r.transaction_date > cutoff}
    rows = modeling.customer_reorder_scores(spark, tables_dir).collect()
    assert {r.customer_email: r.reordered for r in rows} == {c: int(c in again) for c in known} and len(rows) == len(known)
    scores, labels = np.array([r.score for r in rows]), np.array([r.reordered for r in rows])
    assert np.isfinite(scores).all()
    assert _chance(np.round(scores, 9), labels) > _chance(np.array([known[r.customer_email] for r in rows]), labels) - 0.02


def test_seasonal_model_is_least_squares(spark, tables_dir):
    gold = [r for r in core.gold_rows(spark, tables_dir).collect() if None not in (r.ROAS, r.total_spend, r.total_clicks, r.total_conversions)]
    design = np.array([[r.total_spend, r.total_clicks, r.total_conversions, *(r.date.weekday() == k for k in range(7)),
                        *(r.date.month == k for k in range(1, 13))] for r in gold], dtype=float)
    design /= np.linalg.norm(design, axis=0).clip(1e-9)
    roas = np.array([r.ROAS for r in gold])
    fitted = dict(zip([r.date for r in gold], design @ np.linalg.lstsq(design, roas, rcond=None)[0]))
    rows = modeling.roas_model_seasonal(spark, tables_dir).collect()
    assert {r.date: r.seasonal_ROAS for r in rows} == pytest.approx(fitted, rel=1e-7)
    base = {r.date: r.predicted_ROAS for r in modeling.roas_model_predict(spark, tables_dir).collect()}
    assert all(r.base_ROAS == pytest.approx(base[r.date]) for r in rows)
