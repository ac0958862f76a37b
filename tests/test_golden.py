"""Hand-checked orders and campaign rows with their expected staging and gold rows."""

import datetime as dt

import pytest

from roaskit.operators import cleaning, daily

# Made-up order rows covering copies, revisions, refunds and each validation rule.
ORDERS = [
    ("A", "Ana@Example.COM", 100.0, "2026-01-01"),
    ("A", "Ana@Example.COM", 100.0, "2026-01-01"),
    ("B", "bo@example.com", 10.0, "2026-01-01"),
    ("B", "bo@example.com", 60.0, "2026-01-02"),
    ("C", "cy@example.com", 30.0, "2026-01-01"),
    ("C", "cy@example.com", -30.0, "2026-01-02"),
    ("D", None, 20.0, "2026-01-01"),
    ("E", "no-at-sign.example", 20.0, "2026-01-01"),
    ("F", "fi@example.com", 0.0, "2026-01-01"),
    ("G", "gu@example.com", None, "2026-01-01"),
    ("H", "@", 50.0, "2026-01-01"),
    ("I", "io@example.com", 70.0, None),
    ("J", "jo@example.com", 5.0, None),
    ("J", "jo@example.com", 40.0, "2026-01-03"),
    ("K", "ka@example.com", 80.0, "2026-01-04"),
    ("L", "lu@example.com", 90.0, "2026-01-06"),
]

CAMPAIGNS = [
    ("CAMP-100", 20.0, 40, 2, "2026-01-01"),
    ("CAMP-200", 30.0, 60, 3, "2026-01-01"),
    ("CAMP-100", 0.0, 0, 0, "2026-01-02"),
    ("CAMP-300", None, 10, None, "2026-01-03"),
    ("CAMP-300", 25.0, 50, 1, "2026-01-05"),
    ("CAMP-400", 15.0, 30, 1, "2026-01-06"),
    ("CAMP-400", 15.0, 30, 1, "2026-01-06"),
    ("CAMP-500", 99.0, 99, 9, None),
]

D = dt.date


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, "order_id string, customer_email string, amount double, transaction_date string")


@pytest.fixture(scope="module")
def campaigns(spark):
    return spark.createDataFrame(CAMPAIGNS, "campaign_id string, ad_spend double, clicks bigint, conversions bigint, date string")


def test_staging(orders):
    got = sorted(tuple(r) for r in cleaning.clean_transactions(orders).collect())
    assert got == [
        ("A", "ana@example.com", 100.0, D(2026, 1, 1)),
        ("B", "bo@example.com", 60.0, D(2026, 1, 2)),
        ("H", "@", 50.0, D(2026, 1, 1)),
        ("I", "io@example.com", 70.0, None),
        ("J", "jo@example.com", 40.0, D(2026, 1, 3)),
        ("K", "ka@example.com", 80.0, D(2026, 1, 4)),
        ("L", "lu@example.com", 90.0, D(2026, 1, 6)),
    ]


def test_gold_newest_first(orders, campaigns):
    gold = daily.gold_daily(cleaning.clean_transactions(orders), campaigns).orderBy("date", ascending=False)
    assert [tuple(r) for r in gold.collect()] == [
        (D(2026, 1, 6), 90.0, 1, 30.0, 60, 2, 3.0, 30.0),
        (D(2026, 1, 3), 40.0, 1, None, 10, None, None, None),
        (D(2026, 1, 2), 60.0, 1, 0.0, 0, 0, None, 0.0),
        (D(2026, 1, 1), 150.0, 2, 50.0, 100, 5, 3.0, 25.0),
    ]


def test_scheduled_gold_is_dashboard_without_cpa(orders, campaigns):
    staging = cleaning.clean_transactions(orders)
    with_cpa = daily.gold_daily(staging, campaigns).drop("CPA")
    without = daily.gold_daily(staging, campaigns, include_cpa=False)
    assert sorted(map(tuple, with_cpa.collect())) == sorted(map(tuple, without.collect()))


def test_quarantine_accounts_for_every_row(orders):
    rejected = cleaning.quarantine_orders(orders)
    staging = cleaning.clean_transactions(orders)
    assert rejected.count() == orders.count() - staging.count()
    reasons = {r.order_id: r.reason for r in rejected.where("reason <> 'superseded'").collect()}
    assert reasons == {"C": "bad_amount", "D": "bad_email", "E": "bad_email", "F": "bad_amount", "G": "bad_amount"}
