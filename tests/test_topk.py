"""Top-k ranking without a global window."""

import datetime as dt

from roaskit.operators.topk import top_ranked


def test_orders_ties_nan_text_and_dates(spark):
    rows = [("b", 2.0, dt.date(2026, 1, 2)), ("a", 2.0, dt.date(2026, 1, 1)), ("c", float("nan"), dt.date(2026, 1, 3)),
            ("d", 5.0, dt.date(2026, 1, 1)), ("e", 5.0, dt.date(2026, 1, 9)), ("ab", -1.0, dt.date(2025, 1, 1))]
    df = spark.createDataFrame(rows, "k string, v double, d date")
    by_value = top_ranked(df, 5, [("v", True), ("k", False)], ["k", "v"]).collect()
    assert [(r.rank, r.k) for r in by_value] == [(1, "c"), (2, "d"), (3, "e"), (4, "a"), (5, "b")]
    by_date = top_ranked(df, 3, [("v", True), ("d", True)], ["k"]).collect()
    assert [r.k for r in by_date] == ["c", "e", "d"]
    by_text = top_ranked(df, 6, [("k", True)], ["k"]).collect()
    assert [r.k for r in by_text] == ["e", "d", "c", "b", "ab", "a"]
    assert top_ranked(df.where("false"), 3, [("v", True)], ["k"]).count() == 0
