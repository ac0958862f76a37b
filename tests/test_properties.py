"""Properties of the staging rules on generated rows, against a brute-force reading."""

import datetime as dt
import functools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roaskit.operators import cleaning, synthetic

SCHEMA = "order_id string, customer_email string, amount double, transaction_date string"

# Generated rows: few order ids (so orders repeat), emails with and without '@',
# special amounts and date spellings that tie, pad and space differently.
rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "A"]),
        st.sampled_from([None, "x@y.z", "X@Y.Z", "no-at", "@", " q@r.s", "É@x.y"]),
        st.sampled_from([None, float("nan"), 0.0, -5.0, 5.0, 12.5, 12.5000001]),
        st.sampled_from([None, "2026-01-05", "2026-1-5", " 2026-01-05 ", "2026-01-20", "2025-12-31"]),
    ),
    max_size=14,
)


def _cmp(r1, r2):
    """-1 when r1 ranks before r2 in the latest-first order."""
    _, e1, a1, d1 = r1
    _, e2, a2, d2 = r2
    if d1 != d2:
        if d1 is None or d2 is None:
            return 1 if d1 is None else -1
        return -1 if d1 > d2 else 1
    if a1 is not None or a2 is not None:
        if a1 is None or a2 is None:
            return 1 if a1 is None else -1
        n1, n2 = math.isnan(a1), math.isnan(a2)
        if n1 != n2:
            return -1 if n1 else 1
        if not n1 and a1 != a2:
            return -1 if a1 > a2 else 1
    if e1 != e2:
        if e1 is None or e2 is None:
            return 1 if e1 is None else -1
        return -1 if e1 < e2 else 1
    return 0


def brute_force(raw):
    out = set()
    for key in {r[0] for r in raw}:
        latest = sorted((r for r in raw if r[0] == key), key=functools.cmp_to_key(_cmp))[0]
        _, email, amount, date = latest
        if amount is None or math.isnan(amount) or amount <= 0 or email is None or "@" not in email:
            continue
        parsed = None if date is None else dt.date(*map(int, date.strip().split("-")))
        out.add((key, email.lower(), amount, parsed))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows)
def test_staging_matches_brute_force(spark, raw):
    df = spark.createDataFrame(raw, SCHEMA)
    got = [tuple(r) for r in cleaning.clean_transactions(df).collect()]
    assert len(got) == len({r[0] for r in got})
    assert set(got) == brute_force(raw)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows)
def test_exact_copies_change_nothing(spark, raw):
    df = spark.createDataFrame(raw, SCHEMA)
    doubled = synthetic.inject_duplicates(df, 0.5, seed=11)
    assert sorted(map(tuple, cleaning.clean_transactions(doubled).collect()), key=repr) == sorted(
        map(tuple, cleaning.clean_transactions(df).collect()), key=repr)


# Generated landed lines: fields drawn from quoted and unquoted pieces, commas
# inside quotes, doubled quotes, stray quotes and number spellings.
FIELD = st.sampled_from(['', 'a', 'x@y.z', '"a,b"', '"a""b"', '""', '"', ' 1', '1.5', '-2e3', 'NaN', 'Infinity',
                         'abc', '12', '-7', '12.5', '+3', '99999999999999999999', '2026-1-5', 'a"b'])
LINE = st.lists(FIELD, min_size=1, max_size=6).map(",".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order_lines=st.lists(LINE, max_size=5), marketing_lines=st.lists(LINE, max_size=5))
def test_landing_matches_line_rules(spark, order_lines, marketing_lines):
    from roaskit.sources import landing
    from tests import landing_rules
    from tests.frames import _norm, assert_same_rows

    rows = [("landing/transactions/dt=2026-07-01/o.csv", 1, "h")]
    rows += [("landing/transactions/dt=2026-07-01/o.csv", i + 2, t) for i, t in enumerate(order_lines)]
    rows += [("landing/marketing/dt=2026-07-02/m.csv", 1, "h")]
    rows += [("landing/marketing/dt=2026-07-02/m.csv", i + 2, t) for i, t in enumerate(marketing_lines)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    expected = landing_rules.verdicts(rows)
    got = {r.file_path: (r.feed, r.data_lines, r.bad_lines, r.first_bad_line) for r in landing.validate_files(df).collect()}
    assert got == expected
    for feed, load in (("transactions", landing.load_orders), ("marketing", landing.load_marketing)):
        loaded, _ = load(df)
        assert_same_rows([tuple(_norm(v) for v in r) for r in loaded.collect()],
                         [tuple(_norm(v) for v in r) for r in landing_rules.loaded(rows, feed)])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows)
def test_stream_ranking_agrees_with_batch_dedup(spark, raw):
    """The streams keep the greatest ranking key of an order; the batch jobs sort its rows."""
    from pyspark.sql import functions as F

    from roaskit.functions.ordering import latest_rank_key
    from roaskit.operators import dedup

    df = spark.createDataFrame(raw, SCHEMA)
    greatest = df.groupBy("order_id").agg(F.max(F.struct(latest_rank_key().alias("k"), *df.columns[1:])).alias("m")).select(
        "order_id", *(f"m.{c}" for c in df.columns[1:]))

    def norm(rows):
        return {tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rows.collect()}

    assert norm(greatest) == norm(dedup.dedup_latest(df).select(*df.columns))
