"""Landed CSV lines: file verdicts and loads against a direct reading of the rules."""

import os

import duckdb
import pytest

from roaskit.plans import core, loads
from roaskit.sources import landing
from tests import landing_rules as ref
from tests.frames import _norm, assert_same_rows, rows_of_spark

LINES = "file_path string, line_no bigint, line string"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw_lines(tables_dir):
    return duckdb.sql(f"select file_path, line_no, line from '{tables_dir}/landing_lines.parquet'").fetchall()


def test_file_verdicts(spark, tables_dir, raw_lines):
    got = loads.landing_file_validation(spark, tables_dir)
    exp = [(p, v[0], v[1], v[2], v[3], v[2] == 0) for p, v in ref.verdicts(raw_lines).items()]
    rows = [tuple(_norm(c) for c in (r.file_path, r.feed, r.data_lines, r.bad_lines, r.first_bad_line, r.accepted)) for r in got.collect()]
    assert_same_rows(rows, exp)
    assert got.where("landing_date IS NULL").count() == 0


@pytest.mark.parametrize("feed,job", [("transactions", loads.load_transactions_csv), ("marketing", loads.load_marketing_csv)])
def test_loads_match(spark, tables_dir, raw_lines, feed, job):
    exp = [tuple(_norm(c) for c in r) for r in ref.loaded(raw_lines, feed)]
    assert_same_rows(rows_of_spark(job(spark, tables_dir)), exp)


def test_quoting_and_malformed_lines(spark):
    # Made-up landed files exercising quoting, empty fields and each malformed kind.
    good = "landing/transactions/dt=2026-07-01/a.csv"
    bad = "landing/transactions/dt=2026-07-02/b.csv"
    mk = "landing/marketing/dt=2026-07-03/c.csv"
    rows = [
        (good, 1, "﻿order_id,email,amount,date"),
        (good, 2, 'o1,"Mora, Ana"" <a@b.c>",12.50,2026-06-01'),
        (good, 3, 'o2,"",NaN, 2026-06-02 '),
        (good, 4, ""),
        (good, 5, "o3,x@y.z,-1e2,"),
        (bad, 1, "ORDER_ID,EMAIL,AMOUNT,DATE"),
        (bad, 2, "o4,x@y.z,abc,2026-06-01"),
        (bad, 3, '"o5,x@y.z,1,2026-06-01'),
        (bad, 4, ",x@y.z,1,2026-06-01"),
        (mk, 1, "campaign,spend,clicks,conv,day"),
        (mk, 2, "CAMP-1,10,12.5,1,2026-06-01"),
        (mk, 3, "CAMP-1;10;12;1;2026-06-01"),
        (mk, 4, "CAMP-1,10,99999999999999999999,1,2026-06-01"),
    ]
    df = spark.createDataFrame(rows, LINES)
    orders, rejected = landing.load_orders(df)
    got = sorted(tuple(_norm(v) for v in r) for r in orders.collect())
    assert got[0] == ("o1", 'Mora, Ana" <a@b.c>', 12.5, "2026-06-01", good, 2)
    assert got[1][:4] == ("o2", None, "NaN", " 2026-06-02 ")
    assert got[2][:4] == ("o3", "x@y.z", -100.0, None)
    assert len(got) == 3
    assert [(r.file_path, r.bad_lines, r.first_bad_line) for r in rejected.collect()] == [(bad, 3, 2)]
    verdicts = {r.file_path: (r.data_lines, r.bad_lines, r.first_bad_line) for r in landing.validate_files(df).collect()}
    assert verdicts[mk] == (3, 3, 2)
    assert verdicts[good] == (3, 0, None)


def test_header_only_file_loads_nothing(spark):
    df = spark.createDataFrame([("landing/marketing/dt=2026-07-01/h.csv", 1, "campaign_id,ad_spend,clicks,conversions,date")], LINES)
    rows, rejected = landing.load_marketing(df)
    assert rows.count() == 0 and rejected.count() == 0
    assert rows.columns == ["campaign_id", "ad_spend", "clicks", "conversions", "date", "source_file", "line_no"]


def test_refresh_twice_gives_same_gold(spark, tables_dir):
    first = rows_of_spark(loads.refresh_all_zones(spark, tables_dir))
    second = rows_of_spark(loads.refresh_all_zones(spark, tables_dir))
    assert_same_rows(first, second)


def test_export_round_trip(spark, tables_dir):
    assert_same_rows(rows_of_spark(loads.export_gold_csv(spark, tables_dir)), rows_of_spark(core.gold_rows(spark, tables_dir)))
