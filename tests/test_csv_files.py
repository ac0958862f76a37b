"""Landed CSV files on storage: reading by position, failing loads, full refresh."""

import datetime as dt
import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from roaskit.plans import loads
from roaskit.sources import csv_files
from roaskit.sources.zones import Zones
from tests.test_golden import CAMPAIGNS, ORDERS


def _write(folder: str, name: str, header: str, rows) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")
    return path


@pytest.fixture(scope="module")
def folder():
    return tempfile.mkdtemp(prefix="roaskit-csv-")


def test_refresh_from_files_matches_golden(spark, folder):
    tx = _write(folder, "tx.csv", "id,mail,amt,day", ORDERS)
    mk = _write(folder, "mk.csv", "a,b,c,d,e", CAMPAIGNS)
    gold = loads.refresh_from_csv(spark, tx, mk).orderBy("date", ascending=False)
    assert [r.date for r in gold.collect()] == [dt.date(2026, 1, 6), dt.date(2026, 1, 3), dt.date(2026, 1, 2), dt.date(2026, 1, 1)]
    again = loads.refresh_from_csv(spark, tx, mk)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, gold.collect()))


def test_quoted_fields_read_back(spark, folder):
    path = os.path.join(folder, "q.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('order_id,email,amount,date\nX,"a""b,c",1.5,2026-01-01\nY,"",,\n')
    rows = sorted(map(tuple, csv_files.read_transactions_csv(spark, path).collect()))
    assert rows == [("X", 'a"b,c', 1.5, "2026-01-01"), ("Y", None, None, None)]


@pytest.mark.parametrize("line", ["Z,z@x.y,abc,2026-01-01", ",z@x.y,1.0,2026-01-01"])
def test_bad_load_fails_and_keeps_previous(spark, folder, line):
    zones = Zones(spark, prefix="csvload")
    good = _write(folder, "good.csv", "h1,h2,h3,h4", ORDERS[:2])
    loads.load_table(csv_files.read_transactions_csv(spark, good), ("raw", "t"), zones)
    bad = _write(folder, f"bad{abs(hash(line))}.csv", "h1,h2,h3,h4", [tuple(line.split(","))])
    with pytest.raises((PySparkException, Py4JJavaError)):
        loads.load_table(csv_files.read_transactions_csv(spark, bad), ("raw", "t"), zones)
    assert zones.read("raw", "t").count() == 2


def test_export_then_read_back(spark, folder):
    gold = spark.createDataFrame([(dt.date(2026, 1, 2), 0.1 + 0.2, 3, None, 5, None, 1e-7, float("inf"))],
                                 "date date, total_revenue double, total_orders bigint, total_spend double, total_clicks bigint, "
                                 "total_conversions bigint, ROAS double, CPA double")
    back = loads.export_gold(spark, gold, os.path.join(folder, "export"))
    assert back.collect() == gold.collect()
    loads.export_gold(spark, gold, os.path.join(folder, "export"))
    assert csv_files.read_csv(spark, os.path.join(folder, "export"), gold.schema).count() == 1


def test_exported_text_survives_line_breaks(spark, folder):
    rows = spark.createDataFrame([("a\nb\r\n", 1), ("c\\n\\\\", 2), (None, 3), ('"q", x', 4)], "customer_email string, n int")
    csv_files.export_csv(rows, os.path.join(folder, "breaks"))
    back = csv_files.read_export(spark, os.path.join(folder, "breaks"), rows.schema)
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)
