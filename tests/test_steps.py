"""Single pipeline steps against DuckDB SQL, and properties of the draw-based steps."""

import os
import re

import pytest
from pyspark.sql import functions as F

from roaskit.plans import steps
from tests.frames import assert_matches_sql, duck

PAIRS = sorted(
    (name[:-4].lower(), getattr(steps, name))
    for name in dir(steps)
    if name.endswith("_SQL") and callable(getattr(steps, name[:-4].lower(), None))
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_step_matches_sql(spark, tables_dir, con, name, sql):
    assert_matches_sql(getattr(steps, name)(spark, tables_dir), con, sql)


def test_draw_steps(spark, tables_dir):
    u = steps.uniform_draw(spark, tables_dir).agg(F.min("u"), F.max("u"), F.avg("u"), F.count("u")).first()
    assert 0 <= u[0] and u[1] < 1 and abs(u[2] - 0.5) < 0.02
    emails = [r.email for r in steps.synthetic_email(spark, tables_dir).limit(50).collect()]
    assert all(re.fullmatch(r"user[0-9]+@example\.com", e) for e in emails)
    ids = steps.synthetic_uuid(spark, tables_dir).select("synthetic_id").limit(50).collect()
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-a[0-9a-f]{3}-[0-9a-f]{12}", r.synthetic_id) for r in ids)


def test_generators_scale_with_tables(spark, tables_dir):
    n = spark.read.parquet(f"{tables_dir}/transactions.parquet").count()
    assert steps.generate_transactions(spark, tables_dir).count() == n
    assert steps.generate_marketing(spark, tables_dir).count() > 0


def test_union_and_rounding(spark, tables_dir, con):
    landed = steps.round_money(spark, tables_dir)
    assert landed.where("abs(amount_cents - amount) > 0.005 AND NOT isnan(amount)").count() == 0
    total = con.sql("select count(*) from transactions").fetchall()[0][0] + landed.count()
    assert steps.union_all(spark, tables_dir).count() == total


def test_generators_on_empty_tables(spark, data_root, tmp_path):
    for name in ("transactions", "campaign_results"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert steps.generate_transactions(spark, str(tmp_path)).collect() == []
    assert steps.generate_marketing(spark, str(tmp_path)).collect() == []
