"""Physical plans: pushdown, pruning, top-1 before the shuffle, no Python in batch jobs."""

import os

import pytest

from roaskit.plans import audits, core, reports


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_partition_sizes(df) -> list[int]:
    """Number of partition expressions of every window operator in the physical plan."""
    sizes = []

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            walk(node.inputPlan())
            return
        if name == "WindowExec":
            sizes.append(node.partitionSpec().size())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return sizes


def test_window_check_sees_both_kinds(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    unpartitioned = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    partitioned = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert window_partition_sizes(unpartitioned) == [0]
    assert window_partition_sizes(partitioned) == [1]


def test_dedup_limits_before_shuffle(spark, tables_dir):
    p = plan(core.dedup_latest_orders(spark, tables_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_gold_prunes_columns_and_has_no_python(spark, tables_dir):
    p = plan(core.gold_rows(spark, tables_dir))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "campaign_id" not in p.split("campaign_results.parquet")[-1].split("ReadSchema")[-1].split("\n")[0]


def test_cutoff_filter_reaches_scan(spark, tables_dir):
    p = plan(audits.gold_as_of_cutoff(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at" in p


@pytest.mark.parametrize("job", [reports.weekly_roas, reports.customer_monthly_cohorts, reports.campaign_spend_share,
                                 audits.order_duplicate_report, audits.raw_load_audit])
def test_no_python_in_reports(spark, tables_dir, job):
    p = plan(job(spark, tables_dir))
    assert "PythonUDF" not in p and "EvalPython" not in p


@pytest.mark.parametrize("job", [reports.top_campaigns_by_spend, reports.top_customers_by_revenue, reports.top_days_by_roas,
                                 reports.cumulative_revenue_spend, reports.campaign_spend_share, core.rank_order_rows])
def test_no_window_without_partition_key(spark, tables_dir, job):
    specs = window_partition_sizes(job(spark, tables_dir))
    assert all(n > 0 for n in specs), specs


def test_spelling_variants_hold_each_row_once(spark, tables_dir):
    assert "Expand" not in plan(audits.email_spelling_variants(spark, tables_dir))
