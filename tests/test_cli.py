"""The command-line runner finds every job and runs one."""

import os

from roaskit import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"roas_cpa_daily", "refresh_all_zones", "load_transactions_csv", "roas_model_fit", "publish_zone_versions"} <= names


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "weekly")
    assert cli.main(["weekly_roas", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
