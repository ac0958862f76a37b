"""What happens after the first delivery: late, grown and corrected files, and rewritten tables. All rows are made up."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from roaskit import schemas
from roaskit.functions import csvtext, dates
from roaskit.plans import incremental, synthetic
from roaskit.sources import tables
from roaskit.streaming.batches import per_trigger_options


def test_stream_reads_files_with_an_old_modification_time(spark, tmp_path):
    source = tmp_path / "in"
    for k in range(2):
        part = tmp_path / f"part{k}"
        spark.range(10).coalesce(1).write.parquet(str(part))
        source.mkdir(exist_ok=True)
        name = next(p for p in part.iterdir() if p.name.startswith("part-"))
        shutil.copy(name, source / f"{k}.parquet")
        os.utime(source / f"{k}.parquet", (1_700_000_000 - k * 864_000,) * 2)
    stream = spark.readStream.schema("id long").options(**per_trigger_options(1)).parquet(str(source))
    query = stream.writeStream.format("memory").queryName("late_files").option(
        "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("late_files").count() == 20


def _landing(spark, folder, files):
    lines = [(f"landing/marketing/{name}", i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    spark.createDataFrame(lines, schemas.LANDING_LINES).write.mode("overwrite").parquet(tables.table_path(folder, "landing_lines"))


def test_campaign_rows_count_once_after_growth_and_correction(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], schemas.CAMPAIGN_RESULTS).write.parquet(tables.table_path(folder, "campaign_results"))
    head, row = "campaign_id,ad_spend,clicks,conversions,date", "CAMP-1,2.5,3,1,2026-07-01"
    for files, rows in (
        ({"a.csv": [head, row]}, 1), ({"a.csv": [head, row], "b.csv": [head, row, row]}, 3),
        ({"a.csv": [head, row], "b.csv": [head, row, "broken"]}, 1), ({"a.csv": [head, row], "b.csv": [head, row]}, 2),
    ):
        _landing(spark, folder, files)
        for _ in range(2):
            assert incremental.append_incoming_marketing(spark, folder).count() == rows


@pytest.mark.parametrize("job", [synthetic.sample_orders, synthetic.inject_order_defects, synthetic.inject_duplicate_rows])
def test_draws_do_not_depend_on_the_files(spark, data_root, tmp_path, job):
    raw = tables.read_transactions(spark, os.path.join(data_root, "sf0.001"))
    raw.repartition(3).write.parquet(tables.table_path(str(tmp_path), "transactions"))
    first, again = job(spark, os.path.join(data_root, "sf0.001")), job(spark, str(tmp_path))
    assert first.count() == again.count() and first.exceptAll(again).count() == 0


def test_lines_with_very_many_quotes_and_dates_with_line_breaks(spark):
    line = "a," + '""' * 100_000 + ",b"
    row = spark.createDataFrame([(line, "2026-01-05\n")], "line string, day string").select(
        F.size(csvtext.split_fields(F.col("line"))).alias("n"), dates.is_standard_date_text("day").alias("ok")).first()
    assert tuple(row) == (3, False)
