"""Zone tables: versioned replacement and write-once loads."""

import pytest
from pyspark.sql import functions as F

from roaskit.sources.zones import Zones


def test_replace_moves_the_view_and_keeps_results_readable(spark):
    zones = Zones(spark, prefix="zonetest")
    written = [zones.replace(spark.createDataFrame([(i,)], "x int"), "gold", "t") for i in range(4)]
    assert [df.first().x for df in written] == [0, 1, 2, 3]
    assert [r.x for r in zones.read("gold", "t").collect()] == [3]
    old = Zones(spark, prefix="zonetest").old_versions("gold", "t", days=0)
    assert [spark.table(name).first().x for name in old] == [0, 1, 2]
    assert zones.old_versions("gold", "t", days=1) == []


def test_loads_are_written_once(spark):
    zones = Zones(spark, prefix="zonetest")
    rows = spark.createDataFrame([("a", 1.0)], "k string, v double")
    first = zones.write_load(rows, "raw", "loads", "load-1")
    again = zones.write_load(rows.withColumn("v", F.lit(2.0)), "raw", "loads", "load-1")
    assert first == again
    zones.write_load(rows, "raw", "loads", "load-2")
    assert spark.read.parquet(first).collect() == [("a", 1.0)]


def test_appended_rows_join_the_table_once_until_it_is_replaced(spark, tmp_path):
    zones = Zones(spark, prefix="zonetest")
    schema = spark.createDataFrame([], "k string, v double").schema
    folders = {name: str(tmp_path / name) for name in "ab"}
    spark.createDataFrame([("a", 1.0, 7)], "k string, v double, more int").write.parquet(folders["a"])
    spark.createDataFrame([("b",)], "k string").write.parquet(folders["b"])

    def rows():
        return sorted(map(tuple, zones.read("raw", "growing").collect()))

    for name in "aab":
        zones.append(folders[name], "raw", "growing", name, schema)
    assert rows() == [("a", 1.0), ("b", None)]
    zones.replace(spark.createDataFrame([("c", 3.0)], schema), "raw", "growing")
    assert rows() == [("c", 3.0)]
    zones.append(folders["a"], "raw", "growing", "a", schema)
    assert rows() == [("a", 1.0), ("c", 3.0)]
