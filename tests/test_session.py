"""Small driver-side tables and size-bounded broadcasts."""

import datetime as dt

from geoledger.operators.joins import broadcast_if_bounded
from geoledger.session import local_rows


def test_local_rows_keeps_values_and_stays_in_the_jvm(spark):
    rows = [("a", 1, None, dt.datetime(2026, 1, 1)), (None, 2, 3, None)]
    df = local_rows(spark, rows, "x string, y int, z bigint, t timestamp")
    assert df.columns == ["x", "y", "z", "t"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(rows, key=str)
    assert "LogicalRDD" not in df._jdf.queryExecution().optimizedPlan().toString()
    empty = local_rows(spark, [], "x string, y int")
    assert empty.count() == 0 and empty.schema.simpleString() == "struct<x:string,y:int>"


def test_broadcast_only_within_the_row_bound(spark):
    keys = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")

    def plan(side):
        return big.join(side, "k", "left_anti")._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(broadcast_if_bounded(keys, 5, max_rows=10)).lower()
    assert "broadcast" not in plan(broadcast_if_bounded(keys, 5, max_rows=4)).lower()
