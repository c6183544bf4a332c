"""Row checks, gates, snapshots and the check history."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from geoledger.operators import quality
from geoledger.operators.quality import Check, Gate
from geoledger.sources.snapshots import SchemaMismatch, append_history, publish_snapshot


def test_checks_in_one_pass_null_passes(spark):
    df = spark.createDataFrame([(1, None), (2, 150.0), (None, 100.0)], "id int, progress double")
    checks = [Check("not_null", "id", F.col("id").isNull(), "stop"),
              Check("range", "progress", (F.col("progress") < 0) | (F.col("progress") > 100), "flag")]
    got = {r.check_name: tuple(r)[1:] for r in quality.evaluate_checks(df, checks).collect()}
    assert got["not_null"] == ("id", "stop", 1, 3, 1 / 3 * 100, "FAIL")
    assert got["range"] == ("progress", "flag", 1, 3, 1 / 3 * 100, "WARN")
    empty = quality.evaluate_checks(df.limit(0), checks).collect()
    assert {(r.failed_rows, r.total_rows, r.percentage, r.status) for r in empty} == {(0, 0, 0.0, "PASS")}


def test_duplicate_surplus_groups_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert tuple(quality.duplicate_surplus(df, "k").first()) == (3, 2)
    assert tuple(quality.duplicate_surplus(df.limit(0), "k").first()) == (0, 0)


def test_review_flags_on_bounds_and_nulls(spark):
    d = Decimal
    df = spark.createDataFrame([
        (4.0, 116.0, d("0"), d("0"), d("10")), (22.1, None, None, d("-1"), None),
        (3.9, 120.0, d("11"), d("100"), d("10")),
    ], "latitude double, longitude double, amount_paid decimal(18,2), progress decimal(7,3), "
       "reported_budget decimal(18,2)")
    rows = quality.review_flags(df).select(
        "amount_paid_zero_flag", "progress_out_of_range_flag", "coordinate_outside_philippines_flag",
        "amount_paid_over_budget_flag").collect()
    assert [tuple(r) for r in rows] == [(True, False, False, False), (None, True, False, False),
                                         (False, False, True, True)]


def test_failed_gate_keeps_previous_snapshot(spark, scratch):
    target = f"{scratch}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert publish_snapshot(first, target, Gate(2, "id", F.col("v").isNull())).passed
    bad = spark.createDataFrame([(1, "x"), (1, None), (3, "z")], "id int, v string")
    result = publish_snapshot(bad, target, Gate(3, "id", F.col("v").isNull()))
    assert not result.passed and result.gate.distinct_keys == 2 and result.gate.invalid_rows == 1
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(5, 1.5)], "id int, w double")
    assert publish_snapshot(second, target, Gate(1)).passed
    again = spark.read.parquet(target)
    assert again.columns == ["id", "w"] and [tuple(r) for r in again.collect()] == [(5, 1.5)]


def test_history_appends_and_refuses_other_columns(spark, scratch):
    path = f"{scratch}/history"
    run1 = spark.createDataFrame([("r1", "x", 1)], "run_id string, check_name string, failed_rows long")
    run2 = spark.createDataFrame([(2, "y", "r2")], "failed_rows long, check_name string, run_id string")
    append_history(run1, path)
    assert sorted(tuple(r) for r in append_history(run2, path).collect()) == [("r1", "x", 1), ("r2", "y", 2)]
    with pytest.raises(SchemaMismatch):
        append_history(run1.withColumn("extra", F.lit(1)), path)
    assert spark.read.parquet(path).count() == 2


def test_stop_checks_raise_with_names(spark):
    history = spark.createDataFrame([
        ("r", "unique", "contract_id", "stop", 1, 2, 50.0, "FAIL"),
        ("r", "not_null", "contract_id", "stop", 0, 2, 0.0, "PASS"),
        ("other", "unique", "contract_id", "stop", 1, 2, 50.0, "FAIL"),
    ], "run_id string, check_name string, column string, severity string, failed_rows long, total_rows long, "
       "percentage double, status string")
    failed = quality.failed_stop_checks(history, "r")
    assert [r.check_name for r in failed.collect()] == ["unique"]
    with pytest.raises(quality.StopChecksFailed, match="unique"):
        quality.require_no_failures(failed)
    quality.require_no_failures(quality.failed_stop_checks(history, "none"))
