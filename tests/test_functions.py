"""Scalar functions: codes, names, headers and lenient casts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from geoledger.functions import (
    blank_to_null,
    failure_percentage,
    is_ten_digits,
    normalize_code,
    normalize_header,
    normalize_name,
    parse_grouped_int,
    parse_iso_date,
    parse_us_date,
    source_basename,
    strip_whitespace,
    to_money,
    to_year,
)
from geoledger.functions.jsontext import parse_json


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_code_pads_only_short_non_empty(spark):
    got = one_column(spark, ["130000000.0", "130000000", " 0100000000 ", "012345678901", "", None, "12A"],
                     lambda c: normalize_code(c, 10))
    assert got == ["0130000000", "0130000000", "0100000000", "012345678901", "", None, "000000012A"]


def test_normalize_code_without_decimal_suffix(spark):
    got = one_column(spark, ["101300000", "1.0"], lambda c: normalize_code(c, 10, drop_decimal_suffix=False))
    assert got == ["0101300000", "00000001.0"]


def test_is_ten_digits(spark):
    got = one_column(spark, ["0100000000", "010000000", "01000000000", "01000a0000", None], is_ten_digits)
    assert got == [True, False, False, False, None]


def test_normalize_name_collapses_all_white_space(spark):
    got = one_column(spark, ["Las  Palmas City", " Sto.\t Ñaña\n", "a b"], normalize_name)
    assert got == ["LAS PALMAS CITY", "STO. ÑAÑA", "A B"]


def test_strip_and_blank(spark):
    assert one_column(spark, ["\t x \n", "  "], strip_whitespace) == ["x", ""]
    assert one_column(spark, ["  ", " y ", None], blank_to_null) == [None, "y", None]


def test_normalize_header(spark):
    got = one_column(spark, ["10-digit PSGC", "Income\nClassification", "2024 Population ", "Urban / Rural"],
                     normalize_header)
    assert got == ["10 digit psgc", "income classification", "2024 population", "urban rural"]


def test_grouped_integers(spark):
    got = one_column(spark, ["1,234", "-5", "-", "", "12.7", None, "1 234"], parse_grouped_int)
    assert got == [1234, -5, None, None, None, None, None]


def test_money_and_year(spark):
    money = one_column(spark, ["1,234.50", "1234.5", "N/A", "", "99999999999999999999", "3.5E7"], to_money)
    assert money == [None, Decimal("1234.50"), None, None, None, Decimal("35000000.00")]
    years = one_column(spark, ["2023", "2023.0", "12.7", "-3.9", "N/A"], to_year)
    assert years == [2023, 2023, 12, -3, None]


def test_dates_are_strict(spark):
    iso = one_column(spark, ["2021-02-03", "2021-02-30", "2021-2-03", ""], parse_iso_date)
    assert iso == [dt.date(2021, 2, 3), None, None, None]
    us = one_column(spark, ["11/26/2021 ", "1/2/2021", "02/30/2021", " 01/02/2021"], parse_us_date)
    assert us == [dt.date(2021, 11, 26), None, None, dt.date(2021, 1, 2)]


def test_failure_percentage(spark):
    df = spark.createDataFrame([(1, 4), (0, 0)], "f long, t long")
    assert [r[0] for r in df.select(failure_percentage("f", "t")).collect()] == [25.0, 0.0]


def test_source_basename_decodes_escapes(spark):
    got = one_column(spark, ["file:/a/b/page%2000001.json", "/x/a+b.json"], source_basename)
    assert got == ["page 00001.json", "a+b.json"]


def test_parse_json_rejects_trailing_content(spark):
    valid = ['{"a": 1}', " [1, {\"b\": [2]}] ", "null", "42", '"x"', '{"a": "}]"}', '{"k": 1}', "\ufeff{}"]
    invalid = ["{} {}", '{"a": 1} x', '{"a": 1}]', '{"a": 1}}', "[1] [2]", "1 2", "null x", '{"a": 1},0]',
               '{"a": 1} ,"k": 2}', '{"a": 1,}', "", None]
    df = spark.createDataFrame([(t,) for t in valid + invalid], "t string")
    got = {r.t: r.ok for r in df.select("t", parse_json("t").isNotNull().alias("ok")).collect()}
    assert got == {**{t: True for t in valid}, **{t: False for t in invalid}}


def test_fields_taken_at_once_equal_single_ones(spark):
    from geoledger.functions.jsontext import json_field_text, json_fields, parse_json
    from geoledger.operators import bronze
    from geoledger.session import RunContext

    values = ['"x"', "1.50", "1e3", "12345678901234567890.5", "true", "null", '{"b": [1, "c"]}', "[1.0, null]", '""']
    texts = [f'{{"A": 0, "a": {value}, "n": {{"a": {value}}}}}' for value in values] + ["{}", "[1]", '{"n": 3}']
    docs = spark.createDataFrame([(text,) for text in texts], "text string").select(parse_json("text").alias("doc"))
    fields = docs.withColumn("f", json_fields("doc", "a: string, n: struct<a: string>"))
    rows = fields.select("f.a", "f.n.a", json_field_text("doc", "$.a"), json_field_text("doc", "$.n.a")).collect()
    assert len(rows) == len(texts) and all(tuple(row)[:2] == tuple(row)[2:] for row in rows)
    record = spark.range(1).selectExpr("'e' extract_id", "'p' page_file", "0 position", "'{}' record_json", "parse_json('{}') doc").localCheckpoint()
    plan = bronze.bronze_projects(record, RunContext())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get(") == 1
