"""Values and files at the edge of what the sources allow, with results written out by hand."""

import pytest
from pyspark.sql import functions as F

from geoledger.functions.casts import to_coordinate
from geoledger.functions.codes import is_ten_digits
from geoledger.operators import audits
from geoledger.plans.pipeline import Pipeline


def test_code_with_a_line_break_is_invalid(spark):
    codes = spark.createDataFrame([("0100000000",), ("0100000000\n",), ("10",)], "code string")
    assert [row[0] for row in codes.select(is_ten_digits("code")).collect()] == [True, False, False]


def test_coordinates_are_plain_numbers(spark):
    texts = [("12.5",), (" -1e2 ",), (".5",), ("12.5d",), ("NaN",), ("Infinity",), ("",), (None,)]
    values = spark.createDataFrame(texts, "c string").select(to_coordinate("c")).collect()
    assert [row[0] for row in values] == [12.5, -100.0, 0.5, None, None, None, None, None]


def test_every_missing_page_is_listed(spark):
    page = spark.range(1).select(
        F.lit("e").alias("extract_id"), F.lit("page_00001.json").alias("page_file"),
        F.lit(1).alias("requested_page"), F.lit(10).alias("requested_limit"),
        F.struct(F.lit(1).alias("page"), F.lit(10).alias("limit"), F.lit(150_000).cast("long").alias("totalCount"),
                 F.lit(15_000).alias("totalPages")).alias("pagination"),
    )
    counts = spark.createDataFrame([("e", "page_00001.json", 10)], "extract_id string, page_file string, record_count long")
    found = audits.audit_project_pagination(page, counts).where("violation = 'missing_page'")
    assert found.agg(F.count("*"), F.min("page"), F.max("page")).first()[:] == (14_999, 2, 15_000)


@pytest.mark.parametrize("name, value", [("", None), ("a.b", "7"), ("FID", "8")])
def test_object_id_field_may_be_empty_or_dotted(spark, name, value):
    features = spark.createDataFrame([("e", '{"a.b": 7, "FID": 8}')], "extract_id string, text string").select(
        "extract_id", F.lit(True).alias("props_is_object"), F.parse_json("text").alias("props"))
    layers = spark.createDataFrame([("e", name)], "extract_id string, id_field string")
    assert audits.feature_object_id_text(features, layers).first().object_id_text == value


def test_sample_run_has_its_own_side_tables(spark, scratch):
    full, sample = Pipeline(spark, None, scratch), Pipeline(spark, None, scratch, sample_pages=1)
    for table in ("rejected_project_extracts", "rejected_flood_extracts", "flood_schema_fingerprints", "run_log"):
        assert full.table_path(table) != sample.table_path(table)
