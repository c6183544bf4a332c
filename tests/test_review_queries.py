"""What reviewers look at: schema drift between downloads, and rows that rejected extracts hold back."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from geoledger.operators import audits, bronze
from geoledger.plans import jobs
from geoledger.streaming.extracts import (
    FLOOD_FEATURE_SCHEMA,
    FLOOD_LAYER_SCHEMA,
    FLOOD_PAGE_SCHEMA,
    PROJECT_PAGE_SCHEMA,
    PROJECT_RECORD_SCHEMA,
)


def test_schema_drift_compares_each_extract_with_the_one_before(spark):
    def layer(extract, day, hour, *names):
        fields = {"fields": [{"name": name} for name in names]} if names else {}
        return extract, json.dumps(fields), datetime(2026, 1, day, hour)

    layers = spark.createDataFrame([
        layer("a", 1, 1, "X", "Y"),
        layer("b", 1, 2, "Y", "X", "X"),  # order and repeats make no difference
        layer("none", 1, 3),  # declares no fields and is passed over
        layer("d", 5, 1, "X", "y", "B", "A"),
        layer("c", 5, 1, "X", "Y"),  # the same time as d, a smaller id
        layer("e", 5, 2, "X"),
    ], "extract_id string, metadata_json string, fetched_at timestamp")
    found = audits.layer_schema_drift(audits.parsed_layers(layers)).orderBy("extract_id").collect()
    assert [(r.extract_id, r.previous_extract_id, r.added_fields, r.removed_fields) for r in found] == [
        ("d", "c", ["A", "B", "y"], ["Y"]), ("e", "d", [], ["A", "B", "y"])]


def test_schema_drift_places_extracts_without_a_time_first(spark):
    layers = spark.createDataFrame([
        (extract, json.dumps({"fields": [{"name": name} for name in names]}), at)
        for extract, names, at in [("z", "XY", None), ("b", "X", None), ("a", "X", datetime(2026, 1, 1)), ("c", "X", datetime(2026, 1, 2))]
    ], "extract_id string, metadata_json string, fetched_at timestamp")
    found = audits.layer_schema_drift(audits.parsed_layers(layers)).orderBy("extract_id").collect()
    assert [(r.extract_id, r.previous_extract_id, r.added_fields, r.removed_fields) for r in found] == [
        ("a", "z", [], ["Y"]), ("z", "b", ["Y"], [])]


def test_held_back_and_accepted_rows_make_up_all_landed_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    held = jobs.rejected_extract_rows(spark, folder).cache()
    accepted = jobs.ingest_project_api(spark, folder).select("extract_id", F.col("source_file").alias("page_file"), F.col("source_position").alias("position"))
    keys = held.where("source = 'project'").select("extract_id", "page_file", "position").unionByName(accepted)
    landed = spark.read.parquet(f"{folder}/api_records.parquet").select("extract_id", "page_file", "position")
    assert keys.exceptAll(landed).count() == 0 and landed.exceptAll(keys).count() == 0
    assert held.where(F.size("violations") < 1).count() == 0
    assert held.where(F.size(F.array_except("row_violations", "violations")) > 0).count() == 0


def test_held_back_rows_carry_their_own_violations(spark):
    """Made-up records: one extract with an unreadable and a bare one, and none of the flood layer."""
    at = datetime(2026, 1, 1)
    pages = spark.createDataFrame([("a", "p1", 1, 3, (1, 3, 3, 1), at)], PROJECT_PAGE_SCHEMA)
    records = spark.createDataFrame(
        [("a", "p1", 1, 0, "{cut"), ("a", "p1", 1, 1, "{}"), ("a", "p1", 1, 2, "7")], PROJECT_RECORD_SCHEMA)
    flood = [spark.createDataFrame([], schema) for schema in (FLOOD_LAYER_SCHEMA, FLOOD_PAGE_SCHEMA, FLOOD_FEATURE_SCHEMA)]
    held = bronze.rejected_extract_rows(bronze.ProjectAudit.of(pages, records), bronze.FloodAudit.of(*flood))
    found = held.orderBy("position").collect()
    assert [(r.record_json, r.row_violations) for r in found] == [
        ("{cut", ["invalid_json"]), ("{}", ["absent"]), ("7", ["not_an_object"])]
    assert {tuple(r.violations) for r in found} == {("absent", "invalid_json", "not_an_object")}
