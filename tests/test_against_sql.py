"""Audits compared with independent DuckDB statements over the landed tables."""

import os

import duckdb
import pytest

from geoledger.operators import audits, reference_sql
from geoledger.plans import jobs

TABLES = ("api_pages", "api_records", "flood_layers", "flood_pages", "flood_features", "population_stats",
          "boundary_features")
CASES = [
    ("reconcile_source_totals", "source_totals"),
    ("layer_schema_fingerprint", "layer_field_fingerprints"),
    ("audit_boundary_files", "boundary_file_findings"),
    ("audit_population_release", "population_release_findings"),
    ("repeated_flood_pages", "repeated_flood_page_ids"),
    ("repeated_project_pages", "repeated_project_page_ids"),
    ("audit_project_pagination", "project_paging_findings"),
    ("audit_flood_pages", "flood_paging_findings"),
    ("audit_project_required_fields", "project_required_field_findings"),
    ("audit_flood_required_fields", "flood_required_field_findings"),
    ("audit_layer_metadata", "layer_metadata_findings"),
    ("audit_record_path", "record_path_findings"),
]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_query_equals_sql(spark, data_dir, scale, query, sql):
    folder = os.path.join(data_dir, scale)
    got = sorted((tuple(r) for r in getattr(jobs, query)(spark, folder).collect()), key=str)
    want = sorted((tuple(r) for r in duck(folder).execute(reference_sql(sql)).fetchall()), key=str)
    assert got == want


def test_record_path_equals_sql_on_malformed_text(spark):
    # Made-up landed rows: broken, empty, BOM-led and non-object JSON texts.
    record_texts = ['{"a": 1}', '{"a": 1,}', "[1, 2]", "null", "\ufeff{\"a\": 1}", "", None, "42", '"s"',
                    "\ufeff\ufeff{}", "{} {}", '{"a": tru}', '{"a": 1}]', '{"a": 1}}', "1 2", '{"a": ",}"}',
                    "[1, 2, ]"]
    feature_texts = [('{"a": 1}', None), ('{"a": 1}', '{"type": "Point"}'), ("{bad", None),
                     ('{"a": 1}', "[1,"), ("\ufeff{}", "\ufeff[]"), (None, "{}"), ("[]", "null"),
                     ('{"a": 1} {}', None), ('{"a": 1}', '{"type": "Point",}')]
    records = spark.createDataFrame(
        [("e", "p1", 1, i, t) for i, t in enumerate(record_texts)],
        "extract_id string, page_file string, page int, position int, record_json string")
    features = spark.createDataFrame(
        [("f", "p1", 1, i, p, g) for i, (p, g) in enumerate(feature_texts)],
        "extract_id string, page_file string, page int, position int, properties_json string, "
        "geometry_json string")
    got = sorted((tuple(r) for r in audits.audit_record_path(
        audits.parsed_records(records), audits.parsed_features(features)).collect()), key=str)
    con = duckdb.connect()
    con.register("api_records", records.toPandas())
    con.register("flood_features", features.toPandas())
    want = sorted(con.execute(reference_sql("record_path_findings")).fetchall(), key=str)
    assert got == want
    assert ("project", "e", "p1", 1, "invalid_json") in got and ("project", "e", "p1", 2, "not_an_object") in got


def test_required_fields_equal_sql_on_malformed_text(spark):
    # Made-up landed rows: objects with and without keys, next to broken and BOM-led texts.
    record_texts = ['{"contractId": "C1", "location": {"region": "r"}}', '{"location": "x",}',
                    "\ufeff{\"status\": 1, \"location\": {}}", '{"a": 1} {}', '{"a": 1}]', "[1]", None,
                    '{"location": {"region": "r", "province": "p"}, "budget": 1}']
    feature_texts = [('{"ProjectID": 1}', '{"type": "Point"}'), ('{"ProjectID": 1,}', '{"type": "Point"}'),
                     ("\ufeff{\"Region\": \"r\"}", "\ufeff{}"), ('{"a": 1}', '{"type": "Point",}'),
                     ('{"a": 1} x', None), ("[]", "{}"), ('{"ContractID": "c"}', None)]
    records = spark.createDataFrame(
        [("e", "p1", 1, i, t) for i, t in enumerate(record_texts)],
        "extract_id string, page_file string, page int, position int, record_json string")
    features = spark.createDataFrame(
        [("f", "p1", 1, i, p, g) for i, (p, g) in enumerate(feature_texts)],
        "extract_id string, page_file string, page int, position int, properties_json string, "
        "geometry_json string")
    con = duckdb.connect()
    con.register("api_records", records.toPandas())
    con.register("flood_features", features.toPandas())
    for got_df, sql in [
        (audits.audit_project_required_fields(audits.parsed_records(records)), "project_required_field_findings"),
        (audits.audit_flood_required_fields(audits.parsed_features(features)), "flood_required_field_findings"),
    ]:
        got = sorted((tuple(r) for r in got_df.collect()), key=str)
        want = sorted(con.execute(reference_sql(sql)).fetchall(), key=str)
        assert got == want, sql
        assert got
