"""Source audits over small landed rows, one violation kind at a time."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from geoledger.operators import audits, bronze

PAGE_SCHEMA = (
    "extract_id string, page_file string, requested_page int, requested_limit int, "
    "pagination struct<page: int, limit: int, totalCount: bigint, totalPages: int>"
)
RECORD_SCHEMA = "extract_id string, page_file string, page int, position int, record_json string"

# A made-up record carrying every required key.
FULL = ('{"contractId": "C1", "description": "d", "category": null, "status": "s", "budget": 1, '
        '"amountPaid": 1, "progress": 1, "infraYear": 2020, "programName": "p", "sourceOfFunds": "f", '
        '"contractor": "c", "startDate": "2020-01-01", "completionDate": "2020-02-01", "latitude": 5, '
        '"longitude": 120, "location": {"region": "r", "province": "p"}}')


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_record_path_kinds(spark):
    recs = records(spark, [
        ("e", "p1", 1, 0, FULL),
        ("e", "p1", 1, 1, '{"a": 1,}'),
        ("e", "p1", 1, 2, "[1, 2]"),
        ("e", "p1", 1, 3, "null"),
        ("e", "p1", 1, 4, "\ufeff" + FULL),
        ("e", "p1", 1, 5, ""),
    ])
    got = {(r.position, r.violation) for r in audits.project_record_path(audits.parsed_records(recs)).collect()}
    assert got == {(1, "invalid_json"), (2, "not_an_object"), (3, "not_an_object"), (5, "invalid_json")}


def test_required_fields_absent_versus_null(spark):
    no_status = FULL.replace('"status": "s", ', "")
    loc_string = FULL.replace('{"region": "r", "province": "p"}', '"Lawaga"')
    loc_partial = FULL.replace('{"region": "r", "province": "p"}', '{"region": null}')
    recs = records(spark, [("e", "p", 1, 0, FULL), ("e", "p", 1, 1, no_status), ("e", "p", 1, 2, loc_string),
                           ("e", "p", 1, 3, loc_partial), ("e", "p", 1, 4, "[1]")])
    got = {(r.position, r.field, r.violation)
           for r in audits.audit_project_required_fields(audits.parsed_records(recs)).collect()}
    assert got == {(1, "status", "absent"), (2, "location", "not_an_object"), (3, "location.province", "absent")}


def test_pagination_violations(spark):
    pages = spark.createDataFrame([
        ("e", "page_00001.json", 1, 2, Row(page=1, limit=2, totalCount=5, totalPages=3)),
        ("e", "page_00002.json", 2, 2, Row(page=3, limit=2, totalCount=6, totalPages=3)),
        ("e", "page_00004.json", 4, 2, Row(page=4, limit=2, totalCount=5, totalPages=3)),
        ("f", "page_00002.json", 2, 2, None),
    ], PAGE_SCHEMA)
    recs = records(spark, [("e", "page_00001.json", 1, 0, FULL), ("e", "page_00002.json", 2, 0, FULL),
                           ("f", "page_00002.json", 2, 0, FULL)])
    got = {tuple(r) for r in audits.audit_project_pagination(pages, audits.page_record_counts(recs)).collect()}
    assert ("e", 2, "page_echo") in got
    assert ("e", 2, "total_changed") in got
    assert ("e", 3, "missing_page") in got
    assert ("e", 4, "empty_page") in got and ("e", 4, "extra_page") in got
    assert ("f", 2, "no_pagination") in got and ("f", 1, "missing_page") in got
    assert not any(r[0] == "e" and r[1] == 1 for r in got)


def test_repeated_pages_use_ordered_ids(spark):
    recs = records(spark, [
        ("e", "p1", 1, 0, '{"contractId": "A"}'), ("e", "p1", 1, 1, '{"contractId": "B"}'),
        ("e", "p2", 2, 0, '{"contractId": "A"}'), ("e", "p2", 2, 1, '{"contractId": "B"}'),
        ("e", "p3", 3, 0, '{"contractId": "B"}'), ("e", "p3", 3, 1, '{"contractId": "A"}'),
        ("e", "p4", 4, 0, '{"x": 1}'), ("e", "p5", 5, 0, '"scalar"'),
    ])
    got = [tuple(r)[:3] for r in audits.repeated_project_pages(audits.parsed_records(recs)).collect()]
    assert sorted(got) == [("e", 2, 1), ("e", 5, 4)]


def test_layer_fingerprint_ignores_order_and_repeats(spark):
    import hashlib
    layers = spark.createDataFrame([
        ("a", '{"objectIdField": "FID", "fields": [{"name": "b"}, {"name": "a"}, {"name": "b"}, {"name": null}]}'),
        ("b", '{"fields": [{"name": "a"}, {"name": "b"}]}'),
        ("c", "not json"),
    ], "extract_id string, metadata_json string").withColumn("fetched_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    rows = {r.extract_id: r for r in audits.layer_schema_fingerprint(audits.parsed_layers(layers)).collect()}
    expected = hashlib.sha256(b"a|b").hexdigest()
    assert rows["a"].fingerprint == rows["b"].fingerprint == expected
    assert rows["a"].field_count == 2 and "c" not in rows


def test_population_release_audit(spark):
    stats = spark.createDataFrame([
        (0, ["101300000", "P"], ["1,234"]),
        (1, ["0101300000", "P"], ["5"]),
        (2, ["012345678901", "P"], ["x"]),
        (3, ["0100000000"], ["1", "2"]),
    ], "position long, key array<string>, values array<string>")
    got = {(r.position, r.violation) for r in audits.audit_population_release(stats, min_rows=5).collect()}
    assert got == {(None, "too_few_rows"), (0, "repeated_code"), (1, "repeated_code"), (2, "bad_code"),
                   (2, "not_integer"), (3, "bad_key"), (3, "bad_values")}


def test_boundary_file_audit(spark):
    empty = spark.createDataFrame([], "file_name string, file_level string, file_code_version string, "
                                      "file_boundary_version string, file_feature_count long, position long")
    assert [tuple(r) for r in audits.audit_boundary_files(empty).collect()] == [(None, "no_features", None, 0)]
    rows = spark.createDataFrame([
        ("a.json", "Mun", "v", "b", 2, 0), ("a.json", "Mun", "v", "b", 2, 1),
        ("b.json", " ", "v", None, 3, 0), ("c.json", "Prov", "v", "b", 1, 0), ("c.json", "Reg", "v", "b", 1, 1),
    ], empty.schema)
    got = {(r.file_name, r.violation) for r in audits.audit_boundary_files(rows).collect()}
    assert got == {("b.json", "no_level"), ("b.json", "no_version"), ("b.json", "count_mismatch"),
                   ("c.json", "count_mismatch"), ("c.json", "repeated_metadata")}


def test_rejected_extract_report_lists_kinds(spark):
    pages = spark.createDataFrame([
        ("good", "page_00001.json", 1, 2, Row(page=1, limit=2, totalCount=1, totalPages=1)),
        ("bad", "page_00001.json", 1, 2, Row(page=1, limit=2, totalCount=3, totalPages=1)),
    ], PAGE_SCHEMA)
    recs = records(spark, [("good", "page_00001.json", 1, 0, FULL), ("bad", "page_00001.json", 1, 0, "{")])
    audit = bronze.ProjectAudit.of(pages, recs)
    report = {r.extract_id: r for r in bronze.rejected_extracts_report(audit.findings()).collect()}
    assert set(report) == {"bad"}
    assert report["bad"].violations == ["invalid_json", "page_count", "total_mismatch"]
    assert [r.extract_id for r in audit.accepted_records().select("extract_id").distinct().collect()] == ["good"]


def test_missing_pages_as_ranges(spark):
    rows = [("a", n, 2_000_000_000) for n in (2, 3, 3, 7)] + [("b", 1, 1), ("c", 5, 3), ("d", 1, None), ("e", 1, 0)]
    pages = spark.createDataFrame(rows, "extract_id string, requested_page int, n long")
    found = {tuple(row) for row in audits.missing_page_ranges(pages, F.col("n")).collect()}
    assert found == {("a", 1, 1), ("a", 4, 6), ("a", 8, 2_000_000_000), ("c", 1, 3)}
    assert {tuple(row) for row in audits.missing_page_ranges(pages, F.col("n"), 4).collect()} == {("a", 1, 1), ("a", 4, 4), ("c", 1, 3)}


def test_an_absurd_total_is_judged_by_ranges(spark):
    page = spark.createDataFrame(
        [("x", "p", 1, 0, 5, "FeatureCollection", 10**10)],
        "extract_id string, page_file string, requested_page int, result_offset long, requested_count int, doc_type string, total_count long")
    counts = page.select("extract_id", "page_file", F.lit(5).alias("feature_count"))
    found = audits.audit_flood_pages(page, counts, each_missing=False)
    assert [tuple(row) for row in found.collect()] == [("x", 2, "missing_page")]


def _sources_read(frame):
    return frame._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def _stored(frame):
    return frame.localCheckpoint()


def test_fields_of_a_record_are_audited_in_one_pass(spark):
    schema = "extract_id string, page_file string, page int, position int, record_json string"
    records = _stored(audits.parsed_records(spark.createDataFrame([("e", "p", 1, 0, '{"location": {"region": 1}}'), ("e", "p", 1, 1, '{"location": [1]}')], schema)))
    found = audits.audit_project_required_fields(records, required=("contractId", "location"))
    assert _sources_read(found) == 1
    assert {tuple(row)[2:] for row in found.collect()} == {
        (0, "contractId", "absent"), (0, "location.province", "absent"), (1, "contractId", "absent"), (1, "location", "not_an_object")}


def test_fields_of_a_feature_are_audited_in_one_pass(spark):
    schema = "extract_id string, page_file string, page int, position int, properties_json string, geometry_json string"
    rows = [("e", "p", 1, 0, '{"A": null}', '{"type": "Point"}'), ("e", "p", 1, 1, "{}", None), ("e", "p", 1, 2, "[1]", "2")]
    found = audits.audit_flood_required_fields(_stored(audits.parsed_features(spark.createDataFrame(rows, schema))), required=("A",))
    assert _sources_read(found) == 1
    assert {tuple(row)[2:] for row in found.collect()} == {
        (1, "A", "absent"), (1, "geometry", "not_an_object"), (2, "properties", "not_an_object"), (2, "geometry", "not_an_object")}


def test_repeated_pages_are_found_in_one_pass(spark):
    schema = "extract_id string, page int, position int, object_id_text string"
    features = _stored(spark.createDataFrame([("e", page, 0, "7") for page in (1, 2, 4)] + [("e", 3, 0, "8"), ("f", 5, 0, "7")], schema))
    found = audits.repeated_flood_pages(features)
    assert _sources_read(found) == 1
    assert {tuple(row)[:3] for row in found.collect()} == {("e", 2, 1), ("e", 4, 1)}
