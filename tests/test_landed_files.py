"""Listing and judging landed files, and the grammar of JSON behind it; all texts are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from geoledger.functions.jsontext import json_kind
from geoledger.operators import audits
from geoledger.sources import integrity

GOOD = '{"type": "FeatureCollection", "features": [{"a": 1, "a": 2}]}'
FLOOD_FILES = {
    "one/good.geojson": GOOD,
    "one/marked.geojson": "﻿" + GOOD,
    "one/deep er/empty.geojson": "",
    "one/100%+.geojson": GOOD[:-1],
    "two/twice.geojson": GOOD + GOOD,
    "two/list.geojson": f"[{GOOD}]",
    "two/text.geojson": '{"type": "FeatureCollection", "features": "[{}]"}',
    "two/type.geojson": '{"type": "featurecollection", "features": []}',
    "two/null.geojson": '{"type": "FeatureCollection", "features": [{}, null]}',
    "two/quoted.geojson": '{"type": "FeatureCollection", "features": ["{}"]}',
    "two/latin.geojson": GOOD.replace("a", "é").encode("latin-1"),
    "two/.hidden.geojson": "",
    "two/notes.txt": "",
}
FLOOD_FAULTS = {
    "one/deep er/empty.geojson": "empty",
    "one/100%+.geojson": "invalid_json",
    "two/twice.geojson": "invalid_json",
    "two/latin.geojson": "invalid_json",
    "two/list.geojson": "no_record_array",
    "two/text.geojson": "no_record_array",
    "two/type.geojson": "not_feature_collection",
    "two/null.geojson": "bad_element",
    "two/quoted.geojson": "bad_element",
}


def write(root, bodies):
    for name, body in bodies.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(body if isinstance(body, bytes) else body.encode())
    return root


def test_faults_of_feature_files(spark, scratch):
    found = integrity.audit_landed_files(spark, {"flood": write(scratch, FLOOD_FILES)})
    assert {row.file: row.violation for row in found.collect()} == FLOOD_FAULTS


def test_faults_of_other_sources(spark, scratch):
    write(f"{scratch}/project", {"x/1.json": '{"data": {"data": []}}', "x/2.json": '{"data": []}', "x/3.json": ""})
    write(f"{scratch}/population", {"r.json": '{"data": [{}], "columns": [1, 2]}'})
    found = integrity.audit_landed_files(spark, {name: f"{scratch}/{name}" for name in ("project", "population")})
    assert {tuple(row) for row in found.collect()} == {
        ("project", "x/2.json", "no_record_array"), ("project", "x/3.json", "empty"), ("population", "r.json", "too_few_columns"),
    }


def test_folder_of_empty_files_only(spark, scratch):
    found = integrity.damaged_files(spark, "project", write(scratch, {"x/1.json": ""}))
    assert [tuple(row) for row in found.collect()] == [("project", "x/1.json", "empty")]


def optimized(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_files_are_judged_once(spark, scratch):
    found = integrity.damaged_files(spark, "flood", write(scratch, {"x/1.geojson": GOOD}))
    assert optimized(found).count("isValid()") == 1


JSON_TEXTS = [
    "{}", ' {"a": 1}\n', "﻿{}", "﻿﻿{}", '{"a": 1, "a": 2}', '{"a": {"b": [1, {"c": null}]}}', "[]", "[1, [2]]", "0", "-0.5e+3",
    "01", "1.", "+1", "-", ".5", "1e", '"x"', '"\\u00e9\\n"', '"\\x"', '"\t"', '"\x01"', "true", "tr ue", "nul", "NaN", "Infinity",
    "{'a': 1}", "{a: 1}", '{"a": 1,}', '{"a" 1}', '{"a"}', "[1 2]", "[,]", "{} {}", '{"a": 1}]', '{"a": 1', "", " ", "\x01", "\x02",
    "\x0b{}", '{"a": 1}}', '{}}, {"b": {}', "{}, {}", '{"' + "n" * 60_000 + '": 1}', '{"' + "n" * 60_000 + '": 1', "9" * 1200, '"{}', '{"a": -01}', "-", "1 2",
    " {}", "/* */{}", '"' + "\\n" * 50_000 + '"', "[" * 1500 + "]" * 1500, '"{}"',
]


def expected_kind(text):
    def refuse(name):
        raise ValueError(name)

    try:
        value = json.loads(text.removeprefix("﻿"), parse_constant=refuse)
    except ValueError:
        return None
    except RecursionError:
        return "other"
    return "object" if isinstance(value, dict) else "other"


def test_json_kind_equals_a_strict_parser(spark):
    frame = spark.createDataFrame(list(enumerate(JSON_TEXTS)), "n int, text string")
    found = {row.n: row.kind for row in frame.select("n", json_kind("text").alias("kind")).collect()}
    assert {n: found[n] for n in found} == {n: expected_kind(text) for n, text in enumerate(JSON_TEXTS)}


def test_boundary_properties(spark):
    texts = [None, "", " \n", "﻿", '{"a": 1, "a": 2}', "{'a': 1}", "null", '"{}"', "[{}]", "{} x"]
    frame = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts)], "file_name string, position int, properties_json string")
    found = {row.position: row.violation for row in audits.audit_boundary_properties({"landed": frame, "draft": frame.limit(0)}).collect()}
    assert found == {
        0: "missing", 1: "missing", 2: "missing", 3: "missing", 5: "invalid_json", 6: "not_an_object", 7: "not_an_object",
        8: "not_an_object", 9: "invalid_json",
    }


def test_repeated_names_and_number_texts(spark):
    texts = ['{"contractId": 1.50, "b": 1, "b": 2}', '{"contractId": 1.5, "x": {"contractId": 2.50}, "y": "\\"contractId\\": 1.5"}', "[1]", "{'a': 1}"]
    rows = [("e", f"p{n}", n, 0, text) for n, text in enumerate(texts)]
    records = audits.parsed_records(spark.createDataFrame(rows, "extract_id string, page_file string, page int, position int, record_json string"))
    found = {row.page_file: row.violation for row in audits.project_record_path(records).collect()}
    assert found == {"p2": "not_an_object", "p3": "invalid_json"}
    assert audits.repeated_project_pages(records.where("page < 2")).count() == 0


def test_flood_pages_with_ties_and_missing_totals(spark):
    rows = [("tie", "b", 1, 0, 5, 7), ("tie", "a", 1, 0, 5, 10), ("none", "a", 1, 0, 5, None), ("none", "b", 2, 5, 5, None), ("none", "c", 3, 10, 5, 9)]
    pages = spark.createDataFrame(
        [(*row[:5], "FeatureCollection", row[5]) for row in rows],
        "extract_id string, page_file string, requested_page int, result_offset long, requested_count int, doc_type string, total_count long",
    )
    counts = pages.select("extract_id", "page_file", F.lit(5).cast("long").alias("feature_count"))
    found = {tuple(row) for row in audits.audit_flood_pages(pages, counts).collect()}
    assert found == {("tie", 1, "total_changed"), ("tie", 2, "missing_page"), ("none", 3, "total_changed"), ("none", 0, "bad_total")}


def test_boundary_versions_count_as_given_when_blank(spark):
    frame = spark.createDataFrame([("f", " ", " ", "1", 1), ("g", "x", "", "1", 1)], "file_name string, file_level string, file_code_version string, file_boundary_version string, file_feature_count long")
    assert {(row.file_name, row.violation) for row in audits.audit_boundary_files(frame).collect()} == {("f", "no_level"), ("g", "no_version")}
