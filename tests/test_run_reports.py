"""Reports over merged contracts and comparisons of runs, with values worked out by hand."""

from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from geoledger.operators import merge
from geoledger.plans import jobs
from geoledger.plans.pipeline import Pipeline
from geoledger.sources.landed import Landing


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


PROJECTS = "contractor string, reported_budget decimal(18,2), flood_contract_cost decimal(18,2), psgc_code string, start_date date, completion_date date"


def test_sources_of_merged_contracts(spark):
    at = "extract_id string, source_file string, source_position int, contract_id string, source_record_json string, run_id string"
    projects = spark.createDataFrame([("e", "p1", 0, "A", "{}", "r"), ("e", "p1", 1, " ", "{}", "r")], at)
    flood = spark.createDataFrame(
        [("f", "p1", 0, "A", "x", "r", None), ("f", "p1", 1, "A", "y", "r", 9), ("f", "p2", 0, "A", "é", "r", 5), ("f", "p2", 1, "B", None, "r", None)],
        at + ", object_id long",
    )
    for name in merge.FLOOD_ATTRIBUTES:
        flood = flood.withColumn(name, F.lit(None).cast("string"))
    found = merge.trace_sources(projects, flood)
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert rows(found) == sorted([
        ("A", "project", "e", "p1", 0, None, True, digest("{}")), ("A", "flood", "f", "p1", 0, None, False, digest("x")),
        ("A", "flood", "f", "p1", 1, 9, False, digest("y")), ("A", "flood", "f", "p2", 0, 5, True, digest("é")), ("B", "flood", "f", "p2", 1, None, True, None),
    ], key=str)
    collapsed = {row.contract_id: row.flood_record_count for row in merge.collapse_flood_contracts(flood).collect()}
    assert collapsed == {row.contract_id: row["count"] for row in found.where("source = 'flood'").groupBy("contract_id").count().collect()}


def test_landing_without_extracts(spark):
    table = spark.createDataFrame([("a",), ("b",)], "extract_id string")
    landing = Landing(*[table] * 9).without_extracts("a", None)
    assert [row.extract_id for row in landing.api_records.collect()] == ["b"]
    assert landing.flood_pages.count() == landing.place_cells.count() == 2


def test_run_without_extracts_takes_over_tables(spark, scratch):
    table = spark.createDataFrame([("a",), ("b",)], "extract_id string")
    later = Pipeline(spark, Landing(*[table] * 9), f"{scratch}/later", known={"bronze_projects": table, "bronze_flood": table})
    earlier = later.without_extracts("a", None, f"{scratch}/earlier")
    earlier.ensure("bronze_projects", "bronze_flood")  # these landed tables could not be ingested again
    assert [row.extract_id for row in earlier.read("bronze_projects").collect()] == ["b"]
    assert earlier.read("bronze_flood").count() == 2 and earlier.landing.api_pages.count() == 1
    assert not earlier.has("projects")


def test_reports_add_up_over_landed_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = jobs.reconcile_population_counts(spark, folder).cache()
    codes = {row.psgc_code: row for row in found.collect()}
    known = {code for code, row in codes.items() if row.place_name is not None}
    under = [r for c, r in codes.items() if any(p in known and p != c for p in (c[:n].ljust(10, "0") for n in (7, 5, 2)))]
    assert codes and sum(r.parts_population or 0 for r in codes.values()) == sum(r.released_population or 0 for r in under)
    assert sum(r.parts for r in codes.values()) == len(under)

    places = jobs.flood_contract_places(spark, folder).groupBy("contract_id").agg(F.sum("flood_records").alias("n"))
    wanted = jobs.collapse_flood_contracts(spark, folder).select("contract_id", F.col("flood_record_count").alias("n"))
    assert rows(places) == rows(wanted) != []
