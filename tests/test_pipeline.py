"""The staged pipeline over the smallest landing batch: gates, stops, resume and sample runs."""

import os

import pytest
from pyspark.sql import functions as F

from geoledger.operators import audits
from geoledger.plans.pipeline import STAGE_NAMES, Pipeline
from geoledger.session import new_work_dir
from geoledger.sources.landed import read_landing


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return read_landing(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def full_run(spark, landing):
    pipeline = Pipeline(spark, landing, new_work_dir(spark, "test-full"), population_min_rows=1)
    return pipeline, pipeline.run_stages(list(STAGE_NAMES))


def test_full_run_publishes_every_stage(full_run):
    pipeline, outcomes = full_run
    assert [o.status for o in outcomes] == ["PUBLISHED"] * 10
    assert [o.stage_order for o in outcomes] == list(range(1, 11))
    assert outcomes[-1].row_count == 8


def test_bronze_holds_only_accepted_extracts(full_run, landing):
    pipeline, _ = full_run
    rejected = {r.extract_id for r in pipeline.rejected_extracts().collect()}
    bronze_projects = pipeline.read("bronze_projects")
    assert not rejected & {r.extract_id for r in bronze_projects.select("extract_id").distinct().collect()}
    counts = audits.page_record_counts(landing.api_records)
    accepted = counts.where(~F.col("extract_id").isin(list(rejected) or [""])).agg(F.sum("record_count")).first()[0]
    assert bronze_projects.count() == accepted


def test_silver_projects_reconcile(full_run):
    pipeline, _ = full_run
    projects = pipeline.read("projects")
    assert projects.count() == projects.select("contract_id").distinct().count()
    history = pipeline.read("dq_results").collect()
    statuses = {r.check_name: r.status for r in history}
    assert statuses["unique"] == "PASS" and statuses["bronze_to_silver_reconciliation"] == "PASS"
    assert [r.check_name for r in history if r.severity == "stop"] == [
        "bronze_to_silver_reconciliation", "not_null", "unique"]


def test_stop_keeps_earlier_tables_and_resume_finishes(spark, landing, full_run):
    warehouse = new_work_dir(spark, "test-stop")
    stopped = Pipeline(spark, landing, warehouse).run_stages(list(STAGE_NAMES))
    assert [o.status for o in stopped] == ["PUBLISHED"] * 3 + ["STOPPED"]
    assert stopped[-1].row_count is None
    pipeline = Pipeline(spark, landing, warehouse, population_min_rows=1)
    assert pipeline.has("bronze_places") and not pipeline.has("bronze_population")
    resumed = pipeline.run_stages(list(STAGE_NAMES[3:]))
    assert [o.status for o in resumed] == ["PUBLISHED"] * 7
    full, _ = full_run
    for table in ("projects", "boundaries", "places", "population"):
        a = sorted(map(tuple, pipeline.read(table).collect()), key=str)
        b = sorted(map(tuple, full.read(table).collect()), key=str)
        assert a == b, table


def test_sample_run_writes_only_sample_tables(spark, landing):
    pipeline = Pipeline(spark, landing, new_work_dir(spark, "test-sample"), population_min_rows=1, sample_pages=1)
    outcomes = pipeline.run_stages(list(STAGE_NAMES))
    names = [o.table_name for o in outcomes]
    assert names[0] == "bronze_projects_sample" and names[-1] == "dq_results_sample"
    assert all(o.status == "PUBLISHED" for o in outcomes)
    pages = pipeline.read("bronze_projects").select("source_file").distinct().collect()
    assert {r.source_file for r in pages} == {"page_00001.json"}
    assert not os.path.exists(pipeline.warehouse.replace("file:", "") + "/bronze_projects")


def test_odd_landing_runs_to_a_decision(spark, data_dir):
    odd = read_landing(spark, os.path.join(data_dir, "odd"))
    outcomes = Pipeline(spark, odd, new_work_dir(spark, "test-odd"), population_min_rows=1).run_stages(
        list(STAGE_NAMES))
    assert outcomes and all(o.status in ("PUBLISHED", "STOPPED") for o in outcomes)
    assert all(o.status == "PUBLISHED" for o in outcomes[:-1])
