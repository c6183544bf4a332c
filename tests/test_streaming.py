"""The streaming ingests against the batch ingest: uneven files, restarts and late pages."""

import os
from datetime import datetime, timedelta

import pytest

from geoledger.operators import bronze
from geoledger.session import RunContext, new_work_dir
from geoledger.sources.landed import read_landing
from geoledger.streaming import ExtractStream

PROJECT_TABLES = ["api_pages", "api_records"]
FLOOD_TABLES = ["flood_layers", "flood_pages", "flood_features"]


def expected_rows(landing, kind):
    if kind == "project":
        audit = bronze.ProjectAudit.of(landing.api_pages, landing.api_records)
        return bronze.bronze_projects(audit.accepted_records(), RunContext())
    audit = bronze.FloodAudit.of(landing.flood_layers, landing.flood_pages, landing.flood_features)
    return bronze.bronze_flood(audit.accepted_features(), RunContext())


@pytest.mark.parametrize("kind, tables", [("project", PROJECT_TABLES), ("flood", FLOOD_TABLES)])
def test_slow_record_files_and_a_restart_after_the_end_change_nothing(spark, data_dir, kind, tables):
    landing = read_landing(spark, os.path.join(data_dir, "sf0.001"))
    base = new_work_dir(spark, "test-stream")
    sources = {name: f"{base}/{name}" for name in tables}
    for name in tables[:-1]:
        getattr(landing, name).coalesce(1).write.parquet(sources[name])
    # The records come in three files, one to a batch, while all pages come in the first batch.
    getattr(landing, tables[-1]).repartition(3, "extract_id", "page_file").write.parquet(sources[tables[-1]])
    stream = ExtractStream(spark, kind, sources, f"{base}/state", max_files_per_trigger=1)
    stream.run_available()
    stream.finish()
    again = ExtractStream(spark, kind, sources, f"{base}/state", max_files_per_trigger=1)
    again.run_available()
    again.finish()
    want = expected_rows(landing, kind).drop("run_id", "load_ts")
    got = again.output().select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert again.rejected().count() == again.rejected().select("extract_id").distinct().count() > 0


def page(extract, number, total, at):
    return (extract, f"page_{number:05}.json", number, 1, (number, 1, total, total), at)


def test_a_page_after_the_judgement_is_late_and_pages_ahead_of_records_wait(spark):
    base = new_work_dir(spark, "test-late")
    sources = {name: f"{base}/{name}" for name in PROJECT_TABLES}
    stream = ExtractStream(spark, "project", sources, f"{base}/state")
    pages_schema, records_schema = (source.schema for source in stream.sources)

    def land(pages, records):
        spark.createDataFrame(pages, pages_schema).write.mode("append").parquet(sources["api_pages"])
        rows = [(e, f"page_{n:05}.json", n, 0, "{}") for e, n in records]
        spark.createDataFrame(rows, records_schema).write.mode("append").parquet(sources["api_records"])
        stream.run_available()

    start = datetime(2026, 1, 1)
    land([page("a", 1, 2, start), page("b", 1, 1, start + timedelta(hours=9))], [("a", 1)])
    assert stream.rejected().count() == 0  # records have only reached the first hour
    land([], [("b", 1)])
    assert [r.extract_id for r in stream.rejected().collect()] == ["a"]
    land([page("a", 2, 2, start + timedelta(hours=1))], [("a", 2)])
    assert [(r.extract_id, r.page_file) for r in stream.late_pages().collect()] == [("a", "page_00002.json")]
    stream.finish()
    assert sorted(r.extract_id for r in stream.rejected().collect()) == ["a", "b"]
