"""Job entry points: each takes a SparkSession and a landing folder and returns a DataFrame.

A landing folder holds the landed source tables (see :mod:`geoledger.sources.landed`).
Jobs that publish write below a fresh folder inside the cluster's shared checkpoint
folder and return what they published, read back. Jobs that only inspect (audits,
reports) return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.functions.codes import strip_spaces
from geoledger.operators import audits, bronze, changes, conform, headers, merge, quality, reports, spatial
from geoledger.operators.quality import Gate
from geoledger.plans.pipeline import (
    MissingInput,
    STAGE_INPUTS,
    STAGE_NAMES,
    TABLE_STAGE,
    Pipeline,
    StageStopped,
    outcomes_frame,
)
from geoledger.session import RunContext, local_rows, new_work_dir
from geoledger.sources.landed import read_landed_table, read_landing
from geoledger.sources.snapshots import append_history, publish_snapshot
from geoledger.streaming import ArrivalStream


def pipeline_for(spark: SparkSession, source_dir: str, label: str = "run", **options) -> Pipeline:
    """A pipeline over ``source_dir`` publishing to a fresh folder."""
    return Pipeline(spark, read_landing(spark, source_dir), new_work_dir(spark, label), **options)


def _published(pipeline: Pipeline, table: str) -> DataFrame:
    """Publish ``table`` (and what it needs) and read it back; a stop leaves it empty."""
    try:
        pipeline.ensure(table)
    except StageStopped:
        pass
    return pipeline.read_or_empty(table)


# ----------------------------------------------------------------------------- audits

def audit_record_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records or features whose raw JSON cannot serve as a record."""
    landing = read_landing(spark, source_dir)
    return audits.audit_record_path(
        audits.parsed_records(landing.api_records), audits.parsed_features(landing.flood_features)
    )


def audit_boundary_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boundary features, landed or sent in as drafts, whose properties text is not one JSON object."""
    return audits.audit_boundary_properties({
        "landed": read_landed_table(spark, source_dir, "boundary_features"),
        "draft": read_landed_table(spark, source_dir, "boundary_drafts"),
    })


def audit_project_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project records lacking a required key, or with a malformed location."""
    landing = read_landing(spark, source_dir)
    return audits.audit_project_required_fields(audits.parsed_records(landing.api_records))


def audit_flood_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flood features whose properties or geometry is not an object, or lacks a required attribute."""
    landing = read_landing(spark, source_dir)
    return audits.audit_flood_required_fields(audits.parsed_features(landing.flood_features))


def audit_project_pagination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project extract's pages against the paging contract."""
    landing = read_landing(spark, source_dir)
    return audits.audit_project_pagination(landing.api_pages, audits.page_record_counts(landing.api_records))


def audit_flood_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flood extract's pages against the layer's paging contract."""
    landing = read_landing(spark, source_dir)
    return audits.audit_flood_pages(landing.flood_pages, audits.page_feature_counts(landing.flood_features))


def audit_layer_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flood extract's layer metadata against the layer contract."""
    landing = read_landing(spark, source_dir)
    return audits.audit_layer_metadata(audits.parsed_layers(landing.flood_layers), landing.flood_pages)


def layer_schema_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of each flood extract's declared field list."""
    landing = read_landing(spark, source_dir)
    return audits.layer_schema_fingerprint(audits.parsed_layers(landing.flood_layers))


def repeated_project_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project pages repeating an earlier page's ordered contract ids."""
    landing = read_landing(spark, source_dir)
    return audits.repeated_project_pages(audits.parsed_records(landing.api_records))


def repeated_flood_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flood pages repeating an earlier page's ordered object ids."""
    landing = read_landing(spark, source_dir)
    layers = audits.parsed_layers(landing.flood_layers)
    return audits.repeated_flood_pages(
        audits.feature_object_id_text(audits.parsed_features(landing.flood_features), layers))


def reconcile_source_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records received per extract of both API sources against the declared total."""
    landing = read_landing(spark, source_dir)
    return audits.reconcile_source_totals(
        landing.api_pages, audits.page_record_counts(landing.api_records),
        landing.flood_pages, audits.page_feature_counts(landing.flood_features),
    )


def audit_boundary_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed boundary file's metadata and feature count."""
    return audits.audit_boundary_files(read_landing(spark, source_dir).boundary_features)


def audit_population_release(
    spark: SparkSession, source_dir: str, min_rows: int = settings.DEFAULT_POPULATION_MIN_ROWS
) -> DataFrame:
    """The population release against its contract."""
    return audits.audit_population_release(read_landing(spark, source_dir).population_stats, min_rows)


def match_header_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early workbook rows matched to canonical place fields."""
    return headers.match_header_aliases(read_landing(spark, source_dir).place_cells)


def detect_header_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one header (sheet, row) per workbook, or why there is none."""
    return headers.detect_header_row(headers.match_header_aliases(read_landing(spark, source_dir).place_cells))


def workbook_canonical_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical place rows of the selected workbook."""
    pipeline = pipeline_for(spark, source_dir, "canonical")
    rows = pipeline.canonical_rows().select("source_row_number", *settings.PLACE_FIELDS)
    if rows.isEmpty():
        raise StageStopped("workbook_canonical_rows", "workbook has no data rows")
    return rows


def rejected_extracts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every API extract the source audits reject, with its violation kinds."""
    return pipeline_for(spark, source_dir, "rejected").rejected_extracts()


def rejected_extract_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row held back by a rejected extract, for review."""
    pipeline = pipeline_for(spark, source_dir, "rejected-rows")
    return bronze.rejected_extract_rows(pipeline.project_audit, pipeline.flood_audit)


def flood_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flood extracts whose declared fields differ from the extract before."""
    return audits.layer_schema_drift(audits.parsed_layers(read_landing(spark, source_dir).flood_layers))


# ----------------------------------------------------------------------------- stages

def ingest_project_api(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze project table from accepted project-API extracts."""
    return _published(pipeline_for(spark, source_dir, "ingest-project"), "bronze_projects")


def ingest_flood_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze flood table from accepted flood-layer extracts."""
    return _published(pipeline_for(spark, source_dir, "ingest-flood"), "bronze_flood")


def ingest_place_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze place master from the one publication workbook."""
    return _published(pipeline_for(spark, source_dir, "ingest-places"), "bronze_places")


def ingest_population_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed population count per place code, when the release passes its audit."""
    return _published(pipeline_for(spark, source_dir, "ingest-population"), "bronze_population")


def ingest_boundary_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bronze row per boundary feature, when every boundary file passes its audit."""
    return _published(pipeline_for(spark, source_dir, "ingest-boundaries"), "bronze_boundaries")


def build_silver_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current place table."""
    return _published(pipeline_for(spark, source_dir, "silver-places"), "places")


def build_silver_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population counts with current place names and levels."""
    return _published(pipeline_for(spark, source_dir, "silver-population"), "population")


def build_silver_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One shape per current place code."""
    return _published(pipeline_for(spark, source_dir, "silver-boundaries"), "boundaries")


def build_silver_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged, place-assigned and flagged silver projects."""
    return _published(pipeline_for(spark, source_dir, "silver-projects"), "projects")


def validate_silver_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """This run's eight quality results, as appended to the check history."""
    pipeline = pipeline_for(spark, source_dir, "validate")
    _published(pipeline, "dq_results")
    history = pipeline.read_or_empty("dq_results")
    return history.where(F.col("run_id") == pipeline.run.run_id).orderBy("severity", "check_name")


def failed_stop_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run's failed stop checks, read from the check history after validation appended to it."""
    pipeline = pipeline_for(spark, source_dir, "stop-checks")
    _published(pipeline, "dq_results")
    return quality.failed_stop_checks(pipeline.read_or_empty("dq_results"), pipeline.run.run_id)


def run_all_stages(
    spark: SparkSession, source_dir: str, run_mode: str = "full",
    population_min_rows: int = settings.DEFAULT_POPULATION_MIN_ROWS,
) -> DataFrame:
    """Run every stage in order, stopping at the first stage that refuses to publish."""
    pipeline = pipeline_for(
        spark, source_dir, "all-stages", run=RunContext().with_mode(run_mode),
        population_min_rows=population_min_rows,
    )
    return outcomes_frame(spark, pipeline.run_stages(list(STAGE_NAMES)))


def resume_from_stage(
    spark: SparkSession,
    source_dir: str,
    start_stage: str = "ingest_population_release",
    stop_stage: str | None = None,
    warehouse: str | None = None,
    population_min_rows: int = settings.DEFAULT_POPULATION_MIN_ROWS,
) -> DataFrame:
    """Restart a run at ``start_stage`` over tables published earlier in ``warehouse``.

    Without a warehouse, the stages before ``start_stage`` are first run into a fresh
    one, standing in for the earlier, stopped run.
    """
    landing = read_landing(spark, source_dir)
    if start_stage not in STAGE_NAMES:
        raise ValueError(f"unknown stage {start_stage}")
    start = STAGE_NAMES.index(start_stage)
    end = STAGE_NAMES.index(stop_stage) + 1 if stop_stage else len(STAGE_NAMES)
    if warehouse is None:
        warehouse = new_work_dir(spark, "resume")
        Pipeline(spark, landing, warehouse, population_min_rows=population_min_rows).run_stages(
            list(STAGE_NAMES[:start]))
    pipeline = Pipeline(spark, landing, warehouse, population_min_rows=population_min_rows)
    stages = list(STAGE_NAMES[start:end])
    first_inputs = [t for s in stages for t in _inputs_from_before(s, start)]
    missing = [t for t in first_inputs if not pipeline.has(t)]
    if missing:
        raise StageStopped(start_stage, f"input tables absent: {sorted(set(missing))}")
    return outcomes_frame(spark, pipeline.run_stages(stages))


def _inputs_from_before(stage: str, start: int) -> list[str]:
    """Input tables of ``stage`` that stages before position ``start`` publish."""
    return [t for t in STAGE_INPUTS.get(stage, ()) if STAGE_NAMES.index(TABLE_STAGE[t]) < start]


def sample_run(
    spark: SparkSession, source_dir: str, n: int = 1,
    population_min_rows: int = settings.DEFAULT_POPULATION_MIN_ROWS,
) -> DataFrame:
    """A trial run on the first ``n`` pages of every API extract, written to '_sample' tables."""
    pipeline = pipeline_for(
        spark, source_dir, "sample", run=RunContext().with_mode("sample"), sample_pages=n,
        population_min_rows=population_min_rows,
    )
    return outcomes_frame(spark, pipeline.run_stages(list(STAGE_NAMES)))


# ------------------------------------------------------------------------ merge parts

def _bronze_sources(spark: SparkSession, source_dir: str, label: str) -> tuple[Pipeline, DataFrame, DataFrame]:
    pipeline = pipeline_for(spark, source_dir, label)
    projects = _published(pipeline, "bronze_projects")
    flood = _published(pipeline, "bronze_flood")
    return pipeline, projects, flood


def collapse_flood_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per flood contract from its lowest-id feature."""
    _, _, flood = _bronze_sources(spark, source_dir, "collapse")
    return merge.collapse_flood_contracts(flood)


def flood_value_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flood contracts whose features disagree on ABC or contract cost."""
    _, _, flood = _bronze_sources(spark, source_dir, "conflicts")
    return merge.flood_value_conflicts(flood)


def merge_project_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per contract across both sources, with survivorship and provenance."""
    pipeline, projects, flood = _bronze_sources(spark, source_dir, "merge")
    merged, _, _ = pipeline.merged_projects(projects, flood)
    return merged


def split_contract_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts that the merge kept apart although their ids differ only in case or white space."""
    return reports.split_contract_ids(merge_project_sources(spark, source_dir))


def trace_project_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed records behind every merged contract, with a digest of each."""
    _, projects, flood = _bronze_sources(spark, source_dir, "trace")
    return merge.trace_sources(projects, flood)


def flood_only_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flood contracts without a project record of the same id."""
    _, projects, flood = _bronze_sources(spark, source_dir, "flood-only")
    return merge.flood_only_contracts(merge.collapse_flood_contracts(flood), merge.keep_keyed(projects))


def reconcile_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged rows against project rows plus flood-only contracts."""
    pipeline, projects, flood = _bronze_sources(spark, source_dir, "reconcile")
    merged, kept, collapsed = pipeline.merged_projects(projects, flood)
    return merge.reconcile_merge(kept, merge.flood_only_contracts(collapsed, kept), merged)


# ----------------------------------------------------------------------- spatial parts

def matchable_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current city and municipality shapes usable for place assignment."""
    pipeline = pipeline_for(spark, source_dir, "matchable")
    return spatial.matchable_boundaries(_published(pipeline, "boundaries"), pipeline.rules.matchable_levels)


def polygon_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matchable shapes as polygon parts with rings and bounding boxes."""
    pipeline = pipeline_for(spark, source_dir, "parts")
    return spatial.polygon_parts(
        spatial.matchable_boundaries(_published(pipeline, "boundaries"), pipeline.rules.matchable_levels))


def assign_places_to_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each merged contract's point assigned to the one place containing it."""
    pipeline, projects, flood = _bronze_sources(spark, source_dir, "assign")
    merged, _, _ = pipeline.merged_projects(projects, flood)
    parts = spatial.polygon_parts(
        spatial.matchable_boundaries(_published(pipeline, "boundaries"), pipeline.rules.matchable_levels))
    located = spatial.assign_places_to_points(
        merged.select("contract_id", "latitude", "longitude"), parts, pipeline.rules.grid_size)
    return located.select("contract_id", "latitude", "longitude", "psgc_code", "place_match_count")


# ---------------------------------------------------------------------- quality parts

def duplicate_surplus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows beyond one per key in each published table."""
    pipeline = pipeline_for(spark, source_dir, "surplus")
    targets = [
        ("bronze_projects", "contract_id"), ("bronze_flood", "object_id"), ("places", "psgc_code"),
        ("population", "psgc_code"), ("boundaries", "psgc_code"), ("projects", "contract_id"),
    ]
    frames = [
        quality.duplicate_surplus(_published(pipeline, table), key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "surplus", "repeated_keys")
        for table, key in targets
    ]
    return audits.union_all(frames)


def evaluate_row_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six standard row checks over silver projects in one pass."""
    pipeline = pipeline_for(spark, source_dir, "row-checks")
    return quality.evaluate_checks(_published(pipeline, "projects"), quality.standard_project_checks())


def bronze_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bronze candidate's rows against records received, and its invalid rows."""
    pipeline = pipeline_for(spark, source_dir, "bronze-gates")
    builders = [
        ("bronze_projects", pipeline.bronze_projects_candidate),
        ("bronze_flood", pipeline.bronze_flood_candidate),
        ("bronze_places", pipeline.bronze_places_candidate),
        ("bronze_population", lambda: pipeline.bronze_population_candidate(check_audit=False)),
        ("bronze_boundaries", lambda: pipeline.bronze_boundaries_candidate(check_audit=False)),
    ]
    frames = []
    for table, build in builders:
        try:
            candidate, gate = build()
        except StageStopped:
            candidate, gate = local_rows(spark, [], "x int"), Gate(0)
        frames.append(
            quality.gate_counts(candidate, gate).select(
                F.lit(table).alias("table_name"), F.lit(gate.expected_rows).cast("long").alias("expected_rows"),
                F.col("rows").alias("candidate_rows"), "invalid_rows",
                ((F.col("rows") == F.lit(gate.expected_rows)) & (F.col("invalid_rows") == 0)).alias("passed"),
            )
        )
    return audits.union_all(frames)


def key_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver candidate's rows, distinct keys and invalid rows against its expected count."""
    pipeline = pipeline_for(spark, source_dir, "key-gates")
    for table in ("bronze_projects", "bronze_flood", "bronze_places", "bronze_population", "bronze_boundaries"):
        _published(pipeline, table)
    for table in ("places", "boundaries"):
        _published(pipeline, table)
    blank_key = F.col("contract_id").isNull() | (F.length(strip_spaces("contract_id")) == 0)
    rows = []
    projects = pipeline.read_or_empty("bronze_projects")
    rows.append(("bronze_projects_keys", projects, Gate(None, "contract_id", blank_key)))
    rows.append(("overrides", pipeline.overrides(), Gate(None, "old_psgc_code", F.lit(False))))
    for table, build in (("places", pipeline.places_candidate), ("population", pipeline.population_candidate),
                         ("boundaries", pipeline.boundaries_candidate)):
        try:
            candidate, gate = build()
        except (StageStopped, MissingInput):
            candidate, gate = local_rows(spark, [], "psgc_code string"), Gate(0, "psgc_code", None)
        rows.append((table, candidate, gate))
    if pipeline.has("places") and pipeline.has("boundaries"):
        merged, kept, collapsed = pipeline.merged_projects(projects, pipeline.read_or_empty("bronze_flood"))
        expected = merge.reconcile_merge(kept, merge.flood_only_contracts(collapsed, kept), merged).first()
        silver = pipeline.silver_projects(merged, pipeline.read("boundaries"), pipeline.read("places"))
        rows.append(("projects", silver, Gate(expected["expected_rows"], "contract_id", blank_key)))
    else:
        rows.append(("projects", local_rows(spark, [], "contract_id string"), Gate(0, "contract_id", None)))
    frames = [
        quality.gate_report_row(
            name, quality.gate_counts(df, gate), F.lit(gate.expected_rows).cast("long"), with_keys=True)
        for name, df, gate in rows
    ]
    return audits.union_all(frames)


def publish_project_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the project ingest's rows behind a gate and read back the target."""
    pipeline = pipeline_for(spark, source_dir, "publish")
    candidate, gate = pipeline.bronze_projects_candidate()
    cols = ["extract_id", "source_file", "source_position", "contract_id", "source_record_json"]
    target = f"{pipeline.warehouse}/snapshot"
    keyed = Gate(gate.expected_rows, ("extract_id", "source_file", "source_position"), gate.invalid)
    publish_snapshot(candidate.select(*cols), target, keyed)
    return pipeline.spark.read.parquet(target) if pipeline.has("snapshot") else local_rows(
        spark, [], "extract_id string, source_file string, source_position int, contract_id string, "
            "source_record_json string")


def append_check_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append a validation run's results to a fresh check history and return the history."""
    pipeline = pipeline_for(spark, source_dir, "history")
    _published(pipeline, "projects")
    results = pipeline.quality_results()
    return append_history(results, f"{pipeline.warehouse}/check_history")


# ------------------------------------------------------------------------------ reports

def place_budget_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts and reported budget per assigned place, by source and match status."""
    return reports.place_budget_rollup(build_silver_projects(spark, source_dir))


def regional_allocation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, budgets and budget per resident of every region and province, those without projects included."""
    pipeline = pipeline_for(spark, source_dir, "regions")
    return reports.regional_allocation(_published(pipeline, "projects"), pipeline.read_or_empty("places"))


def reconcile_population_counts(spark: SparkSession, source_dir: str, population_min_rows: int = 0) -> DataFrame:
    """Released population per place against the place workbook and the sum of its parts.

    A partial release is compared too. No rows when either table could not be published.
    """
    pipeline = pipeline_for(spark, source_dir, "population-check", population_min_rows=population_min_rows)
    places, population = _published(pipeline, "places"), _published(pipeline, "bronze_population")
    report = reports.reconcile_population(places, population)
    return report if pipeline.has("places") and pipeline.has("bronze_population") else report.limit(0)


def flood_contract_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every place in which a flood contract's features lie, with the place of its project row."""
    pipeline = pipeline_for(spark, source_dir, "flood-places")
    projects = _published(pipeline, "projects")
    features = merge.keep_keyed(pipeline.read_or_empty("bronze_flood")).select("contract_id", "latitude", "longitude")
    shapes = spatial.matchable_boundaries(pipeline.read_or_empty("boundaries"), pipeline.rules.matchable_levels)
    located = spatial.assign_places_to_points(features, spatial.polygon_parts(shapes), pipeline.rules.grid_size)
    return reports.flood_contract_places(located, projects, pipeline.read_or_empty("places"))


def contractor_workload_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, budgets, places and the peak of contracts under way, per contractor."""
    return reports.contractor_workload(build_silver_projects(spark, source_dir))


def project_changes_between_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts that the newest accepted extract of each API source added, removed or changed."""
    later = pipeline_for(spark, source_dir, "later-run")
    after = _published(later, "projects")
    earlier = later.without_extracts(later.newest_extract("project"), later.newest_extract("flood"), new_work_dir(spark, "earlier-run"))
    return changes.snapshot_changes(
        _published(earlier, "projects"), after, "contract_id",
        ignored=("dpwh_source_run_id", "flood_source_run_id", "silver_run_id", "silver_load_ts"),
    )


def stream_late_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages of the landing log that arrived after their extract was judged, read as a stream."""
    stream = ArrivalStream(spark, f"{source_dir.rstrip('/')}/page_arrivals*.parquet", new_work_dir(spark, "arrivals"))
    stream.run_available()
    return stream.late_pages()


def match_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects per source and match status with review-flag counts."""
    return reports.match_status_summary(build_silver_projects(spark, source_dir))


def code_conformance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every carried place code, normalised, checked for validity and against the master."""
    pipeline = pipeline_for(spark, source_dir, "codes")
    landing = pipeline.landing
    return conform.code_conformance_report(
        landing.population_stats, landing.boundary_features, landing.code_overrides, _published(pipeline, "places"))


def flagship(spark: SparkSession, source_dir: str) -> DataFrame:
    """The budget rollup by place: the pipeline's headline question."""
    return place_budget_rollup(spark, source_dir)

