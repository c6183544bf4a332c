"""The public-works pipeline: ten stages from landed sources to validated silver tables.

Each stage builds a candidate DataFrame from landed tables or from tables published by
earlier stages, checks it against its gate, and only then replaces its published table.
Stages talk to each other only through published tables, so a run can resume from any
stage. One SparkSession runs every stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.functions.codes import is_ten_digits, strip_spaces
from geoledger.operators import audits, bronze, conform, headers, joins, merge, quality, spatial
from geoledger.operators.quality import Gate
from geoledger.session import RunContext, ensure_checkpoint_dir, local_rows
from geoledger.sources.landed import Landing
from geoledger.sources.snapshots import append_history, publish_snapshot, read_snapshot, snapshot_exists

# Stage names in run order, with the table each one writes.
STAGES: tuple[tuple[str, str], ...] = (
    ("ingest_project_api", "bronze_projects"),
    ("ingest_flood_layer", "bronze_flood"),
    ("ingest_place_workbook", "bronze_places"),
    ("ingest_population_release", "bronze_population"),
    ("ingest_boundary_files", "bronze_boundaries"),
    ("build_silver_places", "places"),
    ("build_silver_population", "population"),
    ("build_silver_boundaries", "boundaries"),
    ("build_silver_projects", "projects"),
    ("validate_silver_projects", "dq_results"),
)
STAGE_NAMES = tuple(s for s, _ in STAGES)
STAGE_TABLE = dict(STAGES)
# Published tables each stage reads.
STAGE_INPUTS: dict[str, tuple[str, ...]] = {
    "build_silver_places": ("bronze_places",),
    "build_silver_population": ("bronze_population", "places"),
    "build_silver_boundaries": ("bronze_boundaries", "places"),
    "build_silver_projects": ("bronze_projects", "bronze_flood", "boundaries", "places"),
    "validate_silver_projects": ("projects", "bronze_projects", "bronze_flood"),
}
TABLE_STAGE = {t: s for s, t in STAGES}
# Tables derived from the paged APIs; a sample run writes them under a '_sample' name.
API_DERIVED = frozenset({
    "bronze_projects", "bronze_flood", "projects", "dq_results",
    "rejected_project_extracts", "rejected_flood_extracts", "flood_schema_fingerprints", "run_log",
})
PUBLISHED, STOPPED = "PUBLISHED", "STOPPED"
STAGE_REPORT_SCHEMA = "stage_order int, stage string, table_name string, status string, row_count bigint"


class StageStopped(RuntimeError):
    """A stage refused to publish; earlier tables stay, this stage's table keeps its old content."""

    def __init__(self, stage: str, reason: str):
        super().__init__(f"{stage} stopped: {reason}")
        self.stage = stage
        self.reason = reason


class MissingInput(RuntimeError):
    """A stage's input table has not been published."""


@dataclass
class StageOutcome:
    stage_order: int
    stage: str
    table_name: str
    status: str
    row_count: int | None
    reason: str | None = None


@dataclass
class Pipeline:
    """One run of the pipeline over a landing batch, publishing below ``warehouse``."""

    spark: SparkSession
    landing: Landing
    warehouse: str
    run: RunContext = field(default_factory=RunContext)
    rules: settings.ProjectRules = settings.DEFAULT_RULES
    population_min_rows: int = settings.DEFAULT_POPULATION_MIN_ROWS
    population_year: int = settings.DEFAULT_POPULATION_YEAR
    max_pages: int = settings.DEFAULT_MAX_PAGES
    sample_pages: int | None = None
    workbook_name: str | None = None
    #: Tables taken over from another run, by name; their stages do not run again.
    known: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        ensure_checkpoint_dir(self.spark)
        self._done: set[str] = {TABLE_STAGE[table] for table in self.known}

    # ------------------------------------------------------------------ tables
    def table_name(self, table: str) -> str:
        return f"{table}_sample" if self.sample_pages is not None and table in API_DERIVED else table

    def table_path(self, table: str) -> str:
        return f"{self.warehouse.rstrip('/')}/{self.table_name(table)}"

    def read(self, table: str) -> DataFrame:
        if table in self.known:
            return self.known[table]
        path = self.table_path(table)
        if not snapshot_exists(self.spark, path):
            raise MissingInput(f"table {self.table_name(table)} has not been published at {path}")
        return self.spark.read.parquet(path)

    def has(self, table: str) -> bool:
        return table in self.known or snapshot_exists(self.spark, self.table_path(table))

    def read_or_empty(self, table: str) -> DataFrame:
        """The published table, or no rows with its schema when the stage never published."""
        return self.known[table] if table in self.known else read_snapshot(self.spark, self.table_path(table), TABLE_SCHEMAS[table])

    # ------------------------------------------------------------------ audits
    @cached_property
    def project_audit(self) -> bronze.ProjectAudit:
        return bronze.ProjectAudit.of(
            self.landing.api_pages, self.landing.api_records, self.max_pages, self.sample_pages)

    @cached_property
    def flood_audit(self) -> bronze.FloodAudit:
        return bronze.FloodAudit.of(
            self.landing.flood_layers, self.landing.flood_pages, self.landing.flood_features,
            self.max_pages, self.sample_pages)

    def rejected_extracts(self) -> DataFrame:
        return bronze.rejected_extracts_report(self.project_audit.findings(), self.flood_audit.findings())

    def newest_extract(self, source: str) -> str | None:
        """The accepted extract of ``project`` or ``flood`` whose last page was fetched latest; ties go to the greater id.

        Reads the record of rejected extracts, so the source's bronze stage has to have run.
        """
        pages = self.landing.api_pages if source == "project" else self.landing.flood_pages
        rejected = self.spark.read.parquet(self.table_path(f"rejected_{source}_extracts")).select("extract_id")
        last = pages.groupBy("extract_id").agg(F.max("fetched_at").alias("fetched_at")).join(rejected, "extract_id", "left_anti")
        newest = last.orderBy(F.desc("fetched_at"), F.desc("extract_id")).first()
        return newest.extract_id if newest else None

    def without_extracts(self, project: str | None, flood: str | None, warehouse: str) -> "Pipeline":
        """The run over this landing as it was before one extract of each API source; None leaves a source as it is.

        Extracts are judged one by one and the other sources are the same, so that run takes over
        the tables that this one published before its merge, without the rows of the two extracts.
        """
        left_out = {"bronze_projects": project, "bronze_flood": flood}
        known = {}
        for stage, table in STAGES:
            if stage in self._done and table not in ("projects", "dq_results"):
                rows, extract = self.read(table), left_out.get(table)
                known[table] = rows if extract is None else rows.where(F.col("extract_id") != extract)
        return replace(self, landing=self.landing.without_extracts(project, flood), warehouse=warehouse, known=known)

    # -------------------------------------------------------------- candidates
    def _judge(self, source: str, findings: DataFrame, totals: DataFrame) -> tuple[DataFrame, int]:
        """Reject extracts with findings; returns their ids and the records expected from the rest.

        The per-extract report (one row per rejected extract) is materialised once, written
        beside the bronze tables as the quarantine record, and its ids filter the records.
        """
        report = bronze.rejected_extracts_report(findings).checkpoint(eager=True)
        report.write.mode("overwrite").parquet(self.table_path(f"rejected_{source}_extracts"))
        rejected = joins.broadcast_if_bounded(report.select("extract_id"), report.count())
        expected = totals.join(rejected, "extract_id", "left_anti").agg(F.sum("received").alias("n")).first()["n"]
        return rejected, int(expected or 0)

    def bronze_projects_candidate(self) -> tuple[DataFrame, Gate]:
        audit = self.project_audit
        rejected, expected = self._judge("project", audit.findings(), audit.totals)
        accepted = audit.records.join(rejected, "extract_id", "left_anti")
        return bronze.bronze_projects(accepted, self.run), Gate(expected, None, F.col("contract_id").isNull())

    def bronze_flood_candidate(self) -> tuple[DataFrame, Gate]:
        audit = self.flood_audit
        audit.fingerprints.write.mode("overwrite").parquet(self.table_path("flood_schema_fingerprints"))
        rejected, expected = self._judge("flood", audit.findings(), audit.totals)
        accepted = audit.features.join(rejected, "extract_id", "left_anti")
        return bronze.bronze_flood(accepted, self.run), Gate(expected, None, F.col("object_id").isNull())

    def workbook_layout(self) -> DataFrame:
        """The selected workbook's header layout, or no row."""
        cells = self.landing.place_cells
        chosen = headers.select_workbook(cells, self.workbook_name)
        layouts = headers.detect_header_row(headers.match_header_aliases(cells))
        return layouts.join(chosen, "file_name")

    def canonical_rows(self) -> DataFrame:
        layout = self.workbook_layout().where(F.col("status") == "found")
        return headers.workbook_canonical_rows(self.landing.place_cells, layout)

    def bronze_places_candidate(self) -> tuple[DataFrame, Gate]:
        layout = self.workbook_layout().collect()
        if len(layout) != 1:
            raise StageStopped("ingest_place_workbook", "no single publication workbook")
        if layout[0]["status"] != "found":
            raise StageStopped("ingest_place_workbook", f"header row {layout[0]['status']}")
        rows = self.canonical_rows().checkpoint(eager=True)
        expected = rows.count()
        if expected == 0:
            raise StageStopped("ingest_place_workbook", "workbook has no data rows")
        invalid = ~F.coalesce(is_ten_digits("psgc_code"), F.lit(False)) | F.col("name").isNull() | (F.col("name") == "")
        return bronze.bronze_places(rows, self.run), Gate(expected, None, invalid)

    def bronze_population_candidate(self, check_audit: bool = True) -> tuple[DataFrame, Gate]:
        stats = self.landing.population_stats
        if check_audit:
            found = audits.audit_population_release(stats, self.population_min_rows).limit(1).collect()
            if found:
                raise StageStopped("ingest_population_release", f"release audit: {found[0]['violation']}")
        expected = stats.count()
        candidate = bronze.bronze_population(stats, self.run, self.population_year)
        return candidate, Gate(expected, None, F.col("population") < 0)

    def bronze_boundaries_candidate(self, check_audit: bool = True) -> tuple[DataFrame, Gate]:
        features = self.landing.boundary_features
        if check_audit:
            found = audits.audit_boundary_files(features).limit(1).collect()
            if found:
                raise StageStopped("ingest_boundary_files", f"boundary audit: {found[0]['violation']}")
        expected = features.count()
        invalid = (
            ~F.coalesce(is_ten_digits("psgc_code"), F.lit(False))
            | F.col("administrative_level").isNull() | F.col("geometry_json").isNull()
        )
        return bronze.bronze_boundaries(features, self.run), Gate(expected, None, invalid)

    def places_candidate(self) -> tuple[DataFrame, Gate]:
        source = self.read("bronze_places")
        invalid = (
            F.col("psgc_code").isNull() | ~F.coalesce(is_ten_digits("psgc_code"), F.lit(False))
            | F.col("name").isNull() | (F.col("name") == "")
        )
        return conform.conform_places(source, self.run.load_ts), Gate(source.count(), "psgc_code", invalid)

    def population_candidate(self) -> tuple[DataFrame, Gate]:
        source = self.read("bronze_population")
        candidate = conform.conform_population(source, self.read("places"), self.run.load_ts)
        invalid = F.col("psgc_code").isNull() | (F.col("population") < 0)
        return candidate, Gate(source.count(), "psgc_code", invalid)

    def overrides(self) -> DataFrame:
        return conform.override_rows(self.landing.code_overrides)

    def boundaries_candidate(self) -> tuple[DataFrame, Gate]:
        overrides = self.overrides()
        gate = quality.evaluate_gate(overrides, Gate(None, "old_psgc_code", None))
        if not gate.passed:
            raise StageStopped("build_silver_boundaries", f"override old codes repeat ({gate.describe()})")
        source = self.read("bronze_boundaries")
        remapped = conform.apply_code_overrides(source, overrides)
        candidate = conform.conform_boundaries(remapped, self.read("places"), self.run.load_ts)
        invalid = F.col("psgc_code").isNull() | F.col("geometry_json").isNull()
        return candidate, Gate(source.count(), "psgc_code", invalid)

    def merged_projects(self, projects: DataFrame, flood: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Merged rows, kept project rows and collapsed flood contracts."""
        kept = merge.keep_keyed(projects)
        collapsed = merge.collapse_flood_contracts(flood, with_conflict_flag=True)
        return merge.merge_sources(kept, collapsed, self.rules), kept, collapsed

    def silver_projects(self, merged: DataFrame, boundaries: DataFrame, places: DataFrame) -> DataFrame:
        return assemble_silver_projects(merged, boundaries, places, self.run, self.rules)

    def projects_candidate(self) -> tuple[DataFrame, Gate]:
        projects = self.read("bronze_projects")
        invalid_key = F.col("contract_id").isNull() | (F.length(strip_spaces("contract_id")) == 0)
        before = quality.evaluate_gate(projects, Gate(None, "contract_id", invalid_key))
        if not before.passed:
            raise StageStopped("build_silver_projects", f"project contract ids before the merge: {before.describe()}")
        flood = self.read("bronze_flood")
        merged, kept, _ = self.merged_projects(projects, flood)
        # Ids alone tell how many rows to expect; the gate counts the merged rows as they are written.
        flood_ids = merge.keep_keyed(flood).select("contract_id").distinct()
        expected = kept.count() + merge.flood_only_contracts(flood_ids, kept).count()
        candidate = self.silver_projects(merged, self.read("boundaries"), self.read("places"))
        return candidate, Gate(expected, "contract_id", invalid_key)

    def quality_results(self) -> DataFrame:
        projects = self.read("projects")
        kept = merge.keep_keyed(self.read("bronze_projects"))
        collapsed = merge.collapse_flood_contracts(self.read("bronze_flood"))
        recon = merge.reconcile_merge(kept, merge.flood_only_contracts(collapsed, kept), projects)
        return quality.quality_report(
            projects, recon, self.run.run_id, self.run.run_mode, self.run.load_ts,
            table_name=self.table_name("projects"),
        )

    # ------------------------------------------------------------------ stages
    def _publish(self, stage: str, candidate: DataFrame, gate: Gate) -> int:
        result = publish_snapshot(candidate, self.table_path(STAGE_TABLE[stage]), gate)
        if not result.passed:
            raise StageStopped(stage, f"gate failed: {result.gate.describe()}")
        return int(result.written_rows or 0)

    def run_stage(self, stage: str) -> int:
        """Run one stage; returns the published row count or raises :class:`StageStopped`."""
        for table in STAGE_INPUTS.get(stage, ()):
            if not self.has(table):
                raise MissingInput(f"{stage} needs {self.table_name(table)}, which has not been published")
        if stage == "validate_silver_projects":
            results = self.quality_results().checkpoint(eager=True)
            history = append_history(results, self.table_path("dq_results"))
            failed = quality.failed_stop_checks(results, self.run.run_id).select("check_name").collect()
            if failed:
                raise StageStopped(stage, "failed stop checks: " + ", ".join(sorted(r[0] for r in failed)))
            return history.count()
        builders = {
            "ingest_project_api": self.bronze_projects_candidate,
            "ingest_flood_layer": self.bronze_flood_candidate,
            "ingest_place_workbook": self.bronze_places_candidate,
            "ingest_population_release": self.bronze_population_candidate,
            "ingest_boundary_files": self.bronze_boundaries_candidate,
            "build_silver_places": self.places_candidate,
            "build_silver_population": self.population_candidate,
            "build_silver_boundaries": self.boundaries_candidate,
            "build_silver_projects": self.projects_candidate,
        }
        candidate, gate = builders[stage]()
        return self._publish(stage, candidate, gate)

    def run_stages(self, stages: list[str]) -> list[StageOutcome]:
        """Run ``stages`` in pipeline order, stopping at the first stage that stops."""
        outcomes: list[StageOutcome] = []
        for order, (stage, table) in enumerate(STAGES, start=1):
            if stage not in stages:
                continue
            try:
                rows = self.run_stage(stage)
                self._done.add(stage)
                outcomes.append(StageOutcome(order, stage, self.table_name(table), PUBLISHED, rows))
            except (StageStopped, spatial.NoMatchableShapes) as stop:
                reason = getattr(stop, "reason", str(stop))
                outcomes.append(StageOutcome(order, stage, self.table_name(table), STOPPED, None, reason))
                break
        self._log(outcomes)
        return outcomes

    def _log(self, outcomes: list[StageOutcome]) -> None:
        """Append the stages that ran, with the reason of a stop, to the run log."""
        if not outcomes:
            return
        rows = [(self.run.run_id, o.stage_order, o.stage, o.table_name, o.status, o.row_count, o.reason)
                for o in outcomes]
        log = local_rows(
            self.spark, rows, "run_id string, stage_order int, stage string, table_name string, status string, "
                              "row_count bigint, reason string")
        log.write.mode("append").parquet(self.table_path("run_log"))

    def ensure(self, *tables: str) -> None:
        """Publish ``tables`` and what they depend on, once per pipeline; raise if a needed stage stops."""
        needed: list[str] = []

        def visit(table: str) -> None:
            stage = TABLE_STAGE[table]
            for dep in STAGE_INPUTS.get(stage, ()):
                visit(dep)
            if stage not in needed:
                needed.append(stage)

        for t in tables:
            visit(t)
        for outcome in self.run_stages([s for s in needed if s not in self._done]):
            if outcome.status == STOPPED:
                raise StageStopped(outcome.stage, outcome.reason or "")


def assemble_silver_projects(
    merged: DataFrame,
    boundaries: DataFrame,
    places: DataFrame,
    run: RunContext,
    rules: settings.ProjectRules = settings.DEFAULT_RULES,
) -> DataFrame:
    """Assign places to merged contracts, enrich, flag and stamp them as silver project rows.

    ``merged`` comes from :func:`geoledger.operators.merge.merge_sources`; ``boundaries`` and
    ``places`` are the silver boundary and place tables.
    """
    parts = spatial.polygon_parts(spatial.matchable_boundaries(boundaries, rules.matchable_levels))
    located = spatial.assign_places_to_points(merged, parts, rules.grid_size)
    enriched = conform.enrich_with_place(located, places)
    status = quality.match_status(
        F.col("latitude"), F.col("longitude"), F.col("place_match_count"), F.col("psgc_code"),
        F.col("code_in_master"),
    )
    flagged = quality.review_flags(enriched.withColumn("psgc_match_status", status), rules)
    return flagged.select(
        *[c for c in SILVER_PROJECT_COLUMNS if c not in ("silver_load_ts", "silver_run_id")],
        F.lit(run.load_ts).cast("timestamp").alias("silver_load_ts"),
        F.lit(run.run_id).alias("silver_run_id"),
    )


def outcomes_frame(spark: SparkSession, outcomes: list[StageOutcome]) -> DataFrame:
    rows = [(o.stage_order, o.stage, o.table_name, o.status, o.row_count) for o in outcomes]
    return local_rows(spark, rows, STAGE_REPORT_SCHEMA)


SILVER_PROJECT_COLUMNS = (
    "contract_id", "description", "category", "status", "reported_budget", "flood_abc", "flood_contract_cost",
    "amount_paid", "progress", "infra_year", "program_name", "source_of_funds", "contractor", "start_date",
    "completion_date", "reported_region", "reported_province", "reported_municipality", "deo", "latitude",
    "longitude", "flood_infra_type", "flood_type_of_work", "flood_record_count", "flood_value_conflict_flag",
    "in_dpwh_source", "in_flood_source", "project_source", "dpwh_source_run_id", "flood_source_run_id",
    "psgc_code", "place_name", "place_level", "psgc_match_status", "amount_paid_zero_flag",
    "progress_out_of_range_flag", "coordinate_outside_philippines_flag", "amount_paid_over_budget_flag",
    "silver_load_ts", "silver_run_id",
)


# Published schema of every stage table, used to read a table that was never published as empty.
TABLE_SCHEMAS: dict[str, str] = {
    "bronze_projects": (
        "extract_id string, source_file string, source_position int, contract_id string, description string, "
        "category string, status string, reported_budget decimal(18,2), amount_paid decimal(18,2), "
        "progress decimal(7,3), infra_year int, program_name string, source_of_funds string, contractor string, "
        "start_date date, completion_date date, reported_region string, deo string, latitude double, "
        "longitude double, source_record_json string, run_id string, load_ts timestamp"
    ),
    "bronze_flood": (
        "extract_id string, source_file string, source_position int, object_id bigint, contract_id string, "
        "project_id string, project_component_id string, description string, infra_type string, "
        "type_of_work string, reported_region string, reported_province string, reported_municipality string, "
        "deo string, abc decimal(18,2), contract_cost decimal(18,2), infra_year int, start_date date, "
        "completion_date date, contractor string, latitude double, longitude double, source_record_json string, "
        "geometry_json string, run_id string, load_ts timestamp"
    ),
    "bronze_places": (
        "psgc_code string, name string, geographic_level string, correspondence_code string, old_name string, "
        "city_classification string, income_classification string, urban_rural string, population_2024 bigint, "
        "source_row_number bigint, source_sheet string, source_header_row int, source_file string, "
        "source_record_json string, run_id string, load_ts timestamp"
    ),
    "bronze_population": (
        "psgc_code string, parameter_code string, population bigint, population_year int, source_position bigint, "
        "source_record_json string, run_id string, load_ts timestamp"
    ),
    "bronze_boundaries": (
        "source_path string, source_position bigint, source_feature_id string, psgc_code string, "
        "administrative_level string, properties_json string, geometry_json string, source_psgc_version string, "
        "source_boundary_version string, run_id string, load_ts timestamp"
    ),
    "places": (
        "psgc_code string, name string, geographic_level string, correspondence_code string, old_name string, "
        "city_classification string, income_classification string, urban_rural string, population_2024 bigint, "
        "normalized_name string, source_run_id string, load_ts timestamp"
    ),
    "population": (
        "psgc_code string, place_name string, geographic_level string, population bigint, population_year int, "
        "psgc_match_status string, source_run_id string, load_ts timestamp"
    ),
    "boundaries": (
        "psgc_code string, source_psgc_code string, place_name string, administrative_level string, "
        "geometry_json string, properties_json string, source_psgc_version string, source_boundary_version string, "
        "code_override_reason string, psgc_match_status string, source_run_id string, load_ts timestamp"
    ),
    "projects": (
        "contract_id string, description string, category string, status string, reported_budget decimal(18,2), "
        "flood_abc decimal(18,2), flood_contract_cost decimal(18,2), amount_paid decimal(18,2), "
        "progress decimal(7,3), infra_year int, program_name string, source_of_funds string, contractor string, "
        "start_date date, completion_date date, reported_region string, reported_province string, "
        "reported_municipality string, deo string, latitude double, longitude double, flood_infra_type string, "
        "flood_type_of_work string, flood_record_count bigint, flood_value_conflict_flag boolean, "
        "in_dpwh_source boolean, in_flood_source boolean, project_source string, dpwh_source_run_id string, "
        "flood_source_run_id string, psgc_code string, place_name string, place_level string, "
        "psgc_match_status string, amount_paid_zero_flag boolean, progress_out_of_range_flag boolean, "
        "coordinate_outside_philippines_flag boolean, amount_paid_over_budget_flag boolean, "
        "silver_load_ts timestamp, silver_run_id string"
    ),
    "dq_results": (
        "run_id string, run_mode string, table_schema string, table_name string, column string, "
        "check_name string, failed_rows bigint, total_rows bigint, percentage double, severity string, "
        "status string, checked_at timestamp"
    ),
}


__all__ = [
    "Pipeline", "StageStopped", "MissingInput", "StageOutcome", "STAGES", "STAGE_NAMES", "outcomes_frame",
    "read_snapshot",
]
