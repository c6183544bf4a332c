"""Bronze typing: landed rows to typed, source-shaped tables with lineage.

Paged API extracts are accepted or rejected whole: every source audit runs per extract,
the findings form a quarantine report, and only records of extracts with no finding
reach the bronze table. File sources (workbook, population release, boundary files)
are typed here and gated by the stage that publishes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.functions.casts import (
    parse_grouped_int,
    parse_iso_date,
    parse_us_date,
    to_coordinate,
    to_money,
    to_progress,
    to_year,
)
from geoledger.functions.codes import normalize_code, strip_spaces, strip_whitespace
from geoledger.functions.jsontext import json_field_text, json_fields, source_basename
from geoledger.operators import audits
from geoledger.session import RunContext, ensure_checkpoint_dir, spread


def with_lineage(df: DataFrame, run: RunContext) -> DataFrame:
    """Add the run's id and load time to every row."""
    return df.withColumns({"run_id": F.lit(run.run_id), "load_ts": F.lit(run.load_ts).cast("timestamp")})


def _findings(source: str, frames: list[tuple[DataFrame, Column]]) -> DataFrame:
    return audits.union_all([
        df.select(F.lit(source).alias("source"), "extract_id", kind.alias("kind")) for df, kind in frames
    ])


def _keep_sample_pages(pages: DataFrame, page_col: str, total_pages: Column, n: int) -> DataFrame:
    """Pages 1..min(n, declared page count) of each extract."""
    return pages.where((F.col(page_col) >= 1) & (F.col(page_col) <= F.least(F.lit(n), total_pages)))


@dataclass
class ProjectAudit:
    """Every source audit of the project API, per extract, over one landing batch."""

    pages: DataFrame
    records: DataFrame
    record_path: DataFrame
    required_fields: DataFrame
    pagination: DataFrame
    repeated_pages: DataFrame
    totals: DataFrame
    check_totals: bool

    @classmethod
    def of(
        cls,
        api_pages: DataFrame,
        api_records: DataFrame,
        max_pages: int = settings.DEFAULT_MAX_PAGES,
        sample_pages: int | None = None,
    ) -> "ProjectAudit":
        pages, records = api_pages, api_records
        if sample_pages is not None:
            first = api_pages.where(F.col("requested_page") == 1).groupBy("extract_id").agg(
                F.min("pagination.totalPages").alias("declared_pages"))
            pages = _keep_sample_pages(
                api_pages.join(first, "extract_id", "left"), "requested_page",
                F.coalesce(F.col("declared_pages"), F.lit(sample_pages)), sample_pages,
            ).drop("declared_pages")
            records = api_records.join(
                pages.select("extract_id", "page_file"), ["extract_id", "page_file"], "left_semi")
        # Parse every record once; all audits and the typing read the materialised parse.
        ensure_checkpoint_dir(records.sparkSession)
        parsed = audits.parsed_records(spread(records)).checkpoint(eager=True)
        counts = audits.page_record_counts(parsed).checkpoint(eager=True)
        return cls(
            pages=pages,
            records=parsed,
            record_path=audits.project_record_path(parsed),
            required_fields=audits.audit_project_required_fields(parsed),
            pagination=audits.audit_project_pagination(
                pages, counts, max_pages, sample_pages=sample_pages, each_missing=False),
            repeated_pages=audits.repeated_project_pages(parsed),
            totals=audits.project_source_totals(pages, counts),
            check_totals=sample_pages is None,
        )

    def findings(self) -> DataFrame:
        frames = [
            (self.record_path, F.col("violation")),
            (self.required_fields, F.col("violation")),
            (self.pagination, F.col("violation")),
            (self.repeated_pages, F.lit("repeated_page")),
        ]
        if self.check_totals:
            frames.append((self.totals.where(~F.col("matches")), F.lit("total_mismatch")))
        return _findings("project", frames)

    def accepted_records(self) -> DataFrame:
        """Records of extracts without any finding."""
        rejected = self.findings().select("extract_id").distinct()
        return self.records.join(rejected, "extract_id", "left_anti")


@dataclass
class FloodAudit:
    """Every source audit of the flood layer, per extract, over one landing batch."""

    layers: DataFrame
    pages: DataFrame
    features: DataFrame
    layer_metadata: DataFrame
    fingerprints: DataFrame
    flood_pages: DataFrame
    record_path: DataFrame
    required_fields: DataFrame
    repeated_pages: DataFrame
    totals: DataFrame
    check_totals: bool

    @classmethod
    def of(
        cls,
        flood_layers: DataFrame,
        flood_pages: DataFrame,
        flood_features: DataFrame,
        max_pages: int = settings.DEFAULT_MAX_PAGES,
        sample_pages: int | None = None,
    ) -> "FloodAudit":
        pages, features = flood_pages, flood_features
        if sample_pages is not None:
            declared = flood_pages.groupBy("extract_id").agg(
                F.min_by(F.struct("total_count", "requested_count"), F.col("requested_page")).alias("f")
            ).select("extract_id", F.ceil(F.try_divide(F.col("f.total_count"), F.col("f.requested_count")))
                     .alias("declared_pages"))
            pages = _keep_sample_pages(
                flood_pages.join(declared, "extract_id", "left"), "requested_page",
                F.coalesce(F.col("declared_pages"), F.lit(sample_pages)), sample_pages,
            ).drop("declared_pages")
            features = flood_features.join(
                pages.select("extract_id", "page_file"), ["extract_id", "page_file"], "left_semi")
        layers = audits.parsed_layers(flood_layers)
        ensure_checkpoint_dir(features.sparkSession)
        parsed = audits.feature_object_id_text(audits.parsed_features(spread(features)), layers).checkpoint(
            eager=True)
        counts = audits.page_feature_counts(parsed).checkpoint(eager=True)
        return cls(
            layers=layers,
            pages=pages,
            features=parsed,
            layer_metadata=audits.audit_layer_metadata(layers, pages),
            fingerprints=audits.layer_schema_fingerprint(layers),
            flood_pages=audits.audit_flood_pages(pages, counts, max_pages, sample_pages=sample_pages, each_missing=False),
            record_path=audits.flood_record_path(parsed),
            required_fields=audits.audit_flood_required_fields(parsed),
            repeated_pages=audits.repeated_flood_pages(parsed),
            totals=audits.flood_source_totals(pages, counts),
            check_totals=sample_pages is None,
        )

    def findings(self) -> DataFrame:
        frames = [
            (self.layer_metadata, F.col("violation")),
            (self.flood_pages, F.col("violation")),
            (self.record_path, F.col("violation")),
            (self.required_fields, F.col("violation")),
            (self.repeated_pages, F.lit("repeated_page")),
        ]
        if self.check_totals:
            frames.append((self.totals.where(~F.col("matches")), F.lit("total_mismatch")))
        return _findings("flood", frames)

    def accepted_features(self) -> DataFrame:
        rejected = self.findings().select("extract_id").distinct()
        return self.features.join(rejected, "extract_id", "left_anti")


def rejected_extracts_report(*findings: DataFrame) -> DataFrame:
    """One row per rejected extract: sorted distinct violation kinds and the audit rows behind them."""
    return (
        audits.union_all(list(findings))
        .groupBy("source", "extract_id")
        .agg(F.array_sort(F.collect_set("kind")).alias("violations"), F.count(F.lit(1)).alias("finding_rows"))
    )


def rejected_extract_rows(projects: ProjectAudit, flood: FloodAudit) -> DataFrame:
    """Every landed row of a rejected extract, with the extract's violation kinds and the row's own."""
    report = rejected_extracts_report(projects.findings(), flood.findings()).select("source", "extract_id", "violations")
    at = ["source", "extract_id", "page_file", "position"]
    rows = projects.records.select(
        F.lit("project").alias("source"), *at[1:], "record_json", F.lit(None).cast("string").alias("geometry_json")
    ).unionByName(flood.features.select(
        F.lit("flood").alias("source"), *at[1:], F.col("properties_json").alias("record_json"), "geometry_json"))
    own = audits.union_all([
        found.select(F.lit(source).alias("source"), *at[1:], "violation")
        for source, audit in (("project", projects), ("flood", flood))
        for found in (audit.record_path, audit.required_fields)
    ]).groupBy(*at).agg(F.array_sort(F.collect_set("violation")).alias("row_violations"))
    return rows.join(report, ["source", "extract_id"]).join(own, at, "left").select(
        *at, "violations", F.coalesce("row_violations", F.array().cast("array<string>")).alias("row_violations"),
        "record_json", "geometry_json",
    )


#: The fields that the bronze tables take from a project record and from a feature's properties, as text.
PROJECT_FIELDS = ", ".join(f"{name}: string" for name in (
    "contractId", "description", "category", "status", "budget", "amountPaid", "progress", "infraYear", "programName",
    "sourceOfFunds", "contractor", "startDate", "completionDate", "latitude", "longitude",
)) + ", location: struct<region: string, province: string>"
FLOOD_FIELDS = ", ".join(f"{name}: string" for name in (
    "ContractID", "ProjectID", "ProjectComponentID", "ProjectDescription", "infra_type", "TypeofWork", "Region", "Province",
    "Municipality", "DistrictEngineeringOffice", "ABC", "ContractCost", "InfraYear", "StartDate", "CompletionDateActual",
    "Contractor", "Latitude", "Longitude",
))


def bronze_projects(accepted: DataFrame, run: RunContext) -> DataFrame:
    """Type accepted project records (parsed by :func:`audits.parsed_records`)."""
    def text(path: str) -> Column:
        return F.col(f"fields.{path}")

    return accepted.withColumn("fields", json_fields("doc", PROJECT_FIELDS)).select(
        "extract_id",
        F.col("page_file").alias("source_file"),
        F.col("position").cast("int").alias("source_position"),
        strip_spaces(text("contractId")).alias("contract_id"),
        text("description").alias("description"),
        text("category").alias("category"),
        text("status").alias("status"),
        to_money(text("budget")).alias("reported_budget"),
        to_money(text("amountPaid")).alias("amount_paid"),
        to_progress(text("progress")).alias("progress"),
        to_year(text("infraYear")).alias("infra_year"),
        text("programName").alias("program_name"),
        text("sourceOfFunds").alias("source_of_funds"),
        text("contractor").alias("contractor"),
        parse_iso_date(text("startDate")).alias("start_date"),
        parse_iso_date(text("completionDate")).alias("completion_date"),
        text("location.region").alias("reported_region"),
        text("location.province").alias("deo"),
        to_coordinate(text("latitude")).alias("latitude"),
        to_coordinate(text("longitude")).alias("longitude"),
        F.col("record_json").alias("source_record_json"),
    ).transform(lambda df: with_lineage(df, run))


def bronze_flood(accepted: DataFrame, run: RunContext) -> DataFrame:
    """Type accepted flood features (from :class:`FloodAudit`), with the layer's id field as ``object_id``."""
    def text(name: str) -> Column:
        return F.col(f"fields.{name}")

    def geometry_coordinate(i: int) -> Column:
        return F.try_variant_get(F.col("geom"), f"$.coordinates[{i}]", "double")

    return accepted.withColumn("fields", json_fields("props", FLOOD_FIELDS)).select(
        "extract_id",
        F.col("page_file").alias("source_file"),
        F.col("position").cast("int").alias("source_position"),
        F.col("object_id_text").try_cast("bigint").alias("object_id"),
        strip_spaces(text("ContractID")).alias("contract_id"),
        text("ProjectID").alias("project_id"),
        text("ProjectComponentID").alias("project_component_id"),
        text("ProjectDescription").alias("description"),
        text("infra_type").alias("infra_type"),
        text("TypeofWork").alias("type_of_work"),
        text("Region").alias("reported_region"),
        text("Province").alias("reported_province"),
        text("Municipality").alias("reported_municipality"),
        text("DistrictEngineeringOffice").alias("deo"),
        to_money(text("ABC")).alias("abc"),
        to_money(text("ContractCost")).alias("contract_cost"),
        to_year(text("InfraYear")).alias("infra_year"),
        parse_us_date(text("StartDate")).alias("start_date"),
        parse_us_date(text("CompletionDateActual")).alias("completion_date"),
        text("Contractor").alias("contractor"),
        F.coalesce(to_coordinate(text("Latitude")), geometry_coordinate(1)).alias("latitude"),
        F.coalesce(to_coordinate(text("Longitude")), geometry_coordinate(0)).alias("longitude"),
        F.col("properties_json").alias("source_record_json"),
        "geometry_json",
    ).transform(lambda df: with_lineage(df, run))


def bronze_places(rows: DataFrame, run: RunContext) -> DataFrame:
    """Type canonical workbook rows (with their file, sheet and header row) into the place master."""
    correspondence = strip_whitespace("correspondence_code")
    return rows.select(
        normalize_code(strip_whitespace("psgc_code"), 10).alias("psgc_code"),
        strip_whitespace("name").alias("name"),
        strip_whitespace("geographic_level").alias("geographic_level"),
        F.when(correspondence != "", normalize_code(correspondence, 9)).alias("correspondence_code"),
        strip_whitespace("old_name").alias("old_name"),
        strip_whitespace("city_classification").alias("city_classification"),
        strip_whitespace("income_classification").alias("income_classification"),
        strip_whitespace("urban_rural").alias("urban_rural"),
        parse_grouped_int("population_2024").alias("population_2024"),
        "source_row_number",
        F.col("sheet").alias("source_sheet"),
        (F.col("header_row") - 1).cast("int").alias("source_header_row"),
        source_basename("file_name").alias("source_file"),
        "source_record_json",
    ).transform(lambda df: with_lineage(df, run))


def bronze_population(
    population_stats: DataFrame, run: RunContext, population_year: int = settings.DEFAULT_POPULATION_YEAR
) -> DataFrame:
    """One typed population count per element of the statistical release."""
    return population_stats.select(
        normalize_code(F.get(F.col("key"), 0), 10, drop_decimal_suffix=False).alias("psgc_code"),
        F.get(F.col("key"), 1).alias("parameter_code"),
        parse_grouped_int(F.get(F.col("values"), 0)).alias("population"),
        F.lit(population_year).cast("int").alias("population_year"),
        F.col("position").cast("long").alias("source_position"),
        F.to_json(F.struct("key", "values")).alias("source_record_json"),
    ).transform(lambda df: with_lineage(df, run))


def bronze_boundaries(boundary_features: DataFrame, run: RunContext) -> DataFrame:
    """One bronze row per boundary feature: padded code, level, versions and geometry text."""
    props = F.try_parse_json(F.col("properties_json"))
    code = json_field_text(props, "$.psgc_code")
    return boundary_features.select(
        F.col("file_name").alias("source_path"),
        F.col("position").cast("long").alias("source_position"),
        json_field_text(props, "$.psgc_id").alias("source_feature_id"),
        normalize_code(code, 10, drop_decimal_suffix=False).alias("psgc_code"),
        F.coalesce(json_field_text(props, "$.psgc_type"), F.col("file_level")).alias("administrative_level"),
        "properties_json",
        "geometry_json",
        F.col("file_code_version").alias("source_psgc_version"),
        F.col("file_boundary_version").alias("source_boundary_version"),
    ).transform(lambda df: with_lineage(df, run))
