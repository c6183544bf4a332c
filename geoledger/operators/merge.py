"""Two-source project merge with survivorship, provenance and conflict flags.

Flood features arrive several per contract (one framework contract can hold a large
share of all features). Collapsing them is a single hash aggregate whose partial,
map-side stage folds a hot contract down to one row per task before the shuffle, so
no task ever receives the hot group whole. The merge is then a full outer join of two
tables with one row per contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.functions.codes import strip_spaces

# Flood attributes carried from the lowest-id feature of each contract, in output order.
FLOOD_ATTRIBUTES = (
    "description", "infra_type", "type_of_work", "reported_region", "reported_province",
    "reported_municipality", "deo", "abc", "contract_cost", "infra_year", "start_date",
    "completion_date", "contractor", "latitude", "longitude",
)


def keep_keyed(df: DataFrame, key: str = "contract_id") -> DataFrame:
    """Rows whose key is neither NULL nor empty after trimming spaces."""
    return df.where(F.col(key).isNotNull() & (F.length(strip_spaces(key)) > 0))


def _first_feature_order():
    """Lowest object id first (NULL ids last); ties go to the smallest landing position."""
    return F.struct(
        F.col("object_id").isNull(), F.col("object_id"), F.col("extract_id"), F.col("source_file"),
        F.col("source_position"),
    )


def collapse_flood_contracts(bronze_flood: DataFrame, with_conflict_flag: bool = False) -> DataFrame:
    """One row per flood contract: attributes of its lowest-id feature, feature count, latest run.

    Attributes come from one struct, so they are never mixed across features and NULLs
    survive. Costs are never summed. With ``with_conflict_flag`` the same aggregate also
    flags contracts whose features disagree on ABC or contract cost (``min != max`` is a
    declarative aggregate, so it keeps the single partial/final hash aggregation).
    """
    rows = keep_keyed(bronze_flood)
    aggs = [
        F.min_by(F.struct(*FLOOD_ATTRIBUTES), _first_feature_order()).alias("first"),
        F.min("object_id").alias("first_object_id"),
        F.count(F.lit(1)).alias("flood_record_count"),
        F.max("run_id").alias("flood_source_run_id"),
    ]
    if with_conflict_flag:
        aggs.append(
            ((F.min("abc") != F.max("abc")) | (F.min("contract_cost") != F.max("contract_cost"))).alias("conflict")
        )
    collapsed = rows.groupBy("contract_id").agg(*aggs)
    out = [
        "contract_id",
        F.col("first_object_id").cast("long"),
        *[F.col(f"first.{a}").alias(f"flood_{a}") for a in FLOOD_ATTRIBUTES],
        F.col("flood_record_count").cast("long"),
        "flood_source_run_id",
    ]
    if with_conflict_flag:
        out.append(F.coalesce(F.col("conflict"), F.lit(False)).alias("flood_value_conflict_flag"))
    return collapsed.select(*out)


def trace_sources(bronze_projects: DataFrame, bronze_flood: DataFrame) -> DataFrame:
    """Every landed record behind a merged contract, with its digest and whether it gave the contract's values.

    Project records always do. Of a contract's flood features the one does whose attributes
    :func:`collapse_flood_contracts` takes. An aggregate carries that feature's place in the landed
    files, and features find it by their own place, so a contract of many features is never in one task.
    """
    at = ("extract_id", "source_file", "source_position")
    digest = F.sha2("source_record_json", 256).alias("record_sha256")
    projects = keep_keyed(bronze_projects).select(
        "contract_id", F.lit("project").alias("source"), *at, F.lit(None).cast("long").alias("object_id"),
        F.lit(True).alias("gave_values"), digest,
    )
    flood = keep_keyed(bronze_flood)
    winners = flood.groupBy("contract_id").agg(F.min_by(F.struct(*at), _first_feature_order()).alias("first"))
    winners = winners.select("first.*", F.lit(True).alias("is_first"))
    features = flood.select("contract_id", *at, "object_id", digest).join(winners, list(at), "left")
    return projects.unionByName(features.select(
        "contract_id", F.lit("flood").alias("source"), *at, "object_id",
        F.coalesce("is_first", F.lit(False)).alias("gave_values"), "record_sha256",
    ))


def flood_value_conflicts(bronze_flood: DataFrame) -> DataFrame:
    """Distinct non-NULL ABC and contract-cost values per contract, and the conflict flag."""
    return (
        keep_keyed(bronze_flood)
        .groupBy("contract_id")
        .agg(F.count_distinct("abc").alias("distinct_abc"), F.count_distinct("contract_cost").alias("distinct_cost"))
        .withColumn("flood_value_conflict_flag", (F.col("distinct_abc") > 1) | (F.col("distinct_cost") > 1))
    )


def merge_sources(
    projects: DataFrame,
    flood_contracts: DataFrame,
    rules: settings.ProjectRules = settings.DEFAULT_RULES,
) -> DataFrame:
    """Full outer merge on contract id with field-level survivorship.

    ``projects``: kept bronze project rows. ``flood_contracts``: one row per contract from
    :func:`collapse_flood_contracts` (with the conflict flag). Project values win for shared
    attributes, each chosen separately; budgets and costs are never combined.
    """
    p = projects.select(
        "contract_id", "description", "category", "status", "reported_budget", "amount_paid", "progress",
        "infra_year", "program_name", "source_of_funds", "contractor", "start_date", "completion_date",
        "reported_region", "deo", "latitude", "longitude", F.col("run_id").alias("dpwh_source_run_id"),
        F.lit(True).alias("in_p"),
    )
    f = flood_contracts.select(
        "contract_id", *[f"flood_{a}" for a in FLOOD_ATTRIBUTES], "flood_record_count",
        "flood_value_conflict_flag", "flood_source_run_id", F.lit(True).alias("in_f"),
    )
    j = p.join(f, "contract_id", "full_outer")
    in_p = F.coalesce(F.col("in_p"), F.lit(False))
    in_f = F.coalesce(F.col("in_f"), F.lit(False))

    def survive(name: str):
        return F.coalesce(F.col(name), F.col(f"flood_{name}")).alias(name)

    return j.select(
        "contract_id",
        survive("description"),
        F.coalesce(F.col("category"), F.when(in_f, F.lit(rules.default_flood_category))).alias("category"),
        "status",
        "reported_budget",
        F.col("flood_abc"),
        F.col("flood_contract_cost"),
        "amount_paid",
        "progress",
        survive("infra_year"),
        "program_name",
        "source_of_funds",
        survive("contractor"),
        survive("start_date"),
        survive("completion_date"),
        survive("reported_region"),
        F.col("flood_reported_province").alias("reported_province"),
        F.col("flood_reported_municipality").alias("reported_municipality"),
        survive("deo"),
        survive("latitude"),
        survive("longitude"),
        F.col("flood_infra_type"),
        F.col("flood_type_of_work"),
        F.coalesce(F.col("flood_record_count"), F.lit(0)).cast("long").alias("flood_record_count"),
        F.coalesce(F.col("flood_value_conflict_flag"), F.lit(False)).alias("flood_value_conflict_flag"),
        in_p.alias("in_dpwh_source"),
        in_f.alias("in_flood_source"),
        F.when(in_p & in_f, F.lit(settings.PROJECT_SOURCE_BOTH))
        .when(in_p, F.lit(settings.PROJECT_SOURCE_DPWH))
        .otherwise(F.lit(settings.PROJECT_SOURCE_FLOOD)).alias("project_source"),
        "dpwh_source_run_id",
        "flood_source_run_id",
    )


def flood_only_contracts(flood_contracts: DataFrame, projects: DataFrame) -> DataFrame:
    """Flood contracts with no project row of exactly the same contract id."""
    return flood_contracts.select("contract_id").join(projects.select("contract_id"), "contract_id", "left_anti")


def reconcile_merge(projects: DataFrame, flood_only: DataFrame, merged: DataFrame) -> DataFrame:
    """One row: merged rows against project rows plus flood-only contracts."""
    zero = F.lit(0).cast("long")
    parts = (
        projects.agg(F.count(F.lit(1)).alias("project_rows")).select("project_rows", zero.alias("flood_only"), zero.alias("merged_rows"))
        .unionByName(flood_only.agg(F.count(F.lit(1)).alias("flood_only")).select(zero.alias("project_rows"), "flood_only", zero.alias("merged_rows")))
        .unionByName(merged.agg(F.count(F.lit(1)).alias("merged_rows")).select(zero.alias("project_rows"), zero.alias("flood_only"), "merged_rows"))
    )
    totals = parts.agg(
        F.sum("project_rows").cast("long").alias("project_rows"),
        F.sum("flood_only").cast("long").alias("flood_only"),
        F.sum("merged_rows").cast("long").alias("merged_rows"),
    )
    expected = F.col("project_rows") + F.col("flood_only")
    failed = F.abs(F.col("merged_rows") - expected)
    return totals.select(
        "project_rows", "flood_only", expected.alias("expected_rows"), "merged_rows",
        failed.alias("failed_rows"),
        F.coalesce(F.try_divide(failed.cast("double"), expected.cast("double")) * F.lit(100.0), F.lit(0.0)).alias("percentage"),
    )
