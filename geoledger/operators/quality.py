"""Declarative quality checks, gates and the check-history report.

Row checks are evaluated together in one aggregate over the table: each check
contributes one ``count_if`` to a single pass, and the result is turned into one
row per check with ``inline``. Gates likewise compute rows, distinct keys and invalid
rows in one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.functions.casts import failure_percentage

PASS, FAIL, WARN = "PASS", "FAIL", "WARN"
STOP, FLAG = "stop", "flag"

# Match statuses of a project's place assignment, in the order they are decided.
NO_COORDINATES = "NO_COORDINATES"
AMBIGUOUS_BOUNDARY = "AMBIGUOUS_BOUNDARY"
NO_BOUNDARY_MATCH = "NO_BOUNDARY_MATCH"
NOT_IN_CURRENT_PSGC = "NOT_IN_CURRENT_PSGC"
MATCHED = "MATCHED"

HISTORY_COLUMNS = (
    "run_id", "run_mode", "table_schema", "table_name", "column", "check_name", "failed_rows",
    "total_rows", "percentage", "severity", "status", "checked_at",
)


@dataclass(frozen=True)
class Check:
    """A row check: its name, the column it is about, a failure predicate and a severity.

    ``fails`` is a boolean Column or SQL text; rows where it is NULL pass.
    """

    name: str
    column: str
    fails: Column | str
    severity: str = FLAG

    def predicate(self) -> Column:
        return F.expr(self.fails) if isinstance(self.fails, str) else self.fails


def status_of(failed: Column, severity: Column) -> Column:
    return F.when(failed == 0, F.lit(PASS)).when(severity == STOP, F.lit(FAIL)).otherwise(F.lit(WARN))


def evaluate_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """All row checks in one scan: failed and total rows, percentage and status per check."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.coalesce(c.predicate(), F.lit(False))).alias(f"_c{i}") for i, c in enumerate(checks)
    ]
    one_row = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column"), F.lit(c.severity).alias("severity"),
            F.col(f"_c{i}").cast("long").alias("failed_rows"),
        )
        for i, c in enumerate(checks)
    ])
    rows = one_row.select(F.col("_total").cast("long").alias("total_rows"), F.inline(entries))
    return rows.select(
        "check_name", "column", "severity", "failed_rows", "total_rows",
        failure_percentage("failed_rows", "total_rows").alias("percentage"),
        status_of(F.col("failed_rows"), F.col("severity")).alias("status"),
    )


def review_flags(df: DataFrame, rules: settings.ProjectRules = settings.DEFAULT_RULES) -> DataFrame:
    """Flag, but keep, review cases: zero paid, progress out of range, point outside bounds, over budget."""
    lat, lon = F.col("latitude"), F.col("longitude")
    outside = (
        (lat < rules.min_latitude) | (lat > rules.max_latitude)
        | (lon < rules.min_longitude) | (lon > rules.max_longitude)
    )
    progress = F.col("progress")
    return df.withColumns({
        "amount_paid_zero_flag": F.col("amount_paid") == 0,
        "progress_out_of_range_flag": F.coalesce(
            (progress < rules.min_progress) | (progress > rules.max_progress), F.lit(False)),
        "coordinate_outside_philippines_flag": F.coalesce(lat.isNotNull() & lon.isNotNull() & outside, F.lit(False)),
        "amount_paid_over_budget_flag": F.coalesce(F.col("amount_paid") > F.col("reported_budget"), F.lit(False)),
    })


def match_status(latitude: Column, longitude: Column, match_count: Column, code: Column, in_master: Column) -> Column:
    """First that applies: no coordinates, ambiguous, no match, not in the current master, matched."""
    return (
        F.when(latitude.isNull() | longitude.isNull(), F.lit(NO_COORDINATES))
        .when(match_count > 1, F.lit(AMBIGUOUS_BOUNDARY))
        .when(code.isNull(), F.lit(NO_BOUNDARY_MATCH))
        .when(~F.coalesce(in_master, F.lit(False)), F.lit(NOT_IN_CURRENT_PSGC))
        .otherwise(F.lit(MATCHED))
    )


def duplicate_surplus(df: DataFrame, key: str) -> DataFrame:
    """One row: surplus rows beyond one per key, and the number of repeated keys (NULL is one group)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long").alias("surplus"),
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_keys"),
    )


@dataclass(frozen=True)
class Gate:
    """What a candidate table must satisfy before it replaces the published one.

    ``invalid`` marks invalid rows; a NULL predicate counts as invalid.
    """

    expected_rows: int | None = None
    key: str | tuple[str, ...] | None = None
    invalid: Column | str | None = None

    def key_columns(self) -> list[str]:
        if self.key is None:
            return []
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def invalid_predicate(self) -> Column:
        if self.invalid is None:
            return F.lit(False)
        pred = F.expr(self.invalid) if isinstance(self.invalid, str) else self.invalid
        return F.coalesce(pred, F.lit(True))


@dataclass(frozen=True)
class GateResult:
    rows: int
    distinct_keys: int | None
    invalid_rows: int
    expected_rows: int | None

    @property
    def passed(self) -> bool:
        return (
            (self.expected_rows is None or self.rows == self.expected_rows)
            and (self.distinct_keys is None or self.distinct_keys == self.rows)
            and self.invalid_rows == 0
        )

    def describe(self) -> str:
        return (
            f"rows={self.rows} expected={self.expected_rows} distinct_keys={self.distinct_keys} "
            f"invalid_rows={self.invalid_rows}"
        )


def gate_counts(df: DataFrame, gate: Gate) -> DataFrame:
    """One row: rows, distinct non-NULL keys and invalid rows, in one pass."""
    aggs = [
        F.count(F.lit(1)).cast("long").alias("rows"),
        (F.count_distinct(*[F.col(k) for k in gate.key_columns()]) if gate.key else F.lit(None))
        .cast("long").alias("distinct_keys"),
        F.count_if(gate.invalid_predicate()).cast("long").alias("invalid_rows"),
    ]
    return df.agg(*aggs)


def evaluate_gate(df: DataFrame, gate: Gate) -> GateResult:
    row = gate_counts(df, gate).first()
    return GateResult(
        rows=row["rows"], distinct_keys=row["distinct_keys"], invalid_rows=row["invalid_rows"],
        expected_rows=gate.expected_rows,
    )


def gate_report_row(table_name: str, counts: DataFrame, expected_rows: Column, with_keys: bool) -> DataFrame:
    """A gate's one-row report: expected, rows, distinct keys, invalid rows and whether it passed."""
    passed = F.coalesce(F.col("rows") == expected_rows, F.lit(True)) & (F.col("invalid_rows") == 0)
    if with_keys:
        passed = passed & (F.col("distinct_keys") == F.col("rows"))
    return counts.select(
        F.lit(table_name).alias("table_name"), expected_rows.cast("long").alias("expected_rows"),
        "rows", "distinct_keys", "invalid_rows", passed.alias("passed"),
    )


def standard_project_checks() -> list[Check]:
    """The six row checks run on silver projects."""
    return [
        Check("not_null", "contract_id", F.col("contract_id").isNull(), STOP),
        Check("between_0_and_100", "progress", (F.col("progress") < 0) | (F.col("progress") > 100), FLAG),
        Check("inside_philippines_bounds", "latitude,longitude", F.col("coordinate_outside_philippines_flag"), FLAG),
        Check("matched_to_current_place", "psgc_code", F.col("psgc_match_status") != MATCHED, FLAG),
        Check("not_more_than_reported_budget", "amount_paid", F.col("amount_paid_over_budget_flag"), FLAG),
        Check("zero_requires_review", "amount_paid", F.col("amount_paid_zero_flag"), FLAG),
    ]


def quality_report(
    projects: DataFrame,
    reconciliation: DataFrame,
    run_id: str,
    run_mode: str,
    checked_at: datetime,
    table_schema: str = "silver",
    table_name: str = "projects",
) -> DataFrame:
    """The eight standard checks on silver projects as check-history rows, ordered by severity and name.

    ``reconciliation`` is the one row of the merge reconciliation.
    """
    row_checks = evaluate_checks(projects, standard_project_checks()).drop("status", "percentage")
    surplus = duplicate_surplus(projects, "contract_id")
    total = projects.agg(F.count(F.lit(1)).cast("long").alias("total_rows"))
    unique = _one_row_union(surplus, total)
    reconcile = reconciliation.select(
        F.lit("bronze_to_silver_reconciliation").alias("check_name"), F.lit("row_count").alias("column"),
        F.lit(STOP).alias("severity"), F.col("failed_rows").cast("long"), F.col("expected_rows").cast("long").alias("total_rows"),
    )
    results = row_checks.unionByName(unique).unionByName(reconcile)
    return results.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_mode).alias("run_mode"),
        F.lit(table_schema).alias("table_schema"),
        F.lit(table_name).alias("table_name"),
        "column",
        "check_name",
        "failed_rows",
        "total_rows",
        failure_percentage("failed_rows", "total_rows").alias("percentage"),
        "severity",
        status_of(F.col("failed_rows"), F.col("severity")).alias("status"),
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    ).orderBy("severity", "check_name")


def _one_row_union(surplus: DataFrame, total: DataFrame) -> DataFrame:
    """The 'unique' check row from the one-row surplus and row-count aggregates."""
    both = surplus.select(F.col("surplus").alias("failed_rows"), F.lit(None).cast("long").alias("total_rows")).unionByName(
        total.select(F.lit(None).cast("long").alias("failed_rows"), "total_rows")
    ).agg(F.max("failed_rows").alias("failed_rows"), F.max("total_rows").alias("total_rows"))
    return both.select(
        F.lit("unique").alias("check_name"), F.lit("contract_id").alias("column"), F.lit(STOP).alias("severity"),
        F.col("failed_rows").cast("long"), F.col("total_rows").cast("long"),
    )


class StopChecksFailed(RuntimeError):
    """Raised after the check history is written when a stop check failed."""

    def __init__(self, check_names: list[str]):
        super().__init__("failed stop checks: " + ", ".join(check_names))
        self.check_names = check_names


def failed_stop_checks(history: DataFrame, run_id: str) -> DataFrame:
    """The run's FAIL rows from the check history."""
    return history.where((F.col("run_id") == run_id) & (F.col("status") == FAIL)).select(
        "run_id", "check_name", "column", "severity", "failed_rows", "total_rows", "percentage", "status"
    )


def require_no_failures(failed: DataFrame) -> None:
    """Raise naming every failed check; only the (few) failed rows are collected."""
    names = sorted({r["check_name"] for r in failed.select("check_name").collect()})
    if names:
        raise StopChecksFailed(names)
