"""Published snapshots and the append-only check history.

A snapshot is replaced only after its gate passes, so a failed gate leaves the previous
snapshot untouched. The candidate is checkpointed to the shared checkpoint folder first:
the gate and the write then read the same materialised rows, the plan runs once, and a
lost executor re-reads checkpoint files instead of recomputing the whole lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoledger.operators.quality import Gate, GateResult, evaluate_gate
from geoledger.session import ensure_checkpoint_dir, local_rows


class PublishError(RuntimeError):
    """The written table did not read back as the candidate that passed the gate."""


class SchemaMismatch(ValueError):
    """New history rows do not carry exactly the history's columns."""


@dataclass(frozen=True)
class PublishResult:
    passed: bool
    gate: GateResult
    written_rows: int | None


def read_snapshot(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A published table; an absent one reads as empty with ``schema`` when given."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return local_rows(spark, [], schema)


def snapshot_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def publish_snapshot(candidate: DataFrame, path: str, gate: Gate) -> PublishResult:
    """Replace the table at ``path`` with ``candidate`` only when ``gate`` passes.

    Data and schema are replaced together. The written table is counted again and must
    hold the gated number of rows.
    """
    spark = candidate.sparkSession
    ensure_checkpoint_dir(spark)
    staged = candidate.checkpoint(eager=True)
    result = evaluate_gate(staged, gate)
    if not result.passed:
        return PublishResult(False, result, None)
    staged.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).count()
    if written != result.rows:
        raise PublishError(f"{path}: wrote {written} rows, gated {result.rows}")
    return PublishResult(True, result, written)


def append_history(new_rows: DataFrame, path: str) -> DataFrame:
    """Append rows to a history table, creating it when absent.

    Columns are matched by name; a missing or extra column appends nothing and raises.
    Earlier rows are never rewritten.
    """
    spark = new_rows.sparkSession
    if snapshot_exists(spark, path):
        history_cols = spark.read.parquet(path).columns
        if sorted(history_cols) != sorted(new_rows.columns):
            raise SchemaMismatch(
                f"history columns {sorted(history_cols)} differ from new rows {sorted(new_rows.columns)}"
            )
        new_rows.select(*history_cols).write.mode("append").parquet(path)
    else:
        new_rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)
