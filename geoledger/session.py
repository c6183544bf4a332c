"""Session helpers: run parameters and the shared working folder.

Jobs never invent machine-local scratch space on a cluster. Published tables and
checkpoints live below the folder the cluster names in ``spark.checkpoint.dir``;
only when the session has none (a laptop or a test) is a private one created.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


@dataclass(frozen=True)
class RunContext:
    """Identity of one pipeline run, copied onto every row it writes.

    Passing these in (instead of reading a clock) keeps results repeatable.
    """

    run_id: str = "20261231T000000Z_00000000"
    load_ts: datetime = field(default_factory=lambda: datetime(2026, 12, 31, tzinfo=timezone.utc))
    run_mode: str = "full"

    def with_mode(self, run_mode: str) -> "RunContext":
        return replace(self, run_mode=run_mode)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; creates a private one only when unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        configured = tempfile.mkdtemp(prefix="geoledger-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/geoledger/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared destination."""
    shared_dir(spark)


def accept_repeated_names(spark: SparkSession) -> None:
    """Let JSON objects repeat a name, as the format allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def spread(df):
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    CPU-heavy per-row work (JSON parsing) then uses every core. Large inputs already scan
    as many partitions and are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def local_rows(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small table of driver-side values (run logs, fixed lists) built inside the JVM.

    ``createDataFrame`` on a Python list plans a Python RDD whose tasks start Python
    workers only to unpickle a few rows; literals avoid that. Meant for a bounded
    number of rows held by the driver, never for data.
    """
    struct = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct])
    records = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct, strict=True)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*records)))
