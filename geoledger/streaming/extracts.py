"""Continuous ingestion of paged API extracts with Structured Streaming.

Landed rows (pages, records or features, and layer metadata) arrive as files in
landing folders. One streaming query reads them all (a union of file streams with one
aligned schema). Each micro-batch stores its rows, one row per page and table that arrived,
and the pages of extracts already judged: those are late and never applied.

Once all files landed so far are read, however they were split into batches, the event-time
watermark moves to the latest ``fetched_at`` that every table has reached, minus the lateness
bound; records count with their page's ``fetched_at``. Every open extract whose latest page is
older is then judged with the same audits and typing as the batch ingest, and the rows of
accepted extracts are emitted. ``finish`` judges the extracts still open when input ends; input
that lands later can still be processed.

Only the page rows are read each time. Records are read when their extract is judged, from the
batches that hold them.

The parts that a batch or a judgement writes carry its id and are replaced if it runs again.
Outputs count once their judgement is complete, so each accepted row is emitted exactly once,
whatever restarts there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.operators import bronze
from geoledger.operators.joins import broadcast_if_bounded
from geoledger.session import RunContext, local_rows

ARRIVAL_SCHEMA = "table_name string, extract_id string, page_file string, fetched_at timestamp, batch bigint"
JUDGED_SCHEMA = "extract_id string, status string, batch bigint"

PROJECT_PAGE_SCHEMA = (
    "extract_id string, page_file string, requested_page int, requested_limit int, "
    "pagination struct<page: int, limit: int, totalCount: bigint, totalPages: int>, fetched_at timestamp"
)
PROJECT_RECORD_SCHEMA = "extract_id string, page_file string, page int, position int, record_json string"
FLOOD_LAYER_SCHEMA = "extract_id string, metadata_json string, fetched_at timestamp"
FLOOD_PAGE_SCHEMA = (
    "extract_id string, page_file string, requested_page int, result_offset bigint, requested_count int, "
    "doc_type string, total_count bigint, fetched_at timestamp"
)
FLOOD_FEATURE_SCHEMA = (
    "extract_id string, page_file string, page int, position int, properties_json string, geometry_json string"
)


@dataclass(frozen=True)
class StreamSource:
    """One landed table arriving as files: its name, folder and schema. ``timed`` tables carry fetched_at."""

    name: str
    path: str
    schema: str
    timed: bool


def _columns(spark: SparkSession, schema: str) -> list[tuple[str, str]]:
    struct = spark.createDataFrame([], schema).schema
    return [(f.name, f.dataType.simpleString()) for f in struct.fields]


class ExtractStream:
    """Judge each extract once complete; emit rows of accepted extracts exactly once.

    ``kind`` is 'project' (sources api_pages, api_records) or 'flood' (flood_layers,
    flood_pages, flood_features). ``state_dir`` holds the query checkpoint, the state
    tables and the outputs; reuse it to resume after a stop.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: str,
        sources: dict[str, str],
        state_dir: str,
        lateness: timedelta = timedelta(hours=6),
        max_files_per_trigger: int = 1000,
        max_pages: int = settings.DEFAULT_MAX_PAGES,
    ):
        if kind not in ("project", "flood"):
            raise ValueError(kind)
        self.spark = spark
        self.kind = kind
        self.state_dir = state_dir.rstrip("/")
        self.lateness = lateness
        self.max_files_per_trigger = max_files_per_trigger
        self.max_pages = max_pages
        if kind == "project":
            self.sources = [
                StreamSource("api_pages", sources["api_pages"], PROJECT_PAGE_SCHEMA, True),
                StreamSource("api_records", sources["api_records"], PROJECT_RECORD_SCHEMA, False),
            ]
            self.page_table = "api_pages"
        else:
            self.sources = [
                StreamSource("flood_layers", sources["flood_layers"], FLOOD_LAYER_SCHEMA, True),
                StreamSource("flood_pages", sources["flood_pages"], FLOOD_PAGE_SCHEMA, True),
                StreamSource("flood_features", sources["flood_features"], FLOOD_FEATURE_SCHEMA, False),
            ]
            self.page_table = "flood_pages"
        wide: dict[str, str] = {}
        for s in self.sources:
            for name, dtype in _columns(spark, s.schema):
                wide.setdefault(name, dtype)
        self.wide = wide

    # ------------------------------------------------------------------ paths
    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException:
            return local_rows(self.spark, [], schema)

    def _state_schema(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.wide.items()) + ", table_name string, batch bigint"

    def _write(self, df: DataFrame, name: str, batch_id: int, *partitions: str) -> None:
        """Replace the part of ``name`` that a batch or judgement writes, also when it is now empty."""
        df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self._path(name)}/batch={batch_id}")

    # ---------------------------------------------------------------- the query
    def _stream(self) -> DataFrame:
        frames = []
        for s in self.sources:
            stream = (
                self.spark.readStream.schema(s.schema).option("maxFilesPerTrigger", self.max_files_per_trigger)
                .parquet(s.path)
            )
            present = set(stream.columns)
            frames.append(stream.select(
                *[(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in self.wide.items()],
                F.lit(s.name).alias("table_name"),
            ))
        return reduce(lambda a, b: a.unionByName(b), frames)

    def run_available(self) -> None:
        """Read every file landed so far, in micro-batches, judge the extracts now due, then stop (resumable)."""
        query = (
            self._stream().writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self._path("query_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self._judge(end_of_input=False)

    def finish(self) -> None:
        """Input has ended: judge every extract still open."""
        self._judge(end_of_input=True)

    # ------------------------------------------------------------------ batches
    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, "landed", batch_id, "table_name")
        landed = self._read("landed", self._state_schema()).where(F.col("batch") == batch_id)
        arrived = landed.groupBy("table_name", "extract_id", "page_file").agg(F.max("fetched_at").alias("fetched_at"))
        self._write(arrived, "arrivals", batch_id)
        pages = landed.where(F.col("table_name") == self.page_table).select("extract_id", "page_file", "fetched_at")
        self._write(pages.join(self._judged(), "extract_id", "left_semi"), "late_pages", batch_id)

    def _judged(self) -> DataFrame:
        return self._read("judged", JUDGED_SCHEMA)

    def _watermark(self, arrivals: DataFrame) -> datetime | None:
        """The event time that every table has reached, minus the lateness bound; None before all have rows."""
        page_times = arrivals.where(F.col("table_name") == self.page_table).groupBy("extract_id", "page_file").agg(
            F.max("fetched_at").alias("page_time"))
        reached = (
            arrivals.join(page_times, ["extract_id", "page_file"], "left").groupBy("table_name")
            .agg(F.max(F.coalesce("fetched_at", "page_time")).alias("latest")).where(F.col("latest").isNotNull())
            .agg(F.count(F.lit(1)).alias("tables"), F.min("latest").alias("latest")).first()
        )
        return reached["latest"] - self.lateness if reached["tables"] == len(self.sources) else None

    def _judge(self, end_of_input: bool) -> None:
        last = self._judged().agg(F.max("batch").alias("id")).first()["id"]
        judgement = 0 if last is None else last + 1
        arrivals = self._read("arrivals", ARRIVAL_SCHEMA)
        due = arrivals.join(self._judged(), "extract_id", "left_anti").groupBy("extract_id").agg(
            F.max(F.when(F.col("table_name") == self.page_table, F.col("fetched_at"))).alias("latest"),
            F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"),
        )
        if not end_of_input:
            watermark = self._watermark(arrivals)
            if watermark is None:
                return
            due = due.where(F.col("latest") < F.lit(watermark))
        due = due.checkpoint(eager=True)
        span = due.agg(F.count(F.lit(1)).alias("extracts"), F.min("first_batch").alias("first"),
                       F.max("last_batch").alias("last")).first()
        if span["extracts"] == 0:
            return
        due = broadcast_if_bounded(due.select("extract_id", "latest"), span["extracts"])
        rows = self._read("landed", self._state_schema()).where(
            F.col("batch").between(span["first"], span["last"])).join(due.select("extract_id"), "extract_id", "left_semi")
        accepted, rejected = self._ingest(rows, due)
        self._write(accepted, "output", judgement)
        self._write(rejected, "rejected", judgement)
        status = due.join(rejected.select("extract_id", F.lit("REJECTED").alias("s")), "extract_id", "left")
        self._write(status.select("extract_id", F.coalesce("s", F.lit("ACCEPTED")).alias("status")), "judged", judgement)

    def _table(self, rows: DataFrame, name: str) -> DataFrame:
        cols = [n for n, _ in _columns(self.spark, next(s.schema for s in self.sources if s.name == name))]
        return rows.where(F.col("table_name") == name).select(*cols)

    def _ingest(self, rows: DataFrame, due: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The batch ingest's audits and typing over the due extracts, stamped per extract."""
        run = RunContext(run_id="stream")
        if self.kind == "project":
            audit = bronze.ProjectAudit.of(self._table(rows, "api_pages"), self._table(rows, "api_records"),
                                           self.max_pages)
            landed, typed = audit.records, bronze.bronze_projects
        else:
            audit = bronze.FloodAudit.of(self._table(rows, "flood_layers"), self._table(rows, "flood_pages"),
                                         self._table(rows, "flood_features"), self.max_pages)
            landed, typed = audit.features, bronze.bronze_flood
        rejected = bronze.rejected_extracts_report(audit.findings()).checkpoint(eager=True)
        accepted = typed(landed.join(rejected.select("extract_id"), "extract_id", "left_anti"), run)
        stamped = accepted.join(due, "extract_id").withColumns({
            "run_id": F.col("extract_id"), "load_ts": F.col("latest"),
        }).drop("latest")
        return stamped, rejected

    # ------------------------------------------------------------------ results
    def output(self) -> DataFrame:
        """Every emitted row of accepted extracts."""
        return self._of_complete_judgements("output")

    def rejected(self) -> DataFrame:
        """Every rejected extract with its violation kinds."""
        return self._of_complete_judgements("rejected")

    def late_pages(self) -> DataFrame:
        """Every page that arrived after its extract was judged."""
        return self._read("late_pages", "extract_id string, page_file string, fetched_at timestamp")

    def _of_complete_judgements(self, name: str) -> DataFrame:
        try:
            found = self.spark.read.parquet(self._path(name))
        except AnalysisException:
            return local_rows(self.spark, [], "extract_id string")
        return found.join(F.broadcast(self._judged().select("batch").distinct()), "batch", "left_semi").drop("batch")
