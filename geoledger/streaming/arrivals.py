"""Pages that arrive after their extract was judged, from the log of landed page files.

Structured Streaming reads the log and keeps every row once in a table of its own, across restarts.
Which pages are late then follows from the landing runs in that table alone. How the log was cut into files
or micro-batches, and when the stream stopped and went on, cannot change the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARRIVAL_SCHEMA = "arrival_id long, source string, extract_id string, page_file string, fetched_at timestamp, landed_at timestamp"
HOUR = 3_600


def watermark_steps(arrivals: DataFrame, lateness: timedelta) -> DataFrame:
    """source, landed_at, low and high: the landing runs that moved a source's watermark, and from where to where.

    The watermark is the latest ``fetched_at`` landed so far, less the lateness. The first run
    starts at the source's earliest ``fetched_at``. There is one row for each landing run at most.
    """
    runs = arrivals.groupBy("source", "landed_at").agg(F.max("fetched_at").alias("last"), F.min("fetched_at").alias("earliest"))
    source = Window.partitionBy("source")
    so_far = source.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    steps = runs.select("source", "landed_at", (F.max("last").over(so_far) - F.lit(lateness)).alias("high"), F.min("earliest").over(source).alias("earliest"))
    steps = steps.withColumn("low", F.coalesce(F.lag("high").over(source.orderBy("landed_at")), F.col("earliest")))
    return steps.where("high > low").drop("earliest")


def judged_extracts(arrivals: DataFrame, lateness: timedelta) -> DataFrame:
    """source, extract_id and judged_batch, the landing run after which each extract was judged.

    That is the first run after which the watermark has passed the latest ``fetched_at`` of the
    extract's pages landed so far. Extracts that were never judged give no row.
    """
    extract = Window.partitionBy("source", "extract_id").orderBy("landed_at")
    known = arrivals.groupBy("source", "extract_id", "landed_at").agg(F.max("fetched_at").alias("last"))
    known = known.withColumn("last", F.max("last").over(extract)).withColumn("until", F.lead("landed_at").over(extract))
    # The run that passes a time is the one whose step holds it; both sides meet in the hours they touch.
    hour = lambda time: F.floor(F.unix_timestamp(time) / HOUR)
    steps = watermark_steps(arrivals, lateness).select(
        "source", F.col("landed_at").alias("passed"), "low", "high", F.explode(F.sequence(hour("low"), hour("high"))).alias("hour"))
    due = known.withColumn("hour", hour("last")).join(steps, ["source", "hour"]).where("last >= low AND last < high")
    judged = F.greatest("landed_at", "passed")
    return due.where(F.col("until").isNull() | (judged < F.col("until"))).groupBy("source", "extract_id").agg(F.min(judged).alias("judged_batch"))


def late_pages(arrivals: DataFrame, lateness: timedelta = timedelta(hours=6)) -> DataFrame:
    """The arrivals of extracts that had been judged by an earlier landing run; repeated deliveries count each."""
    judged = judged_extracts(arrivals, lateness)
    return arrivals.join(judged, ["source", "extract_id"]).where("landed_at > judged_batch").select(
        "arrival_id", "source", "extract_id", "page_file", "fetched_at", F.col("landed_at").alias("arrival_batch"), "judged_batch")


class ArrivalStream:
    """Follows the landing log in ``log``, a folder of Parquet files or a pattern of paths; ``state_dir`` keeps the rows read and how far the stream has come."""

    def __init__(self, spark: SparkSession, log: str, state_dir: str, max_files_per_trigger: int = 1000):
        self.spark, self.log, self.state_dir = spark, log, state_dir.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    def run_available(self) -> None:
        """Read what has landed since the last run, then stop."""
        rows = self.spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", self.max_files_per_trigger).parquet(self.log)
        query = (
            rows.writeStream.format("parquet").option("path", f"{self.state_dir}/arrivals")
            .option("checkpointLocation", f"{self.state_dir}/progress").trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def arrivals(self) -> DataFrame:
        """Every row of the log read so far, once."""
        return self.spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{self.state_dir}/arrivals")

    def late_pages(self, lateness: timedelta = timedelta(hours=6)) -> DataFrame:
        return late_pages(self.arrivals(), lateness)
