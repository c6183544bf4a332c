"""The landed source tables, one row per landed page, record, feature, cell or line.

A landing folder holds one Parquet table per landed source. Each reader declares the
columns it needs, so scans read only those columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "api_pages", "api_records", "flood_layers", "flood_pages", "flood_features",
    "place_cells", "population_stats", "boundary_features", "code_overrides",
)


@dataclass(frozen=True)
class Landing:
    """Landed source tables of one landing batch."""

    api_pages: DataFrame
    api_records: DataFrame
    flood_layers: DataFrame
    flood_pages: DataFrame
    flood_features: DataFrame
    place_cells: DataFrame
    population_stats: DataFrame
    boundary_features: DataFrame
    code_overrides: DataFrame

    def without_extracts(self, project: str | None, flood: str | None) -> "Landing":
        """The landing as it was before one extract of each API source; None leaves a source as it is."""
        tables = {"project": ("api_pages", "api_records"), "flood": ("flood_layers", "flood_pages", "flood_features")}
        left_out = {name: extract for source, extract in (("project", project), ("flood", flood)) for name in tables[source] if extract is not None}
        return replace(self, **{name: getattr(self, name).where(F.col("extract_id") != extract) for name, extract in left_out.items()})


def read_landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Open every landed table of ``folder`` lazily."""
    return Landing(**{name: read_landed_table(spark, folder, name) for name in LANDED_TABLES})
