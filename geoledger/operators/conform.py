"""Conformance to the current place master.

The place master, population and boundary tables grow with the number of places,
far slower than the project tables. Joins against them are left to Catalyst and
adaptive execution, which broadcast them at run time when their measured size is
below the broadcast threshold and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.functions.codes import blank_to_null, is_ten_digits, normalize_code, normalize_name, strip_whitespace
from geoledger.functions.jsontext import json_field_text
from geoledger.operators.joins import left_join_keyed_rows

MATCHED = "MATCHED"
NOT_IN_CURRENT_PSGC = "NOT_IN_CURRENT_PSGC"


def conform_places(bronze_places: DataFrame, load_ts) -> DataFrame:
    """Current place table: lower-case levels, NULL blanks and a normalised name."""
    return bronze_places.select(
        "psgc_code",
        strip_whitespace("name").alias("name"),
        F.lower(strip_whitespace("geographic_level")).alias("geographic_level"),
        blank_to_null("correspondence_code").alias("correspondence_code"),
        blank_to_null("old_name").alias("old_name"),
        blank_to_null("city_classification").alias("city_classification"),
        blank_to_null("income_classification").alias("income_classification"),
        blank_to_null("urban_rural").alias("urban_rural"),
        F.col("population_2024").cast("long"),
        normalize_name("name").alias("normalized_name"),
        F.col("run_id").alias("source_run_id"),
        F.lit(load_ts).cast("timestamp").alias("load_ts"),
    )


def conform_population(bronze_population: DataFrame, places: DataFrame, load_ts) -> DataFrame:
    """Every population count with the current place's name and level; unknown codes are marked."""
    master = places.select(
        "psgc_code", F.col("name").alias("place_name"), "geographic_level", F.lit(True).alias("in_master")
    )
    return bronze_population.join(master, "psgc_code", "left").select(
        "psgc_code",
        "place_name",
        "geographic_level",
        "population",
        "population_year",
        F.when(F.col("in_master"), F.lit(MATCHED)).otherwise(F.lit(NOT_IN_CURRENT_PSGC)).alias("psgc_match_status"),
        F.col("run_id").alias("source_run_id"),
        F.lit(load_ts).cast("timestamp").alias("load_ts"),
    )


def override_rows(code_overrides: DataFrame) -> DataFrame:
    """Override lines as the CSV reader would give them: empty fields NULL, blank old codes dropped."""
    cols = ["old_psgc_code", "current_psgc_code", "reason", "source_reference"]
    return code_overrides.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols]
    ).where(F.trim("old_psgc_code") != "")


def apply_code_overrides(bronze_boundaries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace a superseded code by its reviewed one (one hop, no padding); keep the source code and reason.

    ``overrides`` must have unique old codes (see the overrides gate).
    """
    remap = overrides.select(
        F.col("old_psgc_code").alias("psgc_code"),
        F.col("current_psgc_code").alias("override_code"),
        F.col("reason").alias("code_override_reason"),
        F.lit(True).alias("overridden"),
    )
    return (
        bronze_boundaries.join(remap, "psgc_code", "left")
        .withColumn("source_psgc_code", F.col("psgc_code"))
        .withColumn("psgc_code", F.coalesce(F.col("override_code"), F.col("psgc_code")))
        .drop("override_code", "overridden")
    )


def conform_boundaries(remapped: DataFrame, places: DataFrame, load_ts) -> DataFrame:
    """Shapes conformed to the current master: the master's level wins; match status added."""
    master = places.select(
        "psgc_code", F.col("name").alias("place_name"), F.col("geographic_level").alias("master_level"),
        F.lit(True).alias("in_master"),
    )
    return remapped.join(master, "psgc_code", "left").select(
        "psgc_code",
        "source_psgc_code",
        "place_name",
        F.coalesce(F.col("master_level"), F.col("administrative_level")).alias("administrative_level"),
        "geometry_json",
        "properties_json",
        "source_psgc_version",
        "source_boundary_version",
        "code_override_reason",
        F.when(F.col("in_master"), F.lit(MATCHED)).otherwise(F.lit(NOT_IN_CURRENT_PSGC)).alias("psgc_match_status"),
        F.col("run_id").alias("source_run_id"),
        F.lit(load_ts).cast("timestamp").alias("load_ts"),
    )


def enrich_with_place(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add the matched place's name and level (NULL when the code is NULL or unknown)."""
    master = places.select(
        "psgc_code", F.col("name").alias("place_name"), F.col("geographic_level").alias("place_level"),
        F.lit(True).alias("code_in_master"),
    )
    return left_join_keyed_rows(df, master, ["psgc_code"])


def code_conformance_report(
    population_stats: DataFrame,
    boundary_features: DataFrame,
    code_overrides: DataFrame,
    places: DataFrame,
) -> DataFrame:
    """Every place code carried by population rows, boundary features and overrides, normalised and checked."""
    population = population_stats.select(
        F.lit("population").alias("source"), F.col("position").cast("string").alias("ref"),
        F.get(F.col("key"), 0).alias("raw_code"),
    )
    boundary = boundary_features.select(
        F.lit("boundary").alias("source"),
        F.concat_ws(":", F.col("file_name"), F.col("position").cast("string")).alias("ref"),
        json_field_text(F.try_parse_json("properties_json"), "$.psgc_code").alias("raw_code"),
    )
    lines = code_overrides.select("old_psgc_code", "current_psgc_code")
    old = lines.where(F.trim("old_psgc_code") != "").select(
        F.lit("override_old").alias("source"), F.col("old_psgc_code").alias("ref"), F.col("old_psgc_code").alias("raw_code"),
    )
    current = lines.where(F.trim("current_psgc_code") != "").select(
        F.lit("override_current").alias("source"), F.col("old_psgc_code").alias("ref"),
        F.col("current_psgc_code").alias("raw_code"),
    )
    codes = population.unionByName(boundary).unionByName(old).unionByName(current).withColumn(
        "normalized_code", normalize_code("raw_code", 10)
    )
    master = places.select(F.col("psgc_code").alias("normalized_code"), F.lit(True).alias("hit")).distinct()
    return codes.join(master, "normalized_code", "left").select(
        "source", "ref", "raw_code", "normalized_code",
        F.coalesce(is_ten_digits("normalized_code"), F.lit(False)).alias("is_valid"),
        F.coalesce(F.col("hit"), F.lit(False)).alias("in_master"),
    )
