"""Checks whether landed files can be read at all and have their source's form.

A file is judged by its own content, before any scan reads records from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.jsontext import json_kind, strip_bom
from geoledger.session import accept_repeated_names
from geoledger.sources.files import relative_path
from geoledger.sources.listing import list_files


@dataclass(frozen=True)
class FileForm:
    """What a source's files look like: where the records are, and what else has to be there."""

    schema: str
    records: str
    suffixes: tuple[str, ...] = (".json",)
    is_collection: bool = False
    least_columns: int = 0


_FEATURES = "type string, features array<variant>"
#: The form of each source's files.
FORMS = {
    "project": FileForm("data struct<data: array<variant>>", "data.data"),
    "flood": FileForm(_FEATURES, "features", (".geojson",), is_collection=True),
    "boundary": FileForm(_FEATURES, "features", (".json", ".geojson"), is_collection=True),
    "population": FileForm("columns array<variant>, data array<variant>", "data", least_columns=3),
}


def _violation(form: FileForm) -> Column:
    """The first rule that a file breaks, from the ``kind`` of its text and its parsed ``doc``."""
    kind, doc = F.col("kind"), F.col("doc")
    records = reduce(Column.getField, form.records.split("."), doc)
    is_object = lambda element: F.try_variant_get(element, "$", "map<string, variant>").isNotNull()
    found = F.when(kind.isNull(), "invalid_json").when((kind != "object") | records.isNull(), "no_record_array")
    if form.is_collection:
        found = found.when(~F.coalesce(doc["type"] == "FeatureCollection", F.lit(False)), "not_feature_collection")
    found = found.when(~F.forall(records, is_object), "bad_element")
    if form.least_columns:
        found = found.when(F.coalesce(F.size(doc["columns"]), F.lit(0)) < form.least_columns, "too_few_columns")
    return found


def damaged_files(spark: SparkSession, source: str, root: str) -> DataFrame:
    """The faulty files below ``root`` of one source of ``FORMS``: source, file (below the root) and violation.

    The first of these that applies: ``empty`` (no bytes), ``invalid_json`` (not exactly one JSON
    document in UTF-8; a byte-order mark is ignored), ``no_record_array``, ``not_feature_collection``,
    ``bad_element`` (a record that is no object) and ``too_few_columns``. Objects may repeat names.
    """
    form = FORMS[source]
    accept_repeated_names(spark)
    of_source = reduce(Column.__or__, [F.endswith(F.lower("file_name"), F.lit(suffix)) for suffix in form.suffixes])
    listed = list_files(spark, root).where(of_source)
    empty = listed.where("size_bytes = 0").select("file", F.lit("empty").alias("violation"))
    found = empty
    if not listed.where("size_bytes > 0").isEmpty():
        texts = spark.read.text(root, wholetext=True, recursiveFileLookup=True).select("value", relative_path("_metadata.file_path", root).alias("file"))
        texts = texts.withColumn("file_name", F.col("file")).where(of_source)
        kinds = texts.withColumn("kind", F.when(F.is_valid_utf8("value"), json_kind("value")))
        read = kinds.withColumn("doc", F.when(F.col("kind") == "object", F.from_json(strip_bom("value"), form.schema)))
        # Unlike a filter on the violation, which Spark works out anew for each use, this reads every text once.
        found = found.unionByName(read.select("file", F.explode(F.array_compact(F.array(_violation(form)))).alias("violation")))
    return found.select(F.lit(source).alias("source"), "file", "violation")


def audit_landed_files(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """The faulty files of several sources; ``roots`` maps names of ``FORMS`` to folders."""
    return reduce(DataFrame.unionByName, [damaged_files(spark, source, root) for source, root in roots.items()])
