"""Workbook layout discovery over a table of text cells.

A landed workbook arrives as cells ``(file_name, sheet, row, col, value)``. The place
header may sit below note rows, on any sheet, under alias spellings. These functions
find it with joins and aggregates over the cells, so many workbooks are handled at
once and no sheet is ever loaded whole into one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.functions.codes import normalize_header, strip_whitespace
from geoledger.functions.jsontext import source_basename
from geoledger.session import local_rows

MAPPING_TYPE = "map<string,int>"


def readable_file(file_name_col: str = "file_name"):
    """Names a source may read: not hidden (``.``) and not an office lock file (``~$``)."""
    base = source_basename(file_name_col)
    return ~(base.startswith(".") | base.startswith("~$"))


def alias_table(spark: SparkSession, fields: tuple[settings.HeaderField, ...] = settings.PLACE_HEADER_FIELDS) -> DataFrame:
    """One row per (field, normalised alias); aliases that normalise alike appear once."""
    rows = [(f.name, f.required, a) for f in fields for a in f.aliases]
    df = local_rows(spark, rows, "field string, required boolean, alias string")
    return df.select("field", "required", normalize_header("alias").alias("alias_key")).distinct()


def match_header_aliases(
    cells: DataFrame,
    fields: tuple[settings.HeaderField, ...] = settings.PLACE_HEADER_FIELDS,
    search_rows: int = settings.HEADER_SEARCH_ROWS,
) -> DataFrame:
    """Per early (file, sheet, row): whether the row can be the place header, and its mapping.

    status is the first that applies: 'missing_required', 'repeated_header',
    'ambiguous_field', else 'matched'. mapping holds fields matched by exactly one column.
    """
    spark = cells.sparkSession
    required = [f.name for f in fields if f.required]
    early = (
        cells.where(readable_file() & (F.col("row") >= 1) & (F.col("row") <= search_rows))
        .select("file_name", "sheet", "row", "col", normalize_header("value").alias("key"))
    )
    keys = ["file_name", "sheet", "row"]
    row_stats = early.groupBy(*keys).agg(
        F.count(F.when(F.col("key") != "", F.col("key"))).alias("non_empty"),
        F.count_distinct(F.when(F.col("key") != "", F.col("key"))).alias("distinct_non_empty"),
    )
    per_field = (
        # The alias list is fixed by the field definitions: a few dozen rows.
        early.join(F.broadcast(alias_table(spark, fields)), F.col("key") == F.col("alias_key"))
        .groupBy(*keys, "field")
        .agg(F.count_distinct("col").alias("n_cols"), F.min("col").alias("col"))
    )
    per_row = per_field.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("n_cols") == 1, F.struct("field", F.col("col").cast("int"))))
        ).alias("mapping"),
        F.max("n_cols").alias("max_cols"),
        F.collect_set("field").alias("fields"),
    )
    joined = row_stats.join(per_row, keys, "left")
    fields_found = F.coalesce(F.col("fields"), F.array().cast("array<string>"))
    missing = F.size(F.array_except(F.array(*[F.lit(r) for r in required]), fields_found)) > 0
    status = (
        F.when(missing, "missing_required")
        .when(F.col("non_empty") != F.col("distinct_non_empty"), "repeated_header")
        .when(F.coalesce(F.col("max_cols"), F.lit(0)) > 1, "ambiguous_field")
        .otherwise("matched")
    )
    return joined.select(
        "file_name", "sheet", F.col("row").cast("int"), status.alias("status"),
        F.coalesce(F.col("mapping"), F.create_map().cast(MAPPING_TYPE)).alias("mapping"),
    )


def detect_header_row(header_matches: DataFrame) -> DataFrame:
    """Per workbook: 'found' with the one matched (sheet, row), else 'ambiguous', 'none' or 'several'."""
    per_file = header_matches.groupBy("file_name").agg(
        F.max(F.when(F.col("status") == "ambiguous_field", 1).otherwise(0)).alias("any_ambiguous"),
        F.count(F.when(F.col("status") == "matched", 1)).alias("n_matched"),
        F.min_by(
            F.when(F.col("status") == "matched", F.struct("sheet", "row", "mapping")),
            F.when(F.col("status") == "matched", F.struct("sheet", "row")),
        ).alias("hit"),
    )
    status = (
        F.when(F.col("any_ambiguous") == 1, "ambiguous")
        .when(F.col("n_matched") == 1, "found")
        .when(F.col("n_matched") == 0, "none")
        .otherwise("several")
    )
    found = status == "found"
    return per_file.select(
        "file_name",
        status.alias("status"),
        F.when(found, F.col("hit.sheet")).alias("sheet"),
        F.when(found, F.col("hit.row")).cast("int").alias("header_row"),
        F.when(found, F.col("hit.row") - 1).cast("int").alias("header_index"),
        F.when(found, F.col("hit.mapping")).alias("mapping"),
    )


def select_workbook(cells: DataFrame, file_name: str | None = None) -> DataFrame:
    """The workbook to read: the named file, else the only publication (non-summary) workbook.

    Returns one row (``file_name``) when exactly one file qualifies, else no rows.
    """
    files = cells.select("file_name").distinct().where(readable_file())
    base = F.lower(source_basename("file_name"))
    if file_name is not None:
        chosen = files.where((F.col("file_name") == file_name) | (source_basename("file_name") == file_name))
    else:
        chosen = files.where(base.contains("publication") & ~base.contains("summary"))
    return (
        chosen.groupBy().agg(F.count(F.lit(1)).alias("n"), F.min("file_name").alias("file_name"))
        .where("n = 1").select("file_name")
    )


def workbook_canonical_rows(
    cells: DataFrame,
    layout: DataFrame,
    fields: tuple[str, ...] = settings.PLACE_FIELDS,
) -> DataFrame:
    """Canonical place rows below the detected header of the selected workbook.

    ``layout`` holds the 'found' rows of :func:`detect_header_row` for the selected files.
    The result keeps file_name, sheet and header_row beside the canonical fields.
    Each field is the stripped text of its mapped column ('' when the cell is missing or
    the field has no column); rows with an empty code are dropped; the whole row is kept
    as JSON keyed by ``column:header``.
    """
    header = layout.select("file_name", "sheet", "header_row", "mapping")
    field_cols = header.select(
        "file_name", "sheet", "header_row", F.explode("mapping").alias("field", "col")
    )
    sheet_cells = cells.join(header.select("file_name", "sheet", "header_row"), ["file_name", "sheet"])
    body = sheet_cells.where(F.col("row") > F.col("header_row"))
    header_text = (
        sheet_cells.where(F.col("row") == F.col("header_row"))
        .select("file_name", "sheet", "col", F.col("value").alias("header"))
    )
    mapped = body.join(field_cols.select("file_name", "sheet", "field", "col"),
                       ["file_name", "sheet", "col"], "left")
    labelled = mapped.join(header_text, ["file_name", "sheet", "col"], "left").withColumn(
        "label", F.concat_ws(":", F.col("col").cast("string"), F.col("header"))
    )
    per_row = labelled.groupBy("file_name", "sheet", "header_row", "row").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "value")))).alias("fields"),
        F.to_json(F.map_from_entries(F.collect_list(F.struct("label", "value")))).alias("source_record_json"),
    )
    values = [
        F.coalesce(strip_whitespace(F.try_element_at("fields", F.lit(f))), F.lit("")).alias(f) for f in fields
    ]
    return (
        per_row.select(
            "file_name", "sheet", "header_row",
            F.col("row").cast("long").alias("source_row_number"), *values, "source_record_json",
        )
        .where(F.col(fields[0]) != "")
    )
