"""Source-contract audits of landed extracts.

Each audit returns a DataFrame holding *every* violation found over the landed rows,
rather than stopping at the first one, so a landing run can quarantine whole extracts
and say why. All audits work per extract and page with joins and aggregates; nothing
is collected to the driver.

Inputs are the landed tables:

* ``api_pages``: one row per project-API page file, with the pagination echoed by the server;
* ``api_records``: one row per element of a page's record array, as raw JSON text;
* ``flood_layers``: the flood layer's metadata document per extract;
* ``flood_pages`` / ``flood_features``: one row per GeoJSON page / feature;
* ``population_stats``: one row per element of the statistical release;
* ``boundary_features``: one row per feature of the boundary files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.functions.codes import normalize_code
from geoledger.functions.jsontext import is_json, json_keys, json_kind, json_number_text, object_keys, ordered_fingerprint, parse_json, strip_bom, variant_keys
from geoledger.session import accept_repeated_names

PAGE_VIOLATION_SCHEMA = "extract_id string, page int, violation string"


def _differs(a: Column, b: Column) -> Column:
    """True unless both sides are non-NULL and equal (a NULL comparison counts as differing)."""
    return ~F.coalesce(a == b, F.lit(False))


def _violations(df: DataFrame, keys: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (keys, violation) for every check whose condition is true."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (
        df.select(*keys, F.explode(F.array_compact(flagged)).alias("violation"))
    )


# ---------------------------------------------------------------------------
# Parsed views of the raw JSON, shared by the audits and the bronze typing.
# ---------------------------------------------------------------------------

def parsed_records(api_records: DataFrame) -> DataFrame:
    """Project records with their strict parse (``doc``), key list, validity and object test."""
    accept_repeated_names(api_records.sparkSession)
    return (
        api_records.select("extract_id", "page_file", "page", "position", "record_json")
        .withColumn("doc", parse_json("record_json"))
        .withColumn("keys", object_keys("record_json", "doc"))
        .withColumn("is_valid", is_json("record_json", "doc"))
        .withColumn("is_object", F.col("is_valid") & F.col("keys").isNotNull())
    )


def parsed_features(flood_features: DataFrame) -> DataFrame:
    """Flood features with strict parses of properties and geometry, and whether both are JSON."""
    accept_repeated_names(flood_features.sparkSession)
    return (
        flood_features.select("extract_id", "page_file", "page", "position", "properties_json", "geometry_json")
        .withColumn("props", parse_json("properties_json"))
        .withColumn("prop_keys", object_keys("properties_json", "props"))
        .withColumn("geom", parse_json("geometry_json"))
        .withColumn("is_valid", is_json("properties_json", "props") & (F.col("geometry_json").isNull() | is_json("geometry_json", "geom")))
        .withColumn("props_is_object", F.col("props").isNotNull() & F.col("prop_keys").isNotNull())
        .withColumn("geom_is_object", F.col("geom").isNotNull() & object_keys("geometry_json", "geom").isNotNull())
    )


def parsed_layers(flood_layers: DataFrame) -> DataFrame:
    """Layer metadata with its object-id field and declared field names."""
    accept_repeated_names(flood_layers.sparkSession)
    doc = parse_json("metadata_json")
    return (
        flood_layers.select("extract_id", "metadata_json", "fetched_at")
        .withColumn("meta", doc)
        .withColumn("meta_keys", json_keys("metadata_json"))
        .withColumn("meta_is_object", F.col("meta").isNotNull() & F.col("meta_keys").isNotNull())
        .withColumn("id_field", F.try_variant_get("meta", "$.objectIdField", "string"))
        .withColumn(
            "field_names",
            F.transform(
                F.try_variant_get("meta", "$.fields", "array<variant>"),
                lambda x: F.try_variant_get(x, "$.name", "string"),
            ),
        )
    )


def page_record_counts(api_records: DataFrame) -> DataFrame:
    """Records landed per (extract_id, page_file)."""
    return api_records.groupBy("extract_id", "page_file").agg(F.count(F.lit(1)).alias("record_count"))


def page_feature_counts(flood_features: DataFrame) -> DataFrame:
    return flood_features.groupBy("extract_id", "page_file").agg(F.count(F.lit(1)).alias("feature_count"))


# ---------------------------------------------------------------------------
# Record-level audits
# ---------------------------------------------------------------------------

def project_record_path(records: DataFrame) -> DataFrame:
    """Project records (parsed) that do not parse strictly or are not JSON objects."""
    return records.select(
        F.lit("project").alias("source"), "extract_id", "page_file", "position",
        F.when(~F.coalesce("is_valid", F.lit(False)), F.lit("invalid_json"))
        .when(~F.col("is_object"), F.lit("not_an_object"))
        .alias("violation"),
    ).where(F.col("violation").isNotNull())


def flood_record_path(features: DataFrame) -> DataFrame:
    """Flood features (parsed) whose properties, or geometry when present, do not parse."""
    return features.select(
        F.lit("flood").alias("source"), "extract_id", "page_file", "position",
        F.when(~F.coalesce("is_valid", F.lit(False)), F.lit("invalid_json")).alias("violation"),
    ).where(F.col("violation").isNotNull())


def audit_record_path(records: DataFrame, features: DataFrame) -> DataFrame:
    """Landed records or features whose raw JSON cannot serve as a record.

    ``records`` comes from :func:`parsed_records`, ``features`` from :func:`parsed_features`.
    Object types of flood properties and geometry are left to the required-field audit.
    """
    return project_record_path(records).unionByName(flood_record_path(features))


_FAULTS = "array<struct<field: string, violation: string>>"


def _fault(field: Column | str, violation: str) -> Column:
    return F.struct((F.lit(field) if isinstance(field, str) else field).alias("field"), F.lit(violation).alias("violation"))


def _absent(wanted: tuple[str, ...], keys: Column, prefix: str = "") -> Column:
    """An 'absent' fault for every wanted name that is not among ``keys``."""
    missing = F.array_except(F.array(*[F.lit(name) for name in wanted]), keys)
    return F.transform(missing, lambda name: _fault(F.concat(F.lit(prefix), name), "absent"))


def audit_project_required_fields(
    records: DataFrame,
    required: tuple[str, ...] = settings.PROJECT_REQUIRED_FIELDS,
    location_fields: tuple[str, ...] = settings.PROJECT_LOCATION_FIELDS,
) -> DataFrame:
    """Missing required keys of project records, and a malformed ``location``.

    A key present with a null value counts as present; extra keys are allowed.
    """
    location = F.try_variant_get("doc", "$.location", "variant")
    is_object = F.schema_of_variant(location).startswith("OBJECT")
    of_location = F.when(~is_object, F.array(_fault("location", "not_an_object"))).when(
        is_object, _absent(location_fields, variant_keys(location), "location."))
    faults = F.concat(
        _absent(required, F.col("keys")),
        F.coalesce(F.when(F.array_contains("keys", "location"), of_location), F.array().cast(_FAULTS)),
    )
    return records.where("is_object").select("extract_id", "page_file", "position", F.inline(faults))


def audit_flood_required_fields(
    features: DataFrame, required: tuple[str, ...] = settings.FLOOD_REQUIRED_FIELDS
) -> DataFrame:
    """Flood features whose properties or geometry is not an object, or lacks a required attribute."""
    no_object = F.array_compact(F.array(
        F.when(~F.col("props_is_object"), _fault("properties", "not_an_object")),
        F.when(~F.coalesce(F.col("geom_is_object"), F.lit(False)), _fault("geometry", "not_an_object")),
    ))
    absent = F.coalesce(F.when(F.col("props_is_object"), _absent(required, F.col("prop_keys"))), F.array().cast(_FAULTS))
    return features.select("extract_id", "page_file", "position", F.inline(F.concat(no_object, absent)))


# ---------------------------------------------------------------------------
# Page-level audits
# ---------------------------------------------------------------------------

# Page numbers that one row is expanded to at a time.
PAGE_CHUNK = 10_000


def missing_page_ranges(extract_pages: DataFrame, page_count: Column, sample_pages: int | None = None) -> DataFrame:
    """extract_id, low and high of every run of page numbers from 1 to ``page_count`` that did not land.

    ``extract_pages`` has one row per landed page: extract_id, requested_page. A sample expects its
    first pages only. The work depends on the pages that landed, whatever total was declared.
    """
    last = F.col("n_pages") if sample_pages is None else F.least(F.col("n_pages"), F.lit(sample_pages))
    ends = (
        extract_pages.groupBy("extract_id").agg(F.first(page_count, ignorenulls=True).alias("n_pages"))
        .where(F.col("n_pages") >= 1).select("extract_id", last.cast("long").alias("last"))
    )
    landed = extract_pages.select("extract_id", F.col("requested_page").cast("long").alias("page")).distinct().join(ends, "extract_id")
    marks = landed.where("page BETWEEN 1 AND last").select("extract_id", "page").unionAll(
        ends.select("extract_id", F.explode(F.array(F.lit(0).cast("long"), F.col("last") + 1))))
    following = F.lead("page").over(Window.partitionBy("extract_id").orderBy("page"))
    return marks.withColumn("following", following).where("following > page + 1").select(
        "extract_id", (F.col("page") + 1).alias("low"), (F.col("following") - 1).alias("high"))


def _missing_pages(ranges: DataFrame, each_page: bool) -> DataFrame:
    """'missing_page' rows: one for every number of the ranges, or only for the first of each.

    Numbers are made in chunks, so no row grows with the declared total.
    """
    page = F.col("low")
    if each_page:
        starts = F.explode(F.sequence("low", "high", F.lit(PAGE_CHUNK).cast("long"))).alias("low")
        ranges = ranges.select("extract_id", "high", starts)
        page = F.explode(F.sequence("low", F.least("high", F.col("low") + PAGE_CHUNK - 1)))
    return ranges.select("extract_id", page.alias("page")).select("extract_id", F.col("page").cast("int"), F.lit("missing_page").alias("violation"))


def audit_project_pagination(
    api_pages: DataFrame,
    record_counts: DataFrame,
    max_pages: int = settings.DEFAULT_MAX_PAGES,
    sample_pages: int | None = None,
    each_missing: bool = True,
) -> DataFrame:
    """Check each project extract's pages against the paging contract.

    Without ``each_missing`` a run of missing pages gives one row, which is enough to judge an extract.

    Page 1's echoed pagination gives the extract's total ``T`` and page count ``P``.
    """
    pages = api_pages.select(
        "extract_id", "page_file", "requested_page", "requested_limit",
        F.col("pagination.page").alias("echo_page"),
        F.col("pagination.limit").alias("echo_limit"),
        F.col("pagination.totalCount").alias("total"),
        F.col("pagination.totalPages").alias("total_pages"),
        F.col("pagination").isNull().alias("no_pagination"),
    )
    first = (
        pages.where(F.col("requested_page") == 1)
        .groupBy("extract_id")
        .agg(F.min("total").alias("t1"), F.min("total_pages").alias("p1"), F.count(F.lit(1)).alias("n_first"))
    )
    checked = (
        pages.join(first, "extract_id", "left")
        .join(record_counts, ["extract_id", "page_file"], "left")
        .withColumn("record_count", F.coalesce("record_count", F.lit(0)))
    )
    is_first = F.col("requested_page") == 1
    expected_pages = F.ceil(F.try_divide(F.col("total"), F.col("requested_limit")))
    per_page = _violations(
        checked,
        ["extract_id", F.col("requested_page").alias("page")],
        [
            ("no_pagination", F.col("no_pagination")),
            ("page_echo", _differs(F.col("echo_page"), F.col("requested_page"))),
            ("limit_echo", _differs(F.col("echo_limit"), F.col("requested_limit"))),
            ("bad_total", is_first & (F.col("total").isNull() | (F.col("total") <= 0))),
            ("page_count", is_first & _differs(F.col("total_pages").cast("long"), expected_pages.cast("long"))),
            ("total_changed", ~is_first & (_differs(F.col("total"), F.col("t1")) | _differs(F.col("total_pages"), F.col("p1")))),
            ("empty_page", F.col("record_count") == 0),
            ("extra_page", F.col("requested_page") > F.col("p1")),
            ("over_cap", F.col("requested_page") > F.lit(max_pages)),
        ],
    )
    landed = checked.select("extract_id", "requested_page", "p1")
    missing = _missing_pages(missing_page_ranges(landed, F.col("p1"), sample_pages), each_missing)
    no_first = (
        pages.select("extract_id").distinct()
        .join(first, "extract_id", "left_anti")
        .select("extract_id", F.lit(1).alias("page"), F.lit("missing_page").alias("violation"))
    )
    return per_page.unionByName(missing).unionByName(no_first).distinct()


def audit_flood_pages(
    flood_pages: DataFrame,
    feature_counts: DataFrame,
    max_pages: int = settings.DEFAULT_MAX_PAGES,
    sample_pages: int | None = None,
    each_missing: bool = True,
) -> DataFrame:
    """Check each flood extract's pages: declared total, offsets, sequence, type and sizes.

    Without ``each_missing`` a run of missing pages gives one row, which is enough to judge an extract.

    The extract's total ``T`` and page size ``S`` are those of its first landed page, the one of
    the lowest number and then file name. Other pages that disagree with them are reported as
    'total_changed'; a missing number agrees with a missing one only.
    """
    pages = flood_pages.select(
        "extract_id", "page_file", "requested_page", "result_offset", "requested_count", "doc_type", "total_count"
    )
    first = (
        pages.groupBy("extract_id")
        .agg(F.min_by(F.struct("page_file", "total_count", "requested_count"), F.struct("requested_page", "page_file")).alias("f"))
        .select("extract_id", F.col("f.page_file").alias("first_file"), F.col("f.total_count").alias("t"), F.col("f.requested_count").alias("s"))
        .withColumn("p", F.ceil(F.try_divide(F.col("t"), F.col("s"))))
    )
    checked = (
        pages.join(first, "extract_id", "left")
        .join(feature_counts, ["extract_id", "page_file"], "left")
        .withColumn("feature_count", F.coalesce("feature_count", F.lit(0)))
    )
    per_page = _violations(
        checked,
        ["extract_id", F.col("requested_page").alias("page")],
        [
            ("total_changed", (F.col("page_file") != F.col("first_file")) & ~(
                F.col("total_count").eqNullSafe(F.col("t")) & F.col("requested_count").eqNullSafe(F.col("s")))),
            ("offset", _differs(F.col("result_offset"), (F.col("requested_page") - 1).cast("long") * F.col("s"))),
            ("not_feature_collection", _differs(F.col("doc_type"), F.lit("FeatureCollection"))),
            ("empty_page", F.col("feature_count") == 0),
            ("oversized_page", F.col("feature_count") > F.col("s")),
            ("extra_page", F.col("requested_page") > F.col("p")),
            ("over_cap", F.col("requested_page") > F.lit(max_pages)),
        ],
    )
    bad_total = first.where(F.col("t").isNull() | (F.col("t") <= 0)).select(
        "extract_id", F.lit(0).alias("page"), F.lit("bad_total").alias("violation")
    )
    ranges = missing_page_ranges(checked.select("extract_id", "requested_page", "p"), F.col("p"), sample_pages)
    missing = _missing_pages(ranges, each_missing)
    return per_page.unionByName(bad_total).unionByName(missing).distinct()


def audit_layer_metadata(
    layers: DataFrame,
    flood_pages: DataFrame,
    required: tuple[str, ...] = settings.FLOOD_REQUIRED_FIELDS,
    default_page_size: int = settings.DEFAULT_FLOOD_PAGE_SIZE,
) -> DataFrame:
    """Check each flood extract's layer metadata (``layers`` from :func:`parsed_layers`)."""
    page_size = flood_pages.groupBy("extract_id").agg(F.max("requested_count").alias("page_size"))
    meta = layers.join(page_size, "extract_id", "left").withColumn(
        "page_size", F.coalesce(F.col("page_size"), F.lit(default_page_size))
    )
    invalid = meta.where(~F.col("meta_is_object")).select(
        "extract_id", F.lit("invalid_json").alias("violation"), F.lit(None).cast("string").alias("field")
    )
    ok = meta.where("meta_is_object")
    paging = F.try_variant_get("meta", "$.advancedQueryCapabilities.supportsPagination", "variant")
    max_records = F.try_variant_get("meta", "$.maxRecordCount", "double")
    doc_checks = _violations(
        ok,
        ["extract_id"],
        [
            ("error", F.array_contains("meta_keys", "error")),
            ("no_pagination", ~F.coalesce(
                (F.schema_of_variant(paging) == "BOOLEAN") & F.try_variant_get(paging, "$", "boolean"), F.lit(False)
            )),
            ("max_record_count", max_records.isNull() | (max_records < F.col("page_size"))),
            ("no_object_id_field", F.col("id_field").isNull() | (F.col("id_field") == "")),
        ],
    ).withColumn("field", F.lit(None).cast("string"))
    wanted = F.array_compact(F.concat(
        F.array(F.when(F.col("id_field") != "", F.col("id_field"))),
        F.array(*[F.lit(k) for k in required]),
    ))
    undeclared = ok.select(
        "extract_id",
        F.lit("undeclared_field").alias("violation"),
        F.explode(F.array_except(wanted, F.coalesce(F.col("field_names"), F.array().cast("array<string>")))).alias("field"),
    )
    return invalid.unionByName(doc_checks).unionByName(undeclared).distinct()


def layer_schema_fingerprint(layers: DataFrame) -> DataFrame:
    """Order- and repeat-independent SHA-256 of each extract's declared field names."""
    return _declared_fields(layers).select("extract_id", F.size("names").cast("int").alias("field_count"), "fingerprint")


def _declared_fields(layers: DataFrame) -> DataFrame:
    """Sorted distinct field names and their fingerprint, for extracts that declare a field list."""
    names = F.array_sort(F.array_distinct(F.filter("field_names", lambda x: x.isNotNull())))
    return layers.where(F.col("field_names").isNotNull()).select(
        "extract_id", "fetched_at", names.alias("names"), F.sha2(F.array_join(names, "|"), 256).alias("fingerprint"))


def layer_schema_drift(layers: DataFrame) -> DataFrame:
    """Extracts whose declared fields differ from the extract before, with the fields that came and went.

    Extracts follow each other by ``fetched_at``, then id; those without ``fetched_at`` come
    first. Each day is ordered on its own and takes over the last extract of the day before it
    that has any.
    """
    declared = _declared_fields(layers).withColumn("day", F.to_date("fetched_at"))
    extract = F.struct("extract_id", "fingerprint", "names")
    carried = declared.groupBy("day").agg(
        F.max_by(extract, F.struct("fetched_at", "extract_id")).alias("last")
    ).select(F.col("day").alias("carried_to"), F.lag("last").over(Window.orderBy("day")).alias("carried"))
    before = F.lag(extract).over(Window.partitionBy("day").orderBy("fetched_at", "extract_id"))
    return (
        declared.withColumn("before", before).join(carried, F.col("day").eqNullSafe(F.col("carried_to")))
        .withColumn("before", F.coalesce("before", "carried"))
        .where(F.col("fingerprint") != F.col("before.fingerprint"))
        .select(
            "extract_id", "fetched_at", "fingerprint",
            F.col("before.extract_id").alias("previous_extract_id"),
            F.col("before.fingerprint").alias("previous_fingerprint"),
            F.array_sort(F.array_except("names", "before.names")).alias("added_fields"),
            F.array_sort(F.array_except("before.names", "names")).alias("removed_fields"),
        )
    )


def _repeated_pages(page_ids: DataFrame) -> DataFrame:
    """Pages whose fingerprint equals that of a lower-numbered page of the same extract.

    ``page_ids`` has one row per record: extract_id, page, position, id (text or NULL).
    A page holds at most one page size of records, so each collected list is bounded.
    """
    fingerprints = (
        page_ids.groupBy("extract_id", "page")
        .agg(F.array_sort(F.collect_list(F.struct("position", "id"))).alias("ids"))
        .select("extract_id", "page", ordered_fingerprint(F.col("ids.id")).alias("fingerprint"))
    )
    same = Window.partitionBy("extract_id", "fingerprint")
    return (
        fingerprints.where(F.col("extract_id").isNotNull()).withColumn("first_page", F.min("page").over(same))
        .where(F.col("page") > F.col("first_page"))
        .select("extract_id", F.col("page").cast("int"), F.col("first_page").cast("int"), "fingerprint")
    )


def repeated_project_pages(records: DataFrame) -> DataFrame:
    """Project pages that repeat an earlier page's ordered contract ids (``records`` parsed)."""
    return _repeated_pages(records.select(
        "extract_id", "page", "position",
        F.when(
            F.col("is_object"),
            F.coalesce(json_number_text("record_json", "doc", "contractId"), F.try_variant_get("doc", "$.contractId", "string")),
        ).alias("id"),
    ))


def feature_object_id_text(features: DataFrame, layers: DataFrame) -> DataFrame:
    """Attach each feature's id value, read from the property its layer names as the id field.

    Layer metadata is one row per extract; the planner broadcasts it when its measured
    size allows and shuffles both sides otherwise.
    """
    ids = layers.select("extract_id", "id_field")
    return features.join(ids, "extract_id", "left").withColumn(
        "object_id_text",
        F.when(
            F.col("props_is_object") & (F.length("id_field") > 0) & ~F.contains("id_field", F.lit("'")),
            F.try_variant_get("props", F.concat(F.lit("$['"), F.col("id_field"), F.lit("']")), "string"),
        ),
    )


def repeated_flood_pages(features_with_ids: DataFrame) -> DataFrame:
    """Flood pages that repeat an earlier page's ordered object ids."""
    return _repeated_pages(features_with_ids.select(
        "extract_id", "page", "position", F.col("object_id_text").alias("id")
    ))


def _totals(source: str, declared: DataFrame, received: DataFrame) -> DataFrame:
    return declared.join(received, "extract_id", "full_outer").select(
        F.lit(source).alias("source"), "extract_id",
        F.col("declared").cast("long"),
        F.coalesce(F.col("received"), F.lit(0)).cast("long").alias("received"),
    ).withColumn("matches", F.coalesce(F.col("declared") == F.col("received"), F.lit(False)))


def project_source_totals(api_pages: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Records received per project extract against page 1's declared total."""
    declared = api_pages.groupBy("extract_id").agg(
        F.min(F.when(F.col("requested_page") == 1, F.col("pagination.totalCount"))).alias("declared")
    )
    received = record_counts.groupBy("extract_id").agg(F.sum("record_count").alias("received"))
    return _totals("project", declared, received)


def flood_source_totals(flood_pages: DataFrame, feature_counts: DataFrame) -> DataFrame:
    """Features received per flood extract against the largest declared total of its pages."""
    declared = flood_pages.groupBy("extract_id").agg(F.max("total_count").alias("declared"))
    received = feature_counts.groupBy("extract_id").agg(F.sum("feature_count").alias("received"))
    return _totals("flood", declared, received)


def reconcile_source_totals(
    api_pages: DataFrame, record_counts: DataFrame, flood_pages: DataFrame, feature_counts: DataFrame
) -> DataFrame:
    """Records received per extract of both API sources against the declared total."""
    return project_source_totals(api_pages, record_counts).unionByName(
        flood_source_totals(flood_pages, feature_counts))


# ---------------------------------------------------------------------------
# File-source audits
# ---------------------------------------------------------------------------

def audit_boundary_files(boundary_features: DataFrame) -> DataFrame:
    """Check every landed boundary file's metadata and feature count."""
    meta_cols = ["file_level", "file_code_version", "file_boundary_version", "file_feature_count"]
    per_file = boundary_features.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.max("file_feature_count").alias("declared"),
        F.count_distinct(F.struct(*meta_cols)).alias("variants"),
        F.max(F.when(F.col("file_level").isNull() | (F.trim("file_level") == ""), 1).otherwise(0)).alias("no_level"),
        F.max(F.when(
            F.col("file_code_version").isNull() | (F.col("file_code_version") == "")
            | F.col("file_boundary_version").isNull() | (F.col("file_boundary_version") == ""), 1
        ).otherwise(0)).alias("no_version"),
        F.max(F.when(F.col("file_feature_count").isNull(), 1).otherwise(0)).alias("null_count"),
    )
    rows = _violations(
        per_file,
        ["file_name", "declared", "parsed"],
        [
            ("no_level", F.col("no_level") == 1),
            ("no_version", F.col("no_version") == 1),
            ("count_mismatch", (F.col("null_count") == 1) | _differs(F.col("declared"), F.col("parsed"))),
            ("repeated_metadata", F.col("variants") > 1),
        ],
    ).select("file_name", "violation", F.col("declared").cast("long"), F.col("parsed").cast("long"))
    empty_marker = (
        boundary_features.agg(F.count(F.lit(1)).alias("n")).where("n = 0")
        .select(
            F.lit(None).cast("string").alias("file_name"), F.lit("no_features").alias("violation"),
            F.lit(None).cast("long").alias("declared"), F.lit(0).cast("long").alias("parsed"),
        )
    )
    return rows.unionByName(empty_marker)


def audit_boundary_properties(sources: dict[str, DataFrame]) -> DataFrame:
    """Boundary features whose properties text is not exactly one JSON object.

    ``sources`` maps a source name to its features (file_name, position, properties_json). The
    text is ``missing`` when it is NULL or holds nothing but white space, else ``invalid_json`` or
    ``not_an_object``. Objects may repeat names.
    """
    kind = json_kind("properties_json")
    violation = (
        F.when(~F.coalesce(F.rlike(strip_bom("properties_json"), F.lit(r"[^ \t\r\n]")), F.lit(False)), "missing")
        .when(kind.isNull(), "invalid_json")
        .when(kind != "object", "not_an_object")
    )
    return reduce(DataFrame.unionByName, [
        features.select(
            F.lit(name).alias("source"), "file_name", F.col("position").cast("long").alias("position"),
            violation.alias("violation"), "properties_json",
        ).where(F.col("violation").isNotNull())
        for name, features in sources.items()
    ])


def audit_population_release(
    population_stats: DataFrame, min_rows: int = settings.DEFAULT_POPULATION_MIN_ROWS
) -> DataFrame:
    """Check the statistical release: enough rows, key and value shapes, unique valid codes."""
    raw_code = F.get(F.col("key"), 0)
    elements = population_stats.select(
        "position", "key", "values",
        F.when(raw_code.isNotNull(), normalize_code(raw_code, 10, drop_decimal_suffix=False)).alias("code"),
    )
    value = F.regexp_replace(F.get(F.col("values"), 0), ",", "")
    per_element = _violations(
        elements,
        ["position", "code"],
        [
            ("bad_key", _differs(F.size("key"), F.lit(2))),
            ("bad_values", _differs(F.size("values"), F.lit(1))),
            ("bad_code", ~F.coalesce(F.col("code").rlike(r"\A[0-9]{10}\z"), F.lit(False))),
            ("not_integer", ~F.coalesce(value.rlike(r"\A-?[0-9]+\z"), F.lit(False))),
        ],
    )
    repeated_codes = (
        elements.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    repeated = elements.join(repeated_codes.select("code"), "code").select(
        "position", "code", F.lit("repeated_code").alias("violation")
    )
    too_few = (
        population_stats.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < F.lit(min_rows))
        .select(F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("code"),
                F.lit("too_few_rows").alias("violation"))
    )
    return (
        per_element.unionByName(repeated).unionByName(too_few)
        .select(F.col("position").cast("long"), "violation", "code")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
