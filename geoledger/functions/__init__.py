"""Scalar Column functions: code and name normalisation, lenient casts and JSON helpers.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from geoledger.functions.codes import (
    blank_to_null,
    is_ten_digits,
    normalize_code,
    normalize_header,
    normalize_name,
    strip_spaces,
    strip_whitespace,
)
from geoledger.functions.casts import (
    failure_percentage,
    parse_grouped_int,
    parse_iso_date,
    parse_us_date,
    to_coordinate,
    to_money,
    to_progress,
    to_year,
)
from geoledger.functions.jsontext import (
    NUL,
    json_keys,
    json_field_text,
    parse_json,
    source_basename,
    strip_bom,
    ordered_fingerprint,
    is_json_object,
)

__all__ = [
    "blank_to_null", "is_ten_digits", "normalize_code", "normalize_header", "normalize_name",
    "strip_spaces", "strip_whitespace", "failure_percentage", "parse_grouped_int",
    "parse_iso_date", "parse_us_date", "to_coordinate", "to_money", "to_progress", "to_year",
    "NUL", "json_keys", "json_field_text", "parse_json", "source_basename", "strip_bom",
    "ordered_fingerprint", "is_json_object",
]
