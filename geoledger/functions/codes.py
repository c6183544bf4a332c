"""Place codes, names and workbook headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding space characters only; tabs and line breaks stay."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_code(c: Column | str, width: int = 10, drop_decimal_suffix: bool = True) -> Column:
    """Trim spaces, optionally drop a trailing ``.0``, and left-pad short non-empty codes.

    Codes longer than ``width`` are left as they are, so a validity test catches them
    instead of a silent truncation turning them into valid-looking codes.
    """
    trimmed = strip_spaces(c)
    if drop_decimal_suffix:
        trimmed = F.regexp_replace(trimmed, r"\.0$", "")
    return (
        F.when((F.length(trimmed) > 0) & (F.length(trimmed) < width), F.lpad(trimmed, width, "0"))
        .otherwise(trimmed)
    )


def is_ten_digits(c: Column | str) -> Column:
    """True when the text is exactly ten ASCII digits; NULL stays NULL."""
    return _col(c).rlike(r"\A[0-9]{10}\z")


def normalize_name(c: Column | str) -> Column:
    """Collapse every run of white space to one space, strip the ends and upper-case."""
    return F.upper(strip_whitespace(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def blank_to_null(c: Column | str) -> Column:
    """Strip surrounding white space; an empty result becomes NULL."""
    stripped = strip_whitespace(c)
    return F.when(F.length(stripped) > 0, stripped)


def normalize_header(c: Column | str) -> Column:
    """Lower-case; every run of characters outside a-z and 0-9 becomes one space; trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", " "))
