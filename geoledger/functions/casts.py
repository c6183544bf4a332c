"""Lenient typing of landed text: bad input becomes NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
PROGRESS = "decimal(7,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Plain numeric text or a number's text as decimal(18,2); grouped, junk or too large is NULL."""
    return _try_cast(_col(c), MONEY)


def to_progress(c: Column | str) -> Column:
    return _try_cast(_col(c), PROGRESS)


def to_year(c: Column | str) -> Column:
    """Integer or numeric text as an int, truncated toward zero; junk is NULL."""
    return _try_cast(_try_cast(_col(c), "decimal(38,10)"), "int")


def to_coordinate(c: Column | str) -> Column:
    """A number as text or value; the suffixes and words that a cast to double accepts are junk here."""
    number = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
    return F.when(_col(c).cast("string").rlike(number), _try_cast(_col(c), "double"))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd``; impossible dates and other layouts are NULL."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` with two-digit month and day after trimming spaces; else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "MM/dd/yyyy"))


def parse_grouped_int(c: Column | str) -> Column:
    """Digits grouped with commas (``12,345``) as a long; anything else is NULL."""
    text = F.regexp_replace(_col(c), ",", "")
    return F.when(text.rlike(r"^-?[0-9]+$"), _try_cast(text, "bigint"))


def failure_percentage(failed: Column | str, total: Column | str) -> Column:
    """``failed / total * 100`` unrounded, 0.0 when the total is zero."""
    return F.coalesce(F.try_divide(_col(failed).cast("double"), _col(total).cast("double")) * F.lit(100.0), F.lit(0.0))
