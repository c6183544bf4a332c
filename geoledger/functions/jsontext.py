"""Raw JSON text: strict parsing, key lists, field text and page fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of ids inside a page fingerprint.
NUL = "\u0000"
# Text that stands for a missing id inside a page fingerprint.
MISSING_ID = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    text = _col(c)
    return F.when(F.startswith(text, F.lit("\ufeff")), F.substring(text, 2, 2**31 - 1)).otherwise(text)


#: Pieces of strict JSON. Possessive loops keep Java from recursing over long strings.
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER_OR_NAME = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
#: Stand for a string, any other value, and an object. Valid JSON never holds them.
_TEXT, _VALUE, _OBJECT = "\x01", "\x02", "\x03"
_ANY = f"[{_TEXT}{_VALUE}{_OBJECT}]"
_CLOSED_OBJECT = rf"\{{(?:{_TEXT}:{_ANY}(?:,{_TEXT}:{_ANY})*+)?+\}}"
_CLOSED_ARRAY = rf"\[(?:{_ANY}(?:,{_ANY})*+)?+\]"


#: What Spark's JSON parser would otherwise accept beyond the grammar, or refuse for its size.
_STRICT = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "refused",
    "maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1),
}
#: The parser refuses names above 50,000 characters, whatever its settings.
_LONG_STRING = r'"[^"]{50000}'


def json_kind(c: Column | str) -> Column:
    """``object`` or ``other`` when the text is exactly one JSON value, else NULL.

    A leading byte-order mark is ignored. The parser settles nearly all texts in one pass each for
    the value's form and for what follows it. The rest, such as very deep nesting, is judged by the
    grammar, which takes many passes.
    """
    text = strip_bom(c)
    member = F.concat(F.lit('{"k":'), text, F.lit("}"))
    refused = F.from_json(member, "k_ string, refused string", _STRICT)["refused"].isNotNull()
    kind = F.when(F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{")), "object").otherwise("other")
    may_hold_long_name = F.regexp_like(F.regexp_replace(text, r"\\.", "__"), F.lit(_LONG_STRING))
    return (
        F.when(refused, F.when(may_hold_long_name, _kind_by_grammar(text)))
        .when(single_value(text), kind).otherwise(_kind_by_grammar(text))
    )


def _kind_by_grammar(text: Column) -> Column:
    """The kind of a text by the rules of RFC 8259 alone.

    Strings, numbers and names each become one mark, then white space goes, and arrays and objects
    without inner ones become marks until one mark is left.
    """
    close = lambda t: F.regexp_replace(F.regexp_replace(t, _CLOSED_OBJECT, _OBJECT), _CLOSED_ARRAY, _VALUE)
    opened = lambda t: F.sequence(F.lit(0), F.length(F.regexp_replace(t, r"[^\[{]++", "")))
    last = lambda marks: F.aggregate(opened(marks), marks, lambda t, _: F.when(F.length(t) == 1, t).otherwise(close(t)))
    marks = F.regexp_replace(F.regexp_replace(text, _STRING, _TEXT), _NUMBER_OR_NAME, _VALUE)
    marks = F.regexp_replace(marks, r"[ \t\r\n]++", "")
    left = F.transform(F.array(marks), last)[0]  # as an argument the marks are made once
    kind = F.when(left == _OBJECT, "object").when(left.isin(_TEXT, _VALUE), "other")
    return F.when(~F.regexp_like(text, F.lit("[\x00-\x08\x0b\x0c\x0e-\x1f]")), kind)


def is_json(text: Column | str, parsed: Column | str) -> Column:
    """True when the text is exactly one JSON value; ``parsed`` is its :func:`parse_json`.

    What Spark parses is JSON. What it refuses, such as very deep nesting, is judged by the grammar.
    """
    return _col(parsed).isNotNull() | json_kind(text).isNotNull()


def json_number_text(text: Column | str, parsed: Column | str, name: str) -> Column:
    """The digits of a top-level number as they stand in the text, such as ``1.50``; NULL where it is no number.

    Where inner objects use the name too, the last of those with an equal value counts.
    """
    value = F.try_variant_get(_col(parsed), f"$.{name}", "variant")
    found = F.regexp_extract_all(_col(text), F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    number = F.try_variant_get(value, "$", "double")
    same = F.filter(found, lambda digits: digits.try_cast("double") == number)
    return F.when(F.to_json(value).rlike("^-?[0-9]"), F.try_element_at(same, F.lit(-1)))


def single_value(text: Column) -> Column:
    """True when nothing but whitespace follows the first JSON value of ``text``.

    Spark's JSON functions stop after the first value and ignore what trails it. Wrapped as
    ``[text]`` the text must form exactly one element, and wrapped as ``{"k": text}`` exactly
    one member: trailing content that closes the array wrapper early (``]``) breaks the object
    wrapper, one that closes the object wrapper (``}``) breaks the array wrapper, and a comma
    adds a second element or member.
    """
    as_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))))
    return (as_element == 1) & (as_member == 1)


def parse_json(c: Column | str) -> Column:
    """Strictly parse JSON text to a VARIANT; invalid or empty text gives NULL, JSON null a variant null.

    Text with anything but whitespace after its first value is invalid. Objects that repeat a
    name need ``session.accept_repeated_names``.
    """
    text = strip_bom(c)
    return F.when(single_value(text), F.try_parse_json(text))


def json_keys(c: Column | str) -> Column:
    """Top-level keys of a JSON object text, keys with null values included; NULL for non-objects."""
    return F.json_object_keys(strip_bom(c))


def variant_keys(c: Column) -> Column:
    """Names of an object held as a VARIANT, each once; NULL for any other value."""
    return F.map_keys(F.try_variant_get(c, "$", "map<string, variant>"))


def object_keys(text: Column | str, parsed: Column | str) -> Column:
    """:func:`json_keys` of a text, taken from its :func:`parse_json` where there is one."""
    return F.when(_col(parsed).isNull(), json_keys(text)).otherwise(variant_keys(_col(parsed)))


def is_json_object(text: Column | str, parsed: Column | str) -> Column:
    """True when ``text`` parses strictly and holds an object."""
    return _col(parsed).isNotNull() & json_keys(text).isNotNull()


def json_field_text(variant: Column | str, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, numbers as their digits, objects as JSON."""
    return F.try_variant_get(_col(variant), path, "string")


def json_fields(variant: Column | str, schema: str) -> Column:
    """Many fields at once, as a struct of ``schema``; string fields hold what :func:`json_field_text` gives.

    The object is walked once, where every single field would search it from its start.
    """
    return F.try_variant_get(_col(variant), "$", f"struct<{schema}>")


def ordered_fingerprint(ids: Column | str) -> Column:
    """Lower-case hex SHA-256 of ids in order joined by U+0000; NULL ids enter as ``None``."""
    return F.sha2(F.array_join(_col(ids), NUL, MISSING_ID), 256)


def source_basename(path: Column | str) -> Column:
    """Last path segment with percent-escapes decoded (a literal ``+`` is kept)."""
    last = F.regexp_extract(_col(path), r"([^/]+)$", 1)
    return F.try_url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))
