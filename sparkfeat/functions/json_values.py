"""Reading loosely typed JSON fields with Spark's JSON parser.

Bodies are parsed once into ``map<string,string>``: a JSON number keeps its text, a JSON string its
content, and a nested value its JSON text. Fields are then tested and cast one by one, so a bad field
yields a reason instead of losing the whole record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT = "map<string,string>"

DECIMAL_TEXT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
"""A decimal number, optionally signed, with an optional exponent, with surrounding white space allowed."""

WHOLE_TEXT = r"^\s*([+-]?\d+)\s*$"
"""A whole number, optionally signed, with surrounding white space allowed."""

WALL_CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
"""Timestamps travel as ``yyyy-MM-dd HH:mm:ss`` text."""


def parse_object(text: Column) -> Column:
    """The JSON object in ``text`` as ``map<string,string>``; null when ``text`` is not exactly one JSON object.

    Spark ignores what follows the first JSON value. The text is therefore read as the first element of an array whose
    second element holds the text's own digest: only a whole object leaves both elements in place.
    """
    digest = F.md5(text)
    framed = F.concat(F.lit("["), text, F.lit(',{"'), digest, F.lit('":""}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.array(F.from_json(framed, f"array<{JSON_OBJECT}>", strict))
    whole = F.filter(both, lambda x: (F.size(x) == 2) & F.map_contains_key(x[1], digest))
    return F.try_element_at(whole, F.lit(1))[0]


def field(obj: Column, name: str) -> Column:
    return F.try_element_at(obj, F.lit(name))


def number_text(value: Column) -> Column:
    """The trimmed decimal text in ``value``, or null when it is not a decimal number."""
    return F.when(value.rlike(DECIMAL_TEXT), F.regexp_extract(value, DECIMAL_TEXT, 1))


def as_double(value: Column) -> Column:
    """A finite double from a JSON number or numeric string; null otherwise."""
    d = number_text(value).try_cast("double")
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def as_whole(value: Column, type_name: str = "long") -> Column:
    """A whole number of ``type_name`` from a JSON number or numeric string; null otherwise or on overflow.

    ``42.0`` and ``1e1`` are whole numbers too.
    """
    exact = F.when(value.rlike(WHOLE_TEXT), F.regexp_extract(value, WHOLE_TEXT, 1)).try_cast(type_name)
    other = number_text(value).try_cast("decimal(38,18)")
    return F.coalesce(exact, F.when(other == F.floor(other), other.try_cast("decimal(20,0)")).try_cast(type_name))
