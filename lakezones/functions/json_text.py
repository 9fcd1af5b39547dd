"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false"}


def sole_json_value(text: Column) -> Column:
    """The JSON value that ``text`` consists of, as text; NULL if it is anything else or more.

    Spark's reader stops after the first value, so the text is read as the
    only element of an array, where anything after the value is an error or a
    second element.  A text that closes that array itself and opens another
    fails as a field of an object."""
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT)["v"]
    return F.when((F.size(elements) == 1) & (~text.rlike(r"\]\s*\[") | field.isNotNull()), elements[0])
