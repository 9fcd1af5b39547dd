"""Python-literal dict text, as written by tools that print a dict.

``{'city': 'valmont', 'number': 12, 'lat': None}`` is JSON except for the
single quotes (which Spark's JSON reader accepts) and the ``None``, ``True``
and ``False`` constants, which are rewritten to JSON before parsing.
Everything stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare Python constant in value position: after ':' , ',' or '[' and before
# ',' , '}' or ']'.
_CONSTANT = r"([:,\[]\s*){name}(\s*[,}}\]])"


def literal_as_json(c: Column | str) -> Column:
    """Rewrite Python ``None``/``nan``/``True``/``False`` values to JSON."""
    text = F.col(c) if isinstance(c, str) else c
    for name, json in (("None", "null"), ("nan", "null"), ("True", "true"), ("False", "false")):
        text = F.regexp_replace(text, _CONSTANT.format(name=name), f"$1{json}$2")
    return text


def python_literal_struct(c: Column | str, schema: str) -> Column:
    """Parse Python-literal dict text into a struct; unparsable text gives a
    struct of NULLs.  Numbers may be read into string fields and typed later."""
    return F.from_json(literal_as_json(c), schema,
                       {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
