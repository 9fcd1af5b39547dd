"""Typing of raw text values.

Raw CSV and JSON values arrive as text: ``7``, ``7.0``, ``nan``, ``12.5_bad``,
an empty cell.  Every parser here is a built-in Spark expression (no Python
UDF), returns NULL for anything it does not accept and never raises, so ANSI
mode can stay on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific number text, optional sign, optional edge spaces.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A calendar day written exactly as yyyy-MM-dd.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Wide exact decimal used as the common intermediate of numeric parsing.
_WIDE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """Exact decimal value of number text, or NULL (``nan``, junk, empty)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(_WIDE))


def integer_text(c: Column | str) -> Column:
    """Integer of integral number text: ``7`` and ``7.0`` give 7; ``7.5``,
    ``nan``, junk, empty and out-of-range values give NULL."""
    d = number_text(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def money_text(c: Column | str, scale: int = 2) -> Column:
    """Decimal(18, scale) of number text, rounded half up; junk is NULL."""
    return number_text(c).try_cast(f"decimal(18,{scale})")


def double_text(c: Column | str) -> Column:
    """Finite double of number text; ``nan``, infinities and junk are NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def day_text(c: Column | str) -> Column:
    """Calendar day from the text before the first space, if that text is a
    valid ``yyyy-MM-dd`` date (impossible dates such as 2024-02-30 are NULL)."""
    head = F.substring_index(_col(c), " ", 1)
    return F.when(head.rlike(DAY_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def valid_day(c: Column | str) -> Column:
    """True when the text is exactly a valid ``yyyy-MM-dd`` date."""
    c = _col(c)
    return F.coalesce(
        c.rlike(DAY_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False))
