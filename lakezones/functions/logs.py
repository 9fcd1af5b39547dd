"""Fields of a server log line.

A line reads ``[yyyy-MM-dd HH:mm:ss] <event> [q="..."] user_id=<n>
response_time=<x>s``.  The landing step wraps each line as ``{date,
content}``; the cleanse step extracts the user and the latency from the
content with the two patterns below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakezones.functions.values import day_text, double_text, integer_text

# Latency in seconds: digits and dots followed by a literal "s" ("120ms" fails).
RESPONSE_TIME_PATTERN = r"response_time=([\d.]+)s"
# User id: digits and dots, unanchored ("7.0" is read, then typed to 7).
USER_ID_PATTERN = r"user_id=([\d.]+)"
# Bracketed timestamp at the start of a stripped line.
STAMPED_LINE_PATTERN = r"^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\]"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_date_text(line: Column | str) -> Column:
    """The wrapped ``date``: first space-separated token minus its first
    character (``[2024-01-05 ...`` gives ``2024-01-05``)."""
    return F.substring(F.substring_index(_col(line), " ", 1), 2, 1 << 30)


def line_content(line: Column | str) -> Column:
    """The wrapped ``content``: the line without edge white space."""
    return F.regexp_replace(_col(line), _EDGE_SPACE, "")


def _extract(content: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(content, pattern, 1), F.lit(""))


def response_time(content: Column | str) -> Column:
    """Seconds of the first ``response_time=<digits and dots>s``; else NULL."""
    return double_text(_extract(_col(content), RESPONSE_TIME_PATTERN))


def user_id(content: Column | str) -> Column:
    """Integer of the first ``user_id=<digits and dots>``; ``7.0`` is 7,
    ``7.5`` and a missing user are NULL."""
    return integer_text(_extract(_col(content), USER_ID_PATTERN))


def log_date(date_text: Column | str) -> Column:
    """Cleansed ``date``: the wrapped date text when a valid yyyy-MM-dd."""
    return day_text(date_text)


def stamped_at(content: Column | str) -> Column:
    """Instant (UTC) of a line whose stripped text starts with a valid
    ``[yyyy-MM-dd HH:mm:ss]``; NULL otherwise."""
    stamp = F.nullif(F.regexp_extract(_col(content), STAMPED_LINE_PATTERN, 1), F.lit(""))
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def stamped_day(content: Column | str) -> Column:
    """UTC day of :func:`stamped_at`."""
    stamp = F.nullif(F.regexp_extract(_col(content), STAMPED_LINE_PATTERN, 1), F.lit(""))
    return F.when(stamped_at(content).isNotNull(), day_text(stamp))


def stamped_event(content: Column | str) -> Column:
    """Event word after the bracketed timestamp (the third word, since the
    timestamp holds a space), however many spaces part them; NULL when absent."""
    return F.nullif(F.regexp_extract(_col(content), "^[^ ]+ [^ ]+ +([^ ]+)", 1), F.lit(""))
