"""Zone-free time expressions.

Every day and instant in the lake is UTC.  The caller owns the session and
its ``spark.sql.session.timeZone``, so these expressions never depend on it:
text is parsed with an explicit ``+0000`` offset, days come from epoch
arithmetic, and UTC text is formatted from a UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoneless timestamp text as written by the sources.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Epoch milliseconds written as digits, optionally with a fraction of zeros.
EPOCH_MILLIS_TEXT = r"^[0-9]+(\.0*)?$"

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000
_SECONDS_PER_DAY = 86_400

# Days and milliseconds of the years 1 to 9999, which is what dates can hold.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp_text(c: Column | str) -> Column:
    """Instant of ``yyyy-MM-dd HH:mm:ss`` text read as UTC; other text NULL."""
    c = _col(c)
    return F.when(
        c.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")),
                           F.lit("yyyy-MM-dd HH:mm:ss Z")))


def epoch_millis_text(c: Column | str) -> Column:
    """Epoch milliseconds of digit text (``1704067200000`` or
    ``1704067200000.0``) as a bigint; other text, and instants after the year
    9999, NULL."""
    c = _col(c)
    ms = F.when(c.rlike(EPOCH_MILLIS_TEXT), F.substring_index(c, ".", 1).try_cast("bigint"))
    return F.when(ms < (_LAST_DAY + 1) * _MILLIS_PER_DAY, ms)


def _date_of_day(day: Column) -> Column:
    """Date of a day number since 1970; NULL outside the years 1 to 9999."""
    return F.when(day.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(day.try_cast("int")))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant."""
    return _date_of_day(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)))


def utc_day_of_millis(ms: Column | str) -> Column:
    """UTC calendar day of epoch milliseconds."""
    return _date_of_day(F.floor(_col(ms) / F.lit(_MILLIS_PER_DAY)))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an instant's UTC wall clock, worked out
    from its epoch seconds: no time zone, and so no summer time, has a part."""
    seconds = F.unix_seconds(_col(ts))
    of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    clock = F.format_string("%02d:%02d:%02d", F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60)
    return F.concat(_date_of_day(F.floor(seconds / F.lit(_SECONDS_PER_DAY))).cast("string"), F.lit(" "), clock)


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")
