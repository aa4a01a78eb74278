"""Conversions of loosely typed text to numbers and dates, as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"

# A number: optional sign, ASCII digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A zero written with any exponent, such as 0E100: the exact-decimal cast
# counts the exponent as integer digits and overflows, so zero is matched apart.
ZERO_PATTERN = r"^[+-]?0+(\.0+)?([eE][+-]?[0-9]+)?\z"

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Exact decimal used on the way from text to a whole number: 20 integer digits
# cover every bigint, 18 fraction digits keep rounding exact.
_EXACT = "decimal(38,18)"


def trim_ascii(col: Column) -> Column:
    return F.regexp_replace(col, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\\z", "")


def is_number_text(col: Column) -> Column:
    """True when the text, trimmed of ASCII white space, is a plain number."""
    return trim_ascii(col).rlike(NUMBER_PATTERN)


def text_to_long(col: Column) -> Column:
    """Numeric text rounded half away from zero; NULL for anything else.

    Also NULL when the value does not fit a bigint.
    """
    trimmed = trim_ascii(col)
    # Digits past the 18th of a fraction are cut, not rounded, so that only the last step rounds.
    exact = F.regexp_replace(trimmed, r"(\.[0-9]{18})[0-9]+\z", "$1").try_cast(_EXACT)
    return F.when(trimmed.rlike(ZERO_PATTERN), F.lit(0).cast("bigint")).when(
        trimmed.rlike(NUMBER_PATTERN), F.round(exact, 0).try_cast("bigint")
    )


def iso_text_to_date(col: Column) -> Column:
    """YYYY-MM-DD text of a real calendar date; NULL for anything else."""
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def month_start(date_col: Column) -> Column:
    """First day of the date's month; NULL for a NULL date."""
    return F.trunc(date_col, "month")


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The reporting date as a Column: a given date, or today when None."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def as_of_timestamp(now: str | dt.datetime | None) -> Column:
    """A wall-clock instant without zone: a given one, or the current one."""
    if now is None:
        return F.localtimestamp()
    value = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(now)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
