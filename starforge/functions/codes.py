"""Conversions of record codes, day numbers, dates and names.

Arrival records store codes as doubles (``582.0``), days as day numbers
counted from 1960-01-01 and dates as fixed-width text.  These helpers turn
them into the warehouse's types with built-in expressions only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the record files' day numbers.
SAS_EPOCH = _dt.date(1960, 1, 1)

# Day numbers outside this range cannot be a calendar date Spark can hold
# (years 1 to 9999), so they are treated as unreadable.
_MIN_DAY = (_dt.date(1, 1, 1) - SAS_EPOCH).days
_MAX_DAY = (_dt.date(9999, 12, 31) - SAS_EPOCH).days


# A decimal number with or without exponent; white space around it is ignored.
_NUMBER = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_nan(c: Column | str) -> Column:
    """The value, with NaN turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def whole_number_text(c: Column | str) -> Column:
    """A numeric code as whole-number text: ``582.0`` gives ``'582'``.

    The fraction is dropped (rounded toward zero); NULL and NaN give NULL.
    """
    return not_nan(c).try_cast("long").cast("string")


def text_number(c: Column | str) -> Column:
    """Decimal text as a double, else NULL.

    Unlike a plain cast this takes no type suffix (``12d``), ``NaN`` or ``Infinity`` for a number.
    """
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(_NUMBER)), c.try_cast("double"))


def truncate_long(c: Column | str) -> Column:
    """A double rounded toward zero as a 64-bit integer; NULL when unreadable."""
    return not_nan(c).try_cast("long")


def truncate_int(c: Column | str) -> Column:
    """A double rounded toward zero as a 32-bit integer; NULL when unreadable."""
    return not_nan(c).try_cast("int")


def sas_day_number(c: Column | str) -> Column:
    """A day number rounded down to a whole day, NULL when NaN or out of range."""
    c = not_nan(c)
    day = F.floor(c)
    return F.when((day >= _MIN_DAY) & (day <= _MAX_DAY), day.cast("int"))


def sas_date(c: Column | str) -> Column:
    """1960-01-01 plus the day number rounded down: 20545 gives 2016-04-01."""
    return F.date_add(F.lit(SAS_EPOCH), sas_day_number(c))


def strict_date(c: Column | str, pattern: str) -> Column:
    """Read eight-digit date text with ``pattern``; anything else gives NULL.

    ``'12319999'`` read as ``MMddyyyy`` is 9999-12-31, while ``'D/S'``,
    ``'02302016'`` (no such day) and ``'0611201'`` (seven digits) give NULL.
    """
    c = _col(c)
    return F.when(
        F.regexp_like(c, F.lit(r"\A[0-9]{8}\z")), F.try_to_date(c, pattern)
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int")
    )


def digits_only_long(c: Column | str) -> Column:
    """Text made only of digits as a 64-bit integer, else NULL (``XM01``)."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(r"\A[0-9]+\z")), c.try_cast("long"))


def region_suffix(c: Column | str) -> Column:
    """Everything after the first hyphen: ``GB-U-A`` gives ``U-A``.

    Text without a hyphen gives ``''``; NULL stays NULL.
    """
    return F.regexp_extract(_col(c), r"(?s)^[^-]*-(.*)$", 1)


def size_class(c: Column | str) -> Column:
    """The part before the first underscore: ``small_airport`` gives ``small``."""
    return F.substring_index(_col(c), "_", 1)


def first_token(c: Column | str, separator: str = " / ") -> Column:
    """The text up to the first ``separator``, trimmed: ``US / USA`` gives ``US``."""
    return F.trim(F.substring_index(_col(c), separator, 1))


def split_coordinate(c: Column | str, index: int) -> Column:
    """Part ``index`` (0-based) of ``'longitude, latitude'`` as a float.

    A missing or non-numeric part gives NULL.
    """
    parts = F.split(_col(c), ", ")
    return text_number(F.try_element_at(parts, F.lit(index + 1))).cast("float")


def normalize_name(c: Column | str) -> Column:
    """Upper case, trimmed, with runs of white space made one space."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
