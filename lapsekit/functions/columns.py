"""Scalar column functions.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_id(c: Column | str) -> Column:
    """True for a usable user id: not NULL, has a non-white-space character,
    and is not exactly the text 'null'. Ids are not trimmed and compare
    case-sensitively, so 'NULL' and 'u1 ' are valid."""
    c = _col(c)
    # All white space sorts before '!', so only ids that start with some need the pattern.
    return c.isNotNull() & ((c >= F.lit("!")) | c.rlike(r"\S")) & (c != F.lit("null"))


def id_kind(c: Column | str) -> Column:
    """Classifies an id as 'null', 'blank', 'null_text' or 'valid'."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(~c.rlike(r"\S"), F.lit("blank"))
        .when(c == F.lit("null"), F.lit("null_text"))
        .otherwise(F.lit("valid"))
    )


def parse_day(c: Column | str) -> Column:
    """Date of a day or timestamp text: its first ten characters as a date."""
    return F.substring(_col(c), 1, 10).cast("date")


def event_hour(c: Column | str) -> Column:
    """Hour of an ISO-8601-like text: 'T' read as a space, the first 19
    characters parsed as a local time, fraction and zone ignored."""
    local = F.replace(F.substring(_col(c), 1, 19), F.lit("T"), F.lit(" "))
    return F.hour(local.cast("timestamp_ntz"))


def first_element(arr: Column | str) -> Column:
    """First element of an array; NULL for a NULL or empty array."""
    return F.try_element_at(_col(arr), F.lit(1))


def crc32_text(c: Column | str) -> Column:
    """Unsigned CRC-32 (as in zlib) of the UTF-8 bytes of a text."""
    return F.crc32(_col(c).cast("binary"))


def round_half_up(x: Column, digits: int) -> Column:
    """round(x * 10^d) / 10^d with halves away from zero.

    Rounding the scaled double (rather than the double itself) matches the
    decimal result other engines give, e.g. 201/400 -> 0.502.
    """
    scale = float(10 ** digits)
    return F.round(x * F.lit(scale)) / F.lit(scale)


def share(num: Column, den: Column, digits: int = 3) -> Column:
    """num / den as a double rounded to ``digits``; NULL when den is 0 or NULL."""
    return round_half_up(F.try_divide(num.cast("double"), den.cast("double")), digits)


def ratio_trend(short: Column, long: Column, centre: float = 0.5) -> Column:
    """round(short / long - centre, 3), 0 when the ratio is undefined."""
    ratio = F.try_divide(short.cast("double"), long.cast("double"))
    return F.coalesce(round_half_up(ratio - F.lit(centre), 3), F.lit(0.0))


def calendar_week(day: Column | str) -> Column:
    """Monday that starts the week of a date."""
    return F.trunc(_col(day), "week")


def cos_hour(h: Column | str) -> Column:
    """cos(pi * (h + 1) / 24) rounded to 2 decimals, halves to even."""
    return F.bround(F.cos(F.lit(math.pi) * (_col(h) + F.lit(1)) / F.lit(24.0)), 2)


def cos_month(m: Column | str) -> Column:
    """cos(pi * m / 12) rounded to 2 decimals, halves to even; NULL stays NULL."""
    return F.bround(F.cos(F.lit(math.pi) * _col(m) / F.lit(12.0)), 2)
