"""Strict parsers for typed fields of delimited lines.

Each returns null when the text is not exactly in the expected form, so a
caller validates with ``isNotNull()`` and never raises on bad input. The
patterns are checked first with a regular expression because Spark's casts
are lenient (they accept surrounding spaces, a plus sign and so on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a last line terminator
INT_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text) -> Column:
    """An optional '-' then digits, within the signed 32-bit range; else null."""
    text = _col(text)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def strict_long(text) -> Column:
    """An optional '-' then digits, within the signed 64-bit range; else null."""
    text = _col(text)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def strict_date(text) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar date; else null."""
    text = _col(text)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_utc_datetime(text) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` naming a real UTC time; else null.

    The text is read as UTC whatever the session's zone: an explicit ``Z``
    offset is appended before parsing.
    """
    text = _col(text)
    return F.when(text.rlike(DATETIME_PATTERN),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds (negative before 1970) as a UTC instant."""
    return F.timestamp_millis(_col(ms))
