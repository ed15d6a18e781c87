"""Column functions for delimited text, all JVM-side built-ins."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_all(line, sep: str) -> Column:
    """Split on a literal separator, keeping every field, trailing empties included."""
    return F.split(_col(line), re.escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """The ``index``-th (0-based) field of a split, or null when the line has fewer."""
    return F.get(parts, index)


def split_tokens(line, sep: str = " ") -> Column:
    """Split like ``String.split`` on a single literal character.

    Every occurrence of ``sep`` separates, so doubled separators give empty
    tokens between them, and empty tokens at the end are removed. An empty
    line gives one empty token; a line made only of separators gives none.
    Null stays null.
    """
    line = _col(line)
    esc = re.escape(sep)
    stripped = F.regexp_replace(line, f"(?:{esc})+\\z", "")
    return (F.when(line.isNull(), F.lit(None))
            .when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def upper_full(text) -> Column:
    """Locale-independent full Unicode upper case; one letter may become several."""
    return F.upper(_col(text))
