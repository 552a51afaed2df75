"""Delimited-line helpers.

A line is split at *every single* delimiter match: two adjacent delimiters give
an empty cell and trailing empty cells are kept.  Widening the delimiter to a
run (``\\s+``) would hide blank cells and shift every later field, so the
pattern is used exactly as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character (space, tab, line feed, vertical tab, form feed,
# carriage return): the default cell separator of the text exports.
WHITESPACE = r"\s"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Text such as NaN, Infinity, n/a or 1.5d
# does not match and so counts as missing.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# An optionally signed whole number.
INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_cells(line, pattern: str = WHITESPACE) -> Column:
    """Split a line into an array of cells, keeping empty and trailing cells."""
    return F.split(_col(line), pattern, -1)


def cell(cells, i: int) -> Column:
    """Cell ``i`` (zero-based) as text; null past the end of the line."""
    return F.get(_col(cells), F.lit(i))


def cell_text(cells, i: int) -> Column:
    """Cell ``i`` as text; null when empty or past the end of the line."""
    return F.nullif(cell(cells, i), F.lit(""))


def number(text) -> Column:
    """Parse text as a double; null unless it is a plain decimal number."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def cell_number(cells, i: int) -> Column:
    """Cell ``i`` as a double; null when empty, absent, non-numeric or NaN."""
    return number(cell(cells, i))


def nan_to_null(c) -> Column:
    """Replace NaN by null so that it counts as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
