"""Delimited text files that the delimited reader reads back by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def to_delimited(df: DataFrame, columns: Sequence[str] | None = None, sep: str = "\t") -> DataFrame:
    """One text column per row: cells joined by ``sep``, null as an empty cell.

    Doubles are written with Spark's shortest round-trip text, so reading them
    back gives the same values.
    """
    return df.select(_line(list(columns or df.columns), sep).alias("value"))


def _line(cols: Sequence[str], sep: str):
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def guarded(df: DataFrame, columns: Sequence[str] | None = None, sep: str = "\t") -> DataFrame:
    """:func:`to_delimited`, failing the write when a value holds the
    delimiter or a line break (which would shift cells or split rows when
    read back).  The check runs inside the write's own tasks, so it costs no
    extra pass over the data; a failed job commits no files."""
    cols = list(columns or df.columns)
    bad = F.lit(False)
    for c in cols:
        t = F.col(c).cast("string")
        bad = bad | F.coalesce(t.contains(sep) | t.contains("\n") | t.contains("\r"), F.lit(False))
    line = _line(cols, sep)
    return df.select(
        F.when(bad, F.raise_error(F.lit("a value holds the delimiter or a line break"))).otherwise(line).alias("value")
    )


def write_delimited(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                    sep: str = "\t", mode: str = "error", check: bool = True) -> None:
    """Write rows as delimited text files under ``path``.

    The write fails when the target exists unless ``mode`` is ``overwrite``
    or ``append``.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    out = guarded(df, columns, sep) if check else to_delimited(df, columns, sep)
    out.write.mode(mode).text(path)
