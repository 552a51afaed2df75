"""Missing-value fills.

Statistics follow a fit/transform split, like ``pyspark.ml.feature.Imputer``:
one distributed aggregation computes the fill values (a handful of scalars),
and the fill itself is a narrow projection with the values as literals, so it
adds no join and no shuffle to the data path.  Unlike ``Imputer`` the median is
exact and interpolated (1, 2, 4, 9 give 3) and computed without gathering a
column into one buffer (see :func:`featloom.operators.ordered.exact_median`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.functions.cells import nan_to_null
from featloom.operators.filters import condition
from featloom.operators.ordered import exact_median

# The constant the blank-cell fill writes when none is given.
BLANK_FILL = "4"


def fill_constant(df: DataFrame, columns: Mapping[str, float]) -> DataFrame:
    """Replace null or NaN values of each column by its constant."""
    out = df
    for c, v in columns.items():
        out = out.withColumn(c, F.coalesce(nan_to_null(c), F.lit(v)))
    return out


def fill_blank_cells(cells, value: str = BLANK_FILL) -> Column:
    """Replace every empty cell of an array of cells by ``value``."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.transform(c, lambda x: F.when(x == "", F.lit(value)).otherwise(x))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of the present (non-null, non-NaN) values of each column."""
    row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of the present values of each column."""
    stacked = _stack(df, columns)
    rows = exact_median(stacked, "value", ["column_name"]).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def column_medians_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> dict:
    """Approximate median of each column: a present value whose rank lies
    within ``n / accuracy`` of the middle rank."""
    row = df.agg(
        *[F.percentile_approx(nan_to_null(c), 0.5, accuracy).alias(c) for c in columns]
    ).first()
    return {c: row[c] for c in columns}


def _stack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), nan_to_null(c).cast("double").alias("value"))
          for c in columns]
    )
    return df.select(F.inline(pairs))


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null or NaN values by the column's mean of present values."""
    return _apply(df, column_means(df, columns))


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null or NaN values by the column's exact median."""
    return _apply(df, column_medians(df, columns))


def fill_median_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Replace null or NaN values by an approximate median, for columns too
    large for an exact one."""
    return _apply(df, column_medians_approx(df, columns, accuracy))


def _apply(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    cols = {}
    for c, v in values.items():
        present = nan_to_null(c)
        cols[c] = present if v is None else F.coalesce(present, F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(cols)


@dataclass
class FieldRule:
    """How one field is cleaned: an optional filter rule and an optional fill.

    ``fill`` is ``"mean"``, ``"median"``, ``"median_approx"``, a constant, or
    None.  ``rule`` uses the forms of :func:`featloom.operators.filters.condition`.
    """

    name: str
    rule: object = None
    fill: object = None


def pretreat(df: DataFrame, fields: Sequence[FieldRule]) -> DataFrame:
    """For each field: filter, then fill.

    A present value failing its field's filter drops the row.  A missing
    (null or NaN) value passes when its field has a fill and is then filled.
    Each statistic is computed over the present values that pass *that
    field's own* filter, over the whole input, so one field's filter never
    changes another field's mean or median.
    """
    stats: dict[str, object] = {}
    by_kind: dict[str, list[FieldRule]] = {}
    for f in fields:
        if isinstance(f.fill, str):
            by_kind.setdefault(f.fill, []).append(f)
        elif f.fill is not None:
            stats[f.name] = f.fill

    def own(f: FieldRule) -> Column:
        v = nan_to_null(f.name)
        if f.rule is None:
            return v
        return F.when(F.coalesce(condition(f.rule), F.lit(False)), v)

    if by_kind.get("mean"):
        row = df.agg(*[F.avg(own(f)).alias(f.name) for f in by_kind["mean"]]).first()
        stats.update({f.name: row[f.name] for f in by_kind["mean"]})
    if by_kind.get("median_approx"):
        row = df.agg(
            *[F.percentile_approx(own(f), 0.5, 10000).alias(f.name) for f in by_kind["median_approx"]]
        ).first()
        stats.update({f.name: row[f.name] for f in by_kind["median_approx"]})
    if by_kind.get("median"):
        meds = by_kind["median"]
        pairs = F.array(
            *[F.struct(F.lit(f.name).alias("column_name"), own(f).cast("double").alias("value"))
              for f in meds]
        )
        rows = exact_median(df.select(F.inline(pairs)), "value", ["column_name"]).collect()
        found = {r["column_name"]: r["median"] for r in rows}
        stats.update({f.name: found.get(f.name) for f in meds})
    unknown = set(by_kind) - {"mean", "median", "median_approx"}
    if unknown:
        raise ValueError(f"unknown fill kinds {sorted(unknown)}")

    keep = F.lit(True)
    for f in fields:
        if f.rule is None:
            continue
        present = nan_to_null(f.name).isNotNull()
        passes = F.coalesce(condition(f.rule), F.lit(False))
        if f.fill is None:
            keep = keep & present & passes
        else:
            keep = keep & (~present | passes)
    return _apply(df.where(keep), {f.name: stats.get(f.name) for f in fields if f.fill is not None})
