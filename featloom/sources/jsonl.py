"""JSON lines with a fixed schema and a malformed flag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.functions.json import json_fields, leaf


def read_json_lines(lines: DataFrame, paths: Mapping[str, object], line_col: str = "line",
                    names: Mapping[str, str] | None = None) -> DataFrame:
    """Parse each line once against the schema of ``paths``.

    Returns one column per path (named by ``names`` or the last path step)
    plus ``malformed``: true when the line is not a complete JSON object, in
    which case every other column is null so bad lines can be kept apart.
    """
    names = dict(names or {})
    parsed = lines.select(json_fields(line_col, paths).alias("_j"))
    cols = [leaf("_j", p).alias(names.get(p, p.split(".")[-1])) for p in paths]
    return parsed.select(*cols, F.col("_j").isNull().alias("malformed"))
