"""Column expressions shared by every operator."""

from featloom.functions.cells import cell, cell_number, cell_text, number, split_cells, nan_to_null
from featloom.functions.json import (
    is_json_object,
    json_fields,
    leaf,
    to_count,
    to_int_strict,
    to_number,
)
from featloom.functions.formula import linear_score, ratio, sigmoid

__all__ = [
    "cell",
    "cell_number",
    "cell_text",
    "is_json_object",
    "json_fields",
    "leaf",
    "linear_score",
    "nan_to_null",
    "number",
    "ratio",
    "sigmoid",
    "split_cells",
    "to_count",
    "to_int_strict",
    "to_number",
]
