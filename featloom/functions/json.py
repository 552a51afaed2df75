"""JSON extraction.

A JSON cell is parsed once and strictly with ``from_json`` against a schema
built from the dotted paths a job needs, instead of re-parsing the text per
path.  Leaves read as ``string`` keep a JSON string's content unchanged and a
number's JSON text (``30`` gives ``"30"``); absent paths, JSON null, a missing
or null parent and malformed JSON all give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, _parse_datatype_string

from featloom.functions.cells import DECIMAL, INTEGER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_type(t) -> DataType:
    return _parse_datatype_string(t) if isinstance(t, str) else t


def _schema(paths: dict[str, object]) -> StructType:
    tree: dict = {}
    for path, t in paths.items():
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
            if not isinstance(node, dict):
                raise ValueError(f"path {path!r} runs through a leaf")
        node[parts[-1]] = _as_type(t)

    def build(node: dict) -> StructType:
        return StructType(
            [StructField(k, build(v) if isinstance(v, dict) else v, True) for k, v in node.items()]
        )

    return build(tree)


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_fields(json_col, paths: dict[str, object]) -> Column:
    """Parse a JSON column once into a struct holding the given dotted paths;
    null unless the text is one complete, valid JSON object and nothing else.

    ``paths`` maps a dotted path to the Spark type of its leaf.  Read the
    result with :func:`leaf`.
    """
    # Alone, the text could be followed by anything.  In an array with an empty
    # object after it, anything before or behind it changes the array's size.
    inside = F.concat(F.lit("["), _col(json_col), F.lit(",{}]"))
    parsed = F.from_json(inside, ArrayType(_schema(paths)), _STRICT)
    return F.get(F.filter(F.array(parsed), lambda both: F.size(both) == 2), F.lit(0)).getItem(0)


def leaf(parsed, path: str) -> Column:
    """The value at a dotted path of a struct made by :func:`json_fields`."""
    c = _col(parsed)
    for p in path.split("."):
        c = c.getField(p)
    return c


def is_json_object(json_col) -> Column:
    """True when the text is a complete, valid JSON object."""
    return json_fields(json_col, {"_": "boolean"}).isNotNull()


def to_count(text) -> Column:
    """A JSON number or a string holding a whole number, as bigint; else null.

    Apply to a leaf read as ``string``.
    """
    t = _col(text)
    return F.when(F.trim(t).rlike(INTEGER), F.trim(t).try_cast("bigint"))


# A JSON number, or a JSON string that holds a whole number, as JSON text.
_COUNT = r'^(-?[0-9].*|" *[+-]?[0-9]+ *")$'


def is_count(variant) -> Column:
    """Whether a leaf read as ``variant`` is a JSON number or a string holding
    a whole number."""
    return F.coalesce(F.to_json(_col(variant)).rlike(_COUNT), F.lit(False))


def json_count(variant) -> Column:
    """A leaf read as ``variant`` as an exact decimal number where
    :func:`is_count` holds; else null."""
    text = F.to_json(_col(variant))
    return F.when(text.rlike(_COUNT), F.trim(F.translate(text, '"', "")).try_cast("decimal(28,6)"))


def count_at(json_col, path: str) -> Column:
    """The count at a dotted path, as of :func:`json_count`."""
    return json_count(leaf(json_fields(json_col, {path: "variant"}), path))


def to_whole(text) -> Column:
    """A number in any decimal notation, such as ``2``, ``2.0`` or ``2e0``, as
    bigint without its fraction; else null."""
    t = F.trim(_col(text))
    return F.coalesce(to_count(t), to_number(t).try_cast("bigint"))


def to_int_strict(text) -> Column:
    """Like :func:`to_count` but as int."""
    t = _col(text)
    return F.when(F.trim(t).rlike(INTEGER), F.trim(t).try_cast("int"))


def to_number(text) -> Column:
    """A decimal number held in text (leaf read as ``string``), as double."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))
