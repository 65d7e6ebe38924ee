"""JSON-text helpers.

``get_json_object`` is lenient: it can pull a value out of a record that is cut off after that value.
Jobs that must ignore cut-off records therefore guard each extraction with ``try_parse_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parses(col) -> Column:
    """True when the text is one complete JSON value."""
    return F.try_parse_json(_c(col)).isNotNull()


def strict_path(col, path: str) -> Column:
    """Value at a JSON path as text, or null when the whole document does not parse."""
    return F.when(parses(col), F.get_json_object(_c(col), path))


def number_at(col, path: str, dtype: str = "double") -> Column:
    """Number at a path; a JSON string of digits counts as its number, other text gives null."""
    return strict_path(col, path).try_cast(dtype)


CORRUPT_RECORD = "_corrupt_record"


def left_over(line, fitted, schema: StructType) -> Column:
    """Values of a JSON record that ``fitted``, the record parsed with ``schema``, does not hold: name to text as landed.

    These are values of another type than their field and fields that the schema lacks.  A line that is no record is
    kept whole under ``_corrupt_record``.  Null if nothing is left over.
    """
    landed, record = F.from_json(_c(line), "map<string,string>"), _c(fitted)
    held = F.array_compact(F.array(*(F.when(record[name].isNotNull(), F.lit(name)) for name in schema.names)))
    # As elements of an array, both are worked out once for a record, not once for each of its values.
    rest = F.transform(F.array(F.struct(landed.alias("landed"), held.alias("held"))), lambda both: F.map_filter(
        both["landed"], lambda name, value: value.isNotNull() & ~F.array_contains(both["held"], name)))
    broken = F.create_map(F.lit(CORRUPT_RECORD), _c(line))
    return F.when(~parses(line) | landed.isNull(), broken).otherwise(F.get(F.filter(rest, lambda values: F.size(values) > 0), F.lit(0)))
