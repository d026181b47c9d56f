"""Column expressions for strict CSV parsing.

Spark's CSV reader and casts are permissive: they accept stray quotes, padding, ``1e5`` and
``NaN``. These expressions return null instead, so a job can report the malformed line or cell.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:[.][0-9]++)?\z"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so Unicode case mapping cannot produce a column name."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, returning null if quotes do not enclose whole cells."""
    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_cells, _unquote)
    )


def parse_number(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, returning null unless it is a plain decimal within range."""
    pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
    return F.when(cell.rlike(pattern), cell.try_cast(data_type.simpleString()))


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
