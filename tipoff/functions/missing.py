"""Predicates for missing values, defined as null, NaN or the empty string.

Strings such as ``NA``, ``null`` or a space are not treated as missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def is_complete(fields: Iterable[StructField]) -> Column:
    """Check that none of ``fields`` is missing. Never null; supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(_has_value(field) for field in fields))


def is_missing(field: StructField) -> Column:
    """Check whether the field's value is missing. Never null."""
    return F.expr(f"NOT ({_has_value(field)})")


def all_finite(columns: Iterable[str]) -> Column:
    """Check that none of the numeric ``columns`` is null, NaN or infinite. Never null."""
    checks = (
        f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('inf')"
        for name in columns
    )
    return F.expr(" AND ".join(checks))


def _has_value(field: StructField) -> str:
    name = f"`{field.name}`"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"{name} IS NOT NULL AND NOT isnan({name})"
    if isinstance(field.dataType, StringType):
        return f"{name} IS NOT NULL AND {name} != ''"
    return f"{name} IS NOT NULL"
