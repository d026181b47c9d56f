"""Expressions for arrays of doubles, each built in a single JVM call."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def literal_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles from finite numbers.

    Iterating over the array in a higher-order function keeps generated code small. One
    expression per feature would exceed the JVM's method size limit for compilation.
    """
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")
