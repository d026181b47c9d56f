"""Comparing a job's rows with what DuckDB computes from the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet table of ``data_dir`` as a view.

    The tables go through Arrow: Parquet statistics ignore NaN, and DuckDB would trust them and
    skip ``isnan`` filters.
    """
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Names, types and rows must be equal, in any row order; doubles within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalars = [field for field in actual.schema if not pa.types.is_list(field.type)]
    scalars.sort(key=lambda field: pa.types.is_floating(field.type))
    order = [(field.name, "ascending") for field in scalars]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        ours, theirs = actual[name], expected[name]
        if pa.types.is_list(ours.type):
            assert pc.list_value_length(ours).equals(pc.list_value_length(theirs)), name
            ours = pc.list_flatten(ours)
            theirs = pc.list_flatten(theirs)
        assert ours.type == theirs.type, name
        assert ours.is_null().equals(theirs.is_null()), name
        if pa.types.is_floating(ours.type):
            np.testing.assert_allclose(
                ours, theirs, rtol=1e-12, atol=tolerance, err_msg=name
            )
        else:
            assert ours.equals(theirs), name


def assert_matches_sql(
    rows: DataFrame, sql: str, data_dir: str | Path, tolerance: float = 1e-9
) -> None:
    """``rows`` must be what ``sql`` gives on the tables of ``data_dir``."""
    assert_same_rows(rows.toArrow(), run_sql(sql, data_dir), tolerance)
