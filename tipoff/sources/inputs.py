"""Read input tables from Parquet or CSV with headers and validate them against their schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tipoff.operators.ordering import ORDINAL, number_rows
from tipoff.schemas import INPUT_SCHEMAS, ROW_NO
from tipoff.sources.folders import Folder, escape_glob
from tipoff.sources.scratch import materialize

# Accepted formats for integer and double values in CSV files.
_INTEGER_PATTERN = r"\A[-+]?\d+\z"
_DOUBLE_PATTERN = (
    r"(?i)\A(?:[-+]?(?:(?:\d++[.]?\d*|[.]\d+)(?:e[-+]?\d+)?|inf|infinity)|nan)\z"
)
_SOURCE_POSITION_COLUMNS = ("_file", "_split", "_read_order")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, falling back to ``<table>.csv``. Each may be a file or a folder.

    ``game_lines.csv`` is read as raw text, with one row per line.
    """
    folder = Folder(spark, str(data_dir))
    schema = INPUT_SCHEMAS[table]
    parquet = folder / f"{table}.parquet"
    csv = folder / f"{table}.csv"
    if parquet.exists():
        return conform_to_schema(spark.read.parquet(parquet.path), schema, table)
    if not csv.exists():
        raise FileNotFoundError(f"Neither {parquet.path} nor {csv.path} exists")
    if table == "game_lines":
        return read_text_lines(spark, csv.path)
    return read_csv_with_header(spark, csv.path, schema)


def read_input_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<table>.parquet``, either a single file or a folder monitored for new files."""
    source = Folder(spark, str(data_dir)) / f"{table}.parquet"
    schema = INPUT_SCHEMAS[table]
    if source.is_file() or source.glob("[!_.]*"):
        conform_to_schema(spark.read.parquet(source.path), schema, table)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.is_file():
        # The streaming file source accepts a folder or a glob pattern, but not a plain file path.
        return reader.parquet(f"{escape_glob(str(data_dir))}/{{{table}.parquet}}")
    return reader.parquet(source.path)


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate and cast ``df`` to ``schema`` by name, ignoring case and dropping extra columns."""
    _require_columns(df.columns, schema.names, source)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    for field in schema:
        if not _is_compatible_type(actual_types[field.name], field.dataType):
            raise SchemaError(
                f"{source}: column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def read_csv_with_header(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read CSV files, matching each file's columns by name and failing on any malformed value.

    Only empty values are null. If the schema has ``row_no`` and any file lacks it, rows are
    numbered in file order. The result is materialized eagerly, so that predicate pushdown and
    column pruning cannot skip a malformed value, and the text is parsed only once.
    """
    files_by_header = defaultdict(list)
    for file in map(unquote, spark.read.text(path).inputFiles()):
        if header := Folder(spark, file).first_line():
            files_by_header[header].append(file)
    if not files_by_header:
        raise SchemaError(f"{path}: no header")
    parts = [_read_cells(spark, files, schema) for files in files_by_header.values()]
    if ROW_NO in schema.names and not all(ROW_NO in part.columns for part in parts):
        unnumbered = reduce(DataFrame.union, (part.drop(ROW_NO) for part in parts))
        parts = [number_rows(unnumbered, _SOURCE_POSITION_COLUMNS, name=ROW_NO)]
    raw_df = reduce(DataFrame.union, parts)
    return materialize(raw_df.select(*(_cast_or_fail(field, path) for field in schema)))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw exports as ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    raw_df = _with_source_position(spark.read.text(path, lineSep="\n"))
    lines = number_rows(
        raw_df, _SOURCE_POSITION_COLUMNS[1:], within=_SOURCE_POSITION_COLUMNS[:1]
    )
    return lines.select(
        F.col("_file").alias("file_name"),
        (F.col(ORDINAL) + 1).alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _read_cells(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the schema's columns as strings from files that share a header."""
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    raw_df = reader.csv(list(map(escape_glob, files)))
    _require_columns([*raw_df.columns, ROW_NO], schema.names, files[0])
    available_columns = [
        name for name in schema.names if name in map(str.lower, raw_df.columns)
    ]
    return _with_source_position(raw_df).select(
        *available_columns, *_SOURCE_POSITION_COLUMNS
    )


def _with_source_position(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_read_order"),
    )


def _require_columns(
    actual: Iterable[str], expected: Iterable[str], source: str
) -> None:
    available_columns = {name.lower() for name in actual}
    missing_columns = [name for name in expected if name not in available_columns]
    if missing_columns:
        raise SchemaError(f"{source}: absent columns {', '.join(missing_columns)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DoubleType):
        return isinstance(actual, NumericType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual == expected


def _cast_or_fail(field: StructField, source: str) -> Column:
    raw_value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value.alias(field.name)
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, NumericType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(field.dataType, IntegralType)
            else _DOUBLE_PATTERN
        )
        value = F.when(F.trim(raw_value).rlike(pattern), value)
    error_message = F.concat(
        F.lit(f"{source}: bad value in column {field.name}: "), raw_value
    )
    is_malformed = raw_value.isNotNull() & value.isNull()
    return (
        F.when(is_malformed, F.raise_error(error_message))
        .otherwise(value)
        .alias(field.name)
    )
