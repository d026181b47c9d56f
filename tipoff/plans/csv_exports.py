"""Parse the raw lines of CSV game exports into typed rows.

Each file has its own header, which may vary in column order and case or include extra columns. Each
header is parsed once and joined to its data lines, so a large file can be parsed in parallel.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.csv_text import (
    ascii_lower,
    parse_number,
    split_cells,
    strip_byte_order_mark,
    strip_line_end,
)
from tipoff.functions.missing import is_complete
from tipoff.operators.joins import lookup_join
from tipoff.schemas import DOUBLE, GAME_COLUMNS, GAME_SCHEMA, STRING
from tipoff.sources.inputs import read_input
from tipoff.sources.outputs import StoredTable
from tipoff.sources.scratch import materialize, output_folder

LINE_KEY = ("file_name", "line_no")
NUMERIC_COLUMNS = {
    field.name: field.dataType for field in GAME_SCHEMA if field.dataType != STRING
}
BAD_HEADER, BAD_SHAPE, BAD_NUMBER = REASONS = ("bad_header", "bad_shape", "bad_number")


class NumericParseError(ValueError):
    """Raised in strict mode when a numeric cell is neither empty nor a plain decimal number."""


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into ``header_ok``, ``width`` and column indices (``places``)."""
    header = strip_byte_order_mark(strip_line_end(F.min_by("line_text", "line_no")))
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        split_cells(ascii_lower(header)).alias("names"),
    )
    header_names = F.col("names")
    expected_names = F.lit(list(GAME_COLUMNS))
    matched_names = F.filter(
        header_names, lambda name: F.array_contains(expected_names, name)
    )
    return first_lines.select(
        "file_name",
        "header_line_no",
        F.sort_array(matched_names)
        .eqNullSafe(F.sort_array(expected_names))
        .alias("header_ok"),
        F.array_size(header_names).alias("width"),
        F.transform(
            expected_names, lambda name: F.array_position(header_names, name) - 1
        ).alias("places"),
    )


def parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each data line into string game columns, with a rejection ``reason`` if invalid."""
    data_lines = (
        lookup_join(lines, headers, ["file_name"])
        .filter(
            (F.col("line_no") > F.col("header_line_no"))
            & ~F.col("line_text").isin("", "\r")
        )
        .withColumn("text", strip_line_end(F.col("line_text")))
        .withColumn("cells", split_cells(F.col("text")))
    )
    matches_header_width = F.array_size("cells").eqNullSafe(F.col("width"))
    reason = F.when(~F.col("header_ok"), BAD_HEADER).when(
        ~matches_header_width, BAD_SHAPE
    )
    cell_exprs = (
        f"nullif(get(cells, int(places[{index}])), '') AS {name}"
        for index, name in enumerate(GAME_COLUMNS)
    )
    return data_lines.withColumn("reason", reason).selectExpr(
        *LINE_KEY, "line_text", "reason", *cell_exprs
    )


def cast_cells(parsed_lines: DataFrame) -> DataFrame:
    """Cast ``parse_data_lines`` output to the game schema; accepted rows have a null ``reason``."""
    cast_df = parsed_lines.withColumns(
        {
            f"_{name}": parse_number(F.col(name), data_type)
            for name, data_type in NUMERIC_COLUMNS.items()
        }
    )
    cast_failures = (
        F.expr(f"{name} IS NOT NULL AND _{name} IS NULL") for name in NUMERIC_COLUMNS
    )
    reason = F.coalesce("reason", F.when(reduce(or_, cast_failures), BAD_NUMBER))
    value_exprs = (
        f"_{name} AS {name}" if name in NUMERIC_COLUMNS else name
        for name in GAME_COLUMNS
    )
    return cast_df.withColumn("reason", reason).selectExpr(
        *LINE_KEY, "line_text", "reason", *value_exprs
    )


def ingest_game_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lines matching the schema to ``ingested_games`` and the rest to ``rejected_lines``."""
    lines = read_input(spark, data_dir, "game_lines")
    typed = materialize(cast_cells(parse_data_lines(lines, parse_headers(lines))))
    accepted = typed.filter("reason IS NULL").select(*LINE_KEY, *GAME_COLUMNS)
    rejected = typed.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line_text"
    )
    output_path = output_folder(spark, output_dir)
    StoredTable(output_path / "rejected_lines").replace(rejected)
    return StoredTable(output_path / "ingested_games").replace(accepted)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's accepted and incomplete lines, and its rejected lines by reason."""
    lines = read_input(spark, data_dir, "game_lines")
    headers = materialize(parse_headers(lines))
    outcome_counts = (
        cast_cells(parse_data_lines(lines, headers))
        .groupBy("file_name", "reason", is_complete(GAME_SCHEMA).alias("complete"))
        .count()
    )
    is_accepted = F.col("reason").isNull()
    metric_conditions = {
        "data_lines": F.lit(True),
        **{reason: F.col("reason") == reason for reason in REASONS},
        "accepted": is_accepted,
        "incomplete": is_accepted & ~F.col("complete"),
    }
    file_counts = outcome_counts.groupBy("file_name").agg(
        *(
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    return (
        headers.select("file_name", "header_ok")
        .join(file_counts, "file_name", "left")
        .fillna(0)
    )


def cast_all_double(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each well-formed line's numeric cells to double and list the columns that fail to parse.

    With ``strict``, raise ``NumericParseError`` for the first invalid cell instead.
    """
    lines = read_input(spark, data_dir, "game_lines")
    numbers = F.array(*(parse_number(F.col(name), DOUBLE) for name in NUMERIC_COLUMNS))
    bad_column_exprs = (
        F.when(F.expr(f"{name} IS NOT NULL AND numbers[{index}] IS NULL"), name)
        for index, name in enumerate(NUMERIC_COLUMNS)
    )
    converted = (
        parse_data_lines(lines, parse_headers(lines))
        .filter("reason IS NULL")
        .withColumn("numbers", numbers)
        .select(
            *LINE_KEY,
            "numbers",
            F.array_compact(F.array(*bad_column_exprs)).alias("bad_columns"),
        )
    )
    if strict:
        bad_row = converted.filter(F.size("bad_columns") > 0).orderBy(*LINE_KEY).first()
        if bad_row:
            raise NumericParseError(
                f"{bad_row.file_name}, line {bad_row.line_no}: column {bad_row.bad_columns[0]} is not a number"
            )
    return converted
