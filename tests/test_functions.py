from datetime import date
from math import inf, nan

from pyspark.sql import functions as F

from tipoff.functions.calendar import calendar_columns, serial_to_date
from tipoff.functions.csv_text import parse_number, split_cells
from tipoff.functions.missing import all_finite, is_complete
from tipoff.schemas import DOUBLE, INT


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_calendar_columns_at_week_playoff_and_serial_date_boundaries(spark):
    expected = {
        60: (date(1900, 2, 28), 2, 0, 2, 0),
        43555: (date(2019, 3, 31), 6, 1, 3, 0),
        43556: (date(2019, 4, 1), 0, 0, 4, 1),
        43646: (date(2019, 6, 30), 6, 1, 6, 1),
        43647: (date(2019, 7, 1), 0, 0, 7, 0),
        43889: (date(2020, 2, 28), 4, 0, 2, 0),
        43890: (date(2020, 2, 29), 5, 1, 2, 0),
        2958465: (date(9999, 12, 31), 4, 0, 12, 0),
        **dict.fromkeys((0, 2958466, 2**31 - 1, None), (None,) * 5),
    }
    date_col = serial_to_date(F.col("value"))
    calendar_struct = F.struct(date_col, *calendar_columns(date_col).values())
    assert evaluate(spark, "int", expected, calendar_struct) == list(expected.values())


def test_only_null_nan_and_empty_string_are_missing(spark):
    string_rows = [(text, 0.0) for text in ("NA", "null", " ", "", None)]
    numeric_rows = [("a", number) for number in (inf, nan, None)]
    df = spark.createDataFrame(string_rows + numeric_rows, "text string, number double")
    complete_rows = df.filter(is_complete(df.schema)).collect()
    assert complete_rows == [("NA", 0.0), ("null", 0.0), (" ", 0.0), ("a", inf)]


def test_all_finite_never_returns_null(spark):
    values = [1.7e308, -0.0, inf, -inf, nan, None]
    assert (
        evaluate(spark, "double", values, all_finite(["value"]))
        == [True] * 2 + [False] * 4
    )


def test_split_cells_parses_quoted_fields_and_returns_null_for_malformed_quotes(spark):
    expected = {
        "a,,b ,": ["a", "", "b ", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        ',"""",': ["", '"', ""],
        **dict.fromkeys(('a"b', '"a', '"a"b', ' "a"', '"a""')),
    }
    fields = split_cells(F.col("value"))
    assert evaluate(spark, "string", expected, fields) == list(expected.values())


def test_parse_number_accepts_only_plain_decimal_notation_within_type_range(spark):
    expected = {
        "-12": (-12, -12.0),
        "1.50": (None, 1.5),
        "2147483648": (None, 2147483648.0),
        **dict.fromkeys(("1e3", " 1", "1\n", "+1", "1.", "NaN", "1d"), (None, None)),
    }
    parsed_struct = F.struct(
        parse_number(F.col("value"), INT), parse_number(F.col("value"), DOUBLE)
    )
    assert evaluate(spark, "string", expected, parsed_struct) == list(expected.values())
