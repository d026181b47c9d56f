"""Spreadsheet date serials and the calendar features derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A serial counts days since 1899-12-30; the latest date that spreadsheets accept is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, LAST_SERIAL = 1, 2_958_465
# Weekdays are numbered from Monday = 0. Playoffs are assumed to run from April to June.
SATURDAY = 5
PLAYOFF_MONTHS = (4, 6)

CALENDAR_FEATURES = ("weekday", "weekend_game", "month_num", "playoff_game")


def serial_to_date(serial: Column) -> Column:
    """Convert a serial to a date, returning null if it is outside the valid range."""
    date = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial.cast("int"))
    return F.when(serial.between(FIRST_SERIAL, LAST_SERIAL), date)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return the ``CALENDAR_FEATURES`` as integer columns, all null when ``date`` is null."""
    weekday, month = F.weekday(date), F.month(date)
    return {
        "weekday": weekday,
        "weekend_game": (weekday >= SATURDAY).cast("int"),
        "month_num": month,
        "playoff_game": month.between(*PLAYOFF_MONTHS).cast("int"),
    }
