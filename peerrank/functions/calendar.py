"""Load-date parsing and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A YYYY-MM-DD date with white space allowed around it, captured once.
DATE_TEXT = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"


def parse_date(col: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date; anything else, or no such day, is null.

    A date column is passed through.
    """
    col = F.col(col) if isinstance(col, str) else col
    text = F.nullif(F.regexp_extract(col.cast("string"), DATE_TEXT, 1), F.lit(""))
    return F.try_to_date(text, "yyyy-MM-dd")


def calendar_columns(date: Column) -> dict[str, Column]:
    """day, weekday (Monday 0), ISO week and month start and end flags."""
    return {
        "day": F.dayofmonth(date),
        "weekday": F.weekday(date),
        "week": F.weekofyear(date),
        "is_month_start": (F.dayofmonth(date) == 1).cast("int"),
        "is_month_end": (date == F.last_day(date)).cast("int"),
    }
