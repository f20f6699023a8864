"""Parsing dates and deriving calendar fields. Nothing here depends on time zone or locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    get,
    month,
    next_day,
    regexp_extract,
    regexp_replace,
    substring_index,
    weekday,
    weekofyear,
    year,
)

from tallyhouse.functions.constants import typed_literal

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_MONTH_DAY_YEAR = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def parse_month_day_year(text: Column | str) -> Column:
    """Parse dates like '3/6/2023' or '03/06/2023'. Other formats and invalid dates return null."""
    matched = regexp_extract(text, _MONTH_DAY_YEAR, 0)
    return regexp_replace(matched, _MONTH_DAY_YEAR, "$3-$1-$2").try_cast("date")


def week_start(date: Column | str) -> Column:
    """Return the Sunday on or before the date, as used in reports. The calendar uses ISO weeks."""
    return next_day(date_sub(date, 7), "Sun")


def year_month(date: Column | str) -> Column:
    """Format the date as year and month, e.g. '2023-03'."""
    date_col = col(date) if isinstance(date, str) else date
    return substring_index(date_col.cast("string"), "-", 2)


def calendar_fields(date: Column | str) -> dict[str, Column]:
    """Derive calendar attributes from a date, avoiding a join with a calendar table."""
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "week": weekofyear(date),
        "day_name": get(typed_literal(DAY_NAMES, "array<string>"), weekday(date)),
    }
