"""Parse season years and calendar dates from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, lower, regexp_extract, when

# English month abbreviations, in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def extract_season_year(file_name: Column) -> Column:
    """Extract the first year of the form 20xx from a file name, or null if there is none."""
    return _extract_int(file_name, "(20[0-9]{2})")


def parse_month_day(text: Column) -> Column:
    """Parse dates like `3-7 Sep`, `04.10.2023` or `12/16/21` as `100 * month + day`, else null.

    If the text has a month name, its first number is the day. Otherwise, dot-separated dates are
    day-first and slash-separated dates are month-first. Years are ignored because the event's
    season is already known.
    """
    month_name = lower(regexp_extract(text, f"(?i){'|'.join(MONTHS)}", 0))
    month_number = array_position(lit(list(MONTHS)), month_name).cast("int")
    first_number = _extract_int(text, "([0-9]+)")
    second_number = _extract_int(text, r"\A[0-9]+[./]([0-9]+)")
    return (
        when(month_name != "", _encode_month_day(month_number, first_number))
        .when(
            text.rlike(r"\A[0-9]+\.[0-9]"),
            _encode_month_day(second_number, first_number),
        )
        .when(
            text.rlike(r"\A[0-9]+/[0-9]"),
            _encode_month_day(first_number, second_number),
        )
    )


def _extract_int(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("int")


def _encode_month_day(month: Column, day: Column) -> Column:
    return when(month.between(1, 12) & day.between(1, 31), month * 100 + day)
