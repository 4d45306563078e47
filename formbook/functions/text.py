"""Clean and parse manually entered cell values. These functions never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# Missing-value placeholders, whether entered manually or exported by spreadsheets.
MISSING_MARKERS = ("", "NA", "N/A", "nan")


def is_present(cell: Column) -> Column:
    """Check whether a raw cell has a value. Whitespace-only cells count as present."""
    return cell.isNotNull() & ~cell.isin(*MISSING_MARKERS)


def clean_text(cell: Column) -> Column:
    """Collapse and trim Unicode whitespace. Return null if the cell is missing or blank."""
    collapsed = trim(regexp_replace(cell, r"(?U)\s+", " "))
    return when(is_present(cell) & cell.rlike(r"(?U)\S"), collapsed)


def trim_text(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Return null if the cell is missing."""
    return when(is_present(cell), regexp_replace(cell, r"(?U)\A\s++|(?<!\s)\s++\z", ""))


def normalize_id(text: Column) -> Column:
    """Strip a single trailing `.0`, which spreadsheets append to numeric ids."""
    return regexp_replace(text, r"\.0\z", "")


def to_number(text: Column) -> Column:
    """Parse a plain decimal, or return null. Unlike a cast, this rejects `12d` and `nan`."""
    return when(text.rlike(r"\A[+-]?[0-9]++(\.[0-9]++)?\z"), text.try_cast("double"))


def parse_formatted_number(text: Column) -> Column:
    """Parse a decimal with optional thousands separators, or return null."""
    return to_number(replace(text, lit(",")))


def to_integer(text: Column) -> Column:
    """Parse up to nine digits with an optional trailing `.0` as an int, or return null."""
    return regexp_extract(text, r"\A([0-9]{1,9})(?:\.0)?\z", 1).try_cast("int")
