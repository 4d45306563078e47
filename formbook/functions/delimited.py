"""Parse CSV text with an unknown number of columns.

Spark's CSV reader requires one schema for all files and does not number records, but sheets vary
in column count and identify headers by position. Arrays of records and cells preserve both. The
patterns use possessive quantifiers to run in linear time and constant stack space on any cell.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
_CELL_IN_FILE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)(?:\r?\n|\z)"
_CELL_AND_COMMA = f"((?:{_QUOTED})?+[^,]*+),"
_CLOSED_CELL = f'(?>{_QUOTED}|(?!"))[^,]*+'


def split_records(text: Column) -> Column:
    """Split file contents into records, preserving quoted line breaks and skipping empty lines."""
    records = regexp_extract_all(coalesce(text, lit("")), lit(_RECORD), 1)
    return array_remove(records, "")


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether any cell in the record has an unclosed opening quote."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
    )


def _unquote(cell: Column) -> Column:
    inner = regexp_replace(cell, rf'\A"({_INSIDE_QUOTES})"', "$1")
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
