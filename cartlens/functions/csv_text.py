"""Split CSV text into records and cells.

Spark's CSV reader applies one header to all files, pads short records and does not number them.
Files with differing headers are therefore parsed with these expressions. A quote is special
only at the start of a cell, and backslashes are literal. Every quantifier is possessive, so the
patterns run in linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_CELL = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record in the CSV text; null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def _unquote(cell: Column) -> Column:
    inner = regexp_extract(cell, rf'\A"({_INSIDE_QUOTES})', 1)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells, removing enclosing quotes and unescaping doubled quotes."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(rf"({_QUOTED}[^,]*+),"), 1)
    return transform(cells, _unquote)


def get_cell_by_name(header: Column, cells: Column, col_name: Column | str) -> Column:
    """Return the value of the first column named ``col_name``; null if there is no such cell."""
    return get(cells, (array_position(header, col_name) - 1).cast("int"))
