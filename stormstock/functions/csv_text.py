"""Parse CSV files stored in a string column.

``from_csv`` handles only one record with a fixed column order, but the order varies between files.

Records end at LF or CRLF. A cell that starts with a quote extends to its closing quote, or to the
end of the text. Any other quote, a backslash and a lone CR are treated as literal characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_BODY}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\ufeff)?+({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def split_records(text: Column) -> Column:
    """Split CSV text into records, keeping empty lines and dropping one leading byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def ends_within_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    closed_cell = rf'(?:"{_QUOTED_BODY}"|(?!"))[^,]*+'
    return line.rlike(rf'\A(?:{closed_cell},)*+"{_QUOTED_BODY}\z')


def parse_header(text: Column) -> Column:
    """Return the cells of the first CSV record."""
    return split_cells(regexp_extract(text, _RECORD, 1))


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_BODY})"?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, pattern, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)
