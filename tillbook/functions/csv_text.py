"""Split CSV text into lines and cells when the column count is unknown, which rules out ``from_csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers prevent backtracking
# and recursion on long cells.
_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    return F.array_remove(F.split(text, r"\r?\n|\A\x{FEFF}"), "")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving their quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_header(line: Column) -> Column:
    return F.transform(split_cells(line), unquote)
