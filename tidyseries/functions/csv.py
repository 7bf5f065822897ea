"""RFC 4180 record splitting and quoting as native Spark expressions.

A crosstab record can hold about 15,000 cells, so cells are kept in one
``array<string>`` column rather than one column per cell: the width lives in
the data, not in the schema, and the plan stays narrow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell after a comma: either a double-quoted cell, with doubled quotes
# inside and any text up to the next comma, or a run of characters other than a comma.  Matched against
# "," + line, group 1 is the cell text with its enclosing quotes.
CELL = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+'
CELL_PATTERN = rf",({CELL})"


def _unquote(cell: Column) -> Column:
    """Removes enclosing double quotes and turns ``""`` inside into ``"``."""
    # A cell with text after its closing quote is not enclosed and stays as it is.
    quoted = cell.startswith('"') & cell.endswith('"') & cell.rlike(r'\A"[^"]*+(?:""[^"]*+)*+"\z')
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def split_csv_raw(line: Column | str) -> Column:
    """Split a CSV line into cells that keep their enclosing quotes."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), F.lit(1))


def split_csv_record(line: Column | str) -> Column:
    """Split a CSV line into ``array<string>`` cells.

    Cells split at commas outside double quotes; a quoted cell loses its
    enclosing quotes and ``""`` inside it becomes ``"``.  Empty cells are
    empty strings, never NULL, and nothing is trimmed.
    """
    line = F.col(line) if isinstance(line, str) else line
    # Only a line with quotes needs the pattern, which takes several times as long.
    return F.when(line.contains('"'), F.transform(split_csv_raw(line), _unquote)).otherwise(F.split(line, ","))


def csv_cell(line: Column | str, index: int) -> Column:
    """Cell ``index`` of a CSV line, unquoted; ``""`` when the line has fewer cells.

    An anchored match that reads only the start of the line, for the row keys
    of very wide records.  Atomic groups keep a quoted cell whole, as
    :func:`split_csv_record` does: a comma inside quotes never splits.
    """
    line = F.col(line) if isinstance(line, str) else line
    pattern = rf"^(?:(?>{CELL}),){{{index}}}((?>{CELL}))"
    return _unquote(F.regexp_extract(line, pattern, 1))


def csv_field(c: Column | str) -> Column:
    """Render a value as one CSV field: NULL is empty; quote when needed."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    needs_quotes = text.rlike(r'[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))
