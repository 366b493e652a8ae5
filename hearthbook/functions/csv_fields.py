"""CSV record and field parsing for files with differing headers.

``from_csv`` requires a single schema for all rows. Bank exports vary in column order and count, so
each line is split into an array and mapped to its file's header by position.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from hearthbook.functions.columns import ColumnOrName, as_column

# Quantifiers are possessive, so a field of any length is matched without backtracking.
_FIELD_AFTER_COMMA = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_START = r'\A"((?:[^"]++|"")*+)"?'
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def strip_bom(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    text = as_column(text)
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_records(text: ColumnOrName) -> Column:
    """Split file contents into records on unquoted LF or CRLF, skipping empty lines."""
    return array_remove(regexp_extract_all(strip_bom(text), lit(_RECORD), 1), "")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted, untrimmed fields. Quoted fields may contain commas and doubled quotes."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def get_field_by_name(
    name: Column, header: ColumnOrName = "header", fields: ColumnOrName = "fields"
) -> Column:
    """Return the field for the first header column matching ``name``, or null if it is empty or missing."""
    position = array_position(header, name).cast("int")
    return nullif(get(fields, position - 1), lit(""))


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_START, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, _QUOTED_START, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
