"""Column expressions for parsing the feeds' CSV dialect.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line feeds and
quotes escaped by doubling. Backslashes, spaces and quotes inside an unquoted field are treated literally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
_TO_CLOSING_QUOTE = r'[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf'((?:"{_TO_CLOSING_QUOTE})?+[^,]*+),'
_CLOSED_FIELD = rf'(?:"{_TO_CLOSING_QUOTE}|(?!"))[^,]*+'


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Unlike `from_csv`, this does not require a known field count."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def ends_inside_quotes(line: Column, begins_inside: bool) -> Column:
    """Return whether `line` ends inside a quoted field, given whether it begins inside one."""
    first_field_pattern = (
        rf"{_TO_CLOSING_QUOTE}[^,]*+" if begins_inside else _CLOSED_FIELD
    )
    all_quotes_closed = line.rlike(rf"^{first_field_pattern}(?:,{_CLOSED_FIELD})*+\z")
    return when(line.contains('"'), ~all_quotes_closed).otherwise(begins_inside)


def _unquote(field: Column) -> Column:
    content = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), content).otherwise(field)
