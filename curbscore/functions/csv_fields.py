"""Split individual CSV lines into fields.

``from_csv`` needs the schema up front and silently repairs malformed quotes. Incoming files
have their own headers and malformed lines must be reported, so lines are parsed here instead.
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

# Matches a field and its trailing comma: quoted (with inner quotes doubled), unquoted, or empty.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",][^,]*+|),'


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if a quote is unclosed or text follows a closing one."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        transform(
            regexp_extract_all(terminated_line, lit(_FIELD_PATTERN), 1), _unquote
        ),
    )
