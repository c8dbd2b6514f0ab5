"""Line parsing for record files, whose fields are ';'-delimited and optionally quoted.

Spark's CSV reader silently repairs invalid quoting and cannot report why a line is malformed, so
lines are split with column expressions. The regexes use possessive quantifiers and run in linear
time on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^;]*+)'
_VALID_QUOTING = rf"\A{_FIELD}(?:;{_FIELD})*+\z"
_NEXT_FIELD = rf"\G({_FIELD});"


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes; null if the quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(_NEXT_FIELD), 1
    )
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        line.rlike(_VALID_QUOTING), quoted_fields
    )


def field_value(fields: Column, index: int) -> Column:
    """Return the unquoted field at ``index``, or an empty string if the field is missing."""
    field = F.get(fields, index)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(
        F.coalesce(field, F.lit(""))
    )
