"""Column expressions for parsing a single CSV line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A quoted field: the text up to the closing quote or end of line, then any trailing text.
_QUOTED = r'"([^"]*(?:""[^"]*)*+)"?([^,]*)'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of untrimmed fields; an empty line gives an empty array.

    In a field that starts with a quote, commas are literal until the closing quote or end of line,
    a doubled quote is an escaped quote, and text after the closing quote is appended to the field.
    Backslashes are not escape characters. ``from_csv`` is not used because it handles unescaped
    quotes differently and cannot report a line's field count.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_QUOTED}|[^,]*)"), 1
    )
    return (
        when(line == "", array())
        .when(line.contains('"'), transform(raw_fields, _unquote))
        .otherwise(split(line, ","))
    )


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
