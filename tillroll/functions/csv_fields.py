"""Column expressions for splitting a CSV record into fields.

Spark's CSV reader silently repairs malformed quoting and skips blank lines, so it cannot report
which lines of a file are invalid. These expressions can, and they support code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tillroll.functions.values import matches

# A field is either double-quoted, with embedded quotes doubled, or contains no quotes or commas. Possessive
# quantifiers never backtrack, so matching runs in linear time and avoids stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        matches(record, rf"{_FIELD}(?:,{_FIELD})*+"), quoted_fields
    )


def unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def count_quotes(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit('"')))
