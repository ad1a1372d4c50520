"""Split CSV lines into fields.

``from_csv`` requires a single schema for all rows and tolerates malformed quoting. Here the column
count varies between files, and lines with malformed quoting must be detected and quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Matches a quoted, unquoted or empty field. Possessive quantifiers avoid a JVM stack overflow on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
# Matches complete fields (allowing text after a closing quote) followed by an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A\uFEFF?+(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'
)


def ends_within_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    prefixed_line = concat(lit('"'), line) if starts_in_quotes else line
    return when(
        line.contains('"'), prefixed_line.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).otherwise(starts_in_quotes)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field and unescape doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
