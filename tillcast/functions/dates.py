"""Parse order timestamps whose format varies from row to row.

A single regex matches all supported formats and normalizes the order of year, month and day. Trying
each format with ``try_to_timestamp`` would incur a JVM exception for every failed attempt.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    find_in_set,
    get,
    length,
    lit,
    lower,
    lpad,
    make_date,
    regexp_replace,
    split,
    to_date,
    to_timestamp_ntz,
    trunc,
    try_make_timestamp_ntz,
    when,
)

# Years outside this range are placeholders such as 9999-12-31, not order dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_PADDING = r"\p{IsWhite_Space}*+"
_YEAR = r"(\d{4})"
_ANY_YEAR = r"(\d{4}|\d\d)"
_MONTH = r"(1[0-2]|0?[1-9])"
_MONTH_NAME = f"({'|'.join(MONTHS)})"
_DAY = r"(\d\d?)"
_MINUTES = r":[0-5]\d(?::[0-5]\d)?"
_TIME = rf"(?:[ t](?:(?:2[0-3]|[01]?\d){_MINUTES}|(?:1[0-2]|0?[1-9]){_MINUTES} [ap]m))?"

# Each format pairs a regex with the order of its year, month and day capture groups.
_YEAR_FIRST_FORMAT = (f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}", "ymd")
_MONTH_FIRST_FORMAT = (f"{_MONTH}[-/]{_DAY}[-/]{_ANY_YEAR}", "mdy")
_DAY_FIRST_FORMAT = (f"{_DAY}[-/]{_MONTH}[-/]{_ANY_YEAR}", "dmy")
_NAMED_MONTH_FORMAT = (f"{_DAY} {_MONTH_NAME} {_YEAR}", "dmy")
_DAY_KEY_FORMAT = (f"{_DAY}-{_MONTH}-{_YEAR}", "dmy")


def _match_date_formats(
    text: Column, formats: list[tuple[str, str]], suffix: str = ""
) -> Column:
    """Return ``[year, month, day]`` strings from the first matching format, or empty strings if none matches."""
    pattern = rf"(?is)\A{_PADDING}(?:{'|'.join(regex for regex, _ in formats)}){suffix}{_PADDING}\z|.+"
    replacement = "-".join(
        "".join(
            f"${3 * index + order.index(part) + 1}"
            for index, (_, order) in enumerate(formats)
        )
        for part in "ymd"
    )
    return split(regexp_replace(text, pattern, replacement), "-")


def extract_date_parts(text: Column, day_first: bool = False) -> Column:
    """Extract year, month and day from a timestamp string, for use with :func:`date_from_parts`.

    ``03-05-24`` is 5 March, or 3 May with ``day_first``; ``23-03-24`` is 23 March either way.
    """
    year_last = (
        [_DAY_FIRST_FORMAT, _MONTH_FIRST_FORMAT]
        if day_first
        else [_MONTH_FIRST_FORMAT, _DAY_FIRST_FORMAT]
    )
    return _match_date_formats(
        text, [_YEAR_FIRST_FORMAT, *year_last, _NAMED_MONTH_FORMAT], _TIME
    )


def date_from_parts(parts: Column) -> Column:
    """Build a date from the output of :func:`extract_date_parts`. Return null if the date is invalid.

    ``parts`` is evaluated several times, so compute it as a separate column on large inputs.
    """
    year_text, month_text, day_text = (get(parts, index) for index in range(3))
    year = lpad(year_text, 4, "20").try_cast("int")
    month_from_name = find_in_set(lower(month_text), lit(",".join(MONTHS)))
    month = when(length(month_text) == 3, month_from_name).otherwise(
        month_text.try_cast("int")
    )
    zero = lit(0)
    midnight = try_make_timestamp_ntz(
        year, month, day_text.try_cast("int"), zero, zero, zero
    )
    return when(
        (day_text != "") & year.between(FIRST_YEAR, LAST_YEAR), to_date(midnight)
    )


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse the date from a timestamp string. Return null for unsupported formats and invalid dates or times."""
    return date_from_parts(extract_date_parts(text, day_first))


def combine_date_and_time(day: Column, text: Column) -> Column:
    """Combine ``day``, parsed from ``text``, with the time of day in ``text``, defaulting to midnight."""
    time_pattern = r"(?is)\A.*?(\d\d?):(\d\d)(?::(\d\d))?(?: ([ap])m)?.*|.+"
    parts = split(regexp_replace(text, time_pattern, "0$1-0$2-0$3-$4"), "-")
    hour, minute, second = (get(parts, index).try_cast("int") for index in range(3))
    am_pm = lower(get(parts, 3))
    hour = (
        when(am_pm == "", hour).when(am_pm == "a", hour % 12).otherwise(hour % 12 + 12)
    )
    return try_make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), hour, minute, second
    )


def is_ambiguous_date(day: Column, text: Column) -> Column:
    """Check whether ``text``, parsed as ``day``, could also be a different date with day and month swapped."""
    return (
        (F.day(day) <= 12)
        & (F.day(day) != F.month(day))
        & text.rlike(rf"\A{_PADDING}\d\d?[-/]")
    )


def swap_day_and_month(day: Column) -> Column:
    """Swap the day and month of an ambiguous date. Return null if the day is greater than 12."""
    return when(F.day(day) <= 12, make_date(F.year(day), F.day(day), F.month(day)))


def day_key(day: Column | str) -> Column:
    """Format a date as the ``dd-mm-yyyy`` key displayed in reports."""
    return date_format(to_timestamp_ntz(day), "dd-MM-yyyy")


def parse_day_key(text: Column) -> Column:
    """Parse a day key, strictly day-first. Return null for any other format."""
    return date_from_parts(_match_date_formats(text, [_DAY_KEY_FORMAT]))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return trunc(day, "week")


def week_end(day: Column | str) -> Column:
    """Return the Sunday of the date's week."""
    return date_add(week_start(day), 6)
