"""Reading dates as people write them, such as ``Tuesday, March 5th, 2024 at 2 pm``.

The text is rewritten into one of the listed layouts and then read by the strict rules, so an
impossible date stays unreadable. Nothing is made up: a text must name its day, month and year.
The day is the one written; a zone offset does not move it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, regexp_replace, transform, trim

from tillcast.functions.dates import MONTHS
from tillcast.functions.text import lower_case

_MONTH = f"({'|'.join(MONTHS)})"
_FULL_MONTH = "january|february|march|april|june|july|august|september|sept|october|november|december"
_WEEKDAY = "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_TIMEZONE = "z|utc?|gmt|bst|ist|jst|msk|[cew]es?t|a?[ecmpw][sd]t"
_FILLER_WORDS = "the|of|on|at|noon|midnight"
_SECONDS = r"(?::[0-5]\d(?:[.,]\d+)?)?"
_TIME_12H = rf"(?:1[0-2]|0?[1-9])(?:[:.][0-5]\d{_SECONDS})? ?[ap]\.?m\b\.?"
_TIME_24H = rf"(?:2[0-3]|[01]?\d)[:h][0-5]\d{_SECONDS}(?![\d:])"
_UTC_OFFSET = r"(?: ?(?:utc|gmt)? ?[+-][01]?\d(?::?[0-5]\d)?(?![\d/.-]))?"
_COMPACT_TIME = rf"[t ]?(?:2[0-3]|[01]\d)(?:[0-5]\d){{1,2}}z?{_UTC_OFFSET}"

# The regex engine attempts a match at every position. These lookarounds reject most before any alternation runs.
_TIME_START = r"(?=\d\d?(?:[:.h]| ?[ap]))(?<![\d:])"
_WORD_START = r"(?=[a-z])\b"

# Applied in order to the lowercased text. Cleanup rules reduce it to three tokens; reformat rules arrange them.
_CLEANUP_RULES = (
    (r"(?! ?[!-~])\p{IsWhite_Space}+", " "),
    (rf"{_TIME_START}(?:{_TIME_12H}|{_TIME_24H}){_UTC_OFFSET}", " "),
    (rf"\A ?(\d{{4}})(\d\d)(\d\d)(?:{_COMPACT_TIME})?(?!\d)", "$1 $2 $3"),
    (r"(\d+)(?:(?:st|nd|rd|th|t)(?![a-z]))?", " $1 "),
    (rf"{_WORD_START}(?:{_WEEKDAY}|{_TIMEZONE}|{_FILLER_WORDS})\b", " "),
    (rf"{_WORD_START}(?={_MONTH})(?:{_FULL_MONTH})\b", "$1"),
    (r"(?![a-z0-9])[\p{Pd} ,./_'’()年月日년월일]+", " "),
)
_REFORMAT_RULES = (
    (r"\A(\d+) (\d+) (\d+)\z", "$1-$2-$3"),
    (rf"\A(\d{{4}}) {_MONTH} (\d\d?)\z", "$3 $2 $1"),
    (rf"\A{_MONTH} (\d\d?) (\d+)\z", "$2 $1 $3"),
    (rf"\A(\d\d?) {_MONTH} (\d\d)\z", "$1 $2 20$3"),
)


def _apply_replacements(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def normalize_free_form_date(text: Column) -> Column:
    """Rewrite a free-form date into a format supported by :func:`tillcast.functions.dates.parse_date`."""

    def normalize(raw: Column) -> Column:
        return _apply_replacements(
            trim(_apply_replacements(lower_case(raw), _CLEANUP_RULES)), _REFORMAT_RULES
        )

    # Use a lambda to bypass Spark codegen. Inlined, the rules generate a method too large for the JVM to compile.
    return transform(array(text), normalize)[0]
