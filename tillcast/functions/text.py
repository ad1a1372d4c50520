"""Clean and normalize free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    lit,
    lower,
    ltrim,
    regexp_replace,
    substr,
    translate,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# Placeholders that spreadsheets, databases and scripts write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MISSING_PRODUCT = "nan"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    # The cheaper range comparison short-circuits for text that starts with a visible ASCII character.
    return ~text.between("!", "~") & (ltrim(text, lit(WHITE_SPACE)) == "")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def null_if_missing(text: Column) -> Column:
    """Return null if the untrimmed value exactly matches one of ``NULL_MARKERS``."""
    return when(~text.isin(*NULL_MARKERS), text)


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` uses the JVM locale, which may map ``I`` to a dotless i."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_name(text: Column) -> Column:
    """Strip and lowercase a product or header name."""
    return lower_case(strip(text))


def normalize_product(text: Column, missing: str = MISSING_PRODUCT) -> Column:
    """Normalize a raw product name. Missing names default to ``missing``, so those sales are grouped together."""
    return coalesce(normalize_name(null_if_missing(text)), lit(missing))


def spelling_key(product: Column) -> Column:
    """Return a matching key for a product name that ignores spaces, hyphens and a trailing plural ``s``."""
    return regexp_replace(translate(product, " -", ""), r"s\z", "")
