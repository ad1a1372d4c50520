"""Tests for cleaning product names, amounts and CSV lines. The malformed values are synthetic."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tillcast.functions.amounts import (
    PRICE_TYPE,
    QUANTITY_TYPE,
    parse_amount,
    remove_thousands_commas,
)
from tillcast.functions.csv_fields import split_fields, unquote
from tillcast.functions.numbers import rounded_percent, rounded_ratio
from tillcast.functions.text import (
    WHITE_SPACE,
    is_blank,
    normalize_product,
    spelling_key,
)

batch_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def batches_of(strategy):
    return st.lists(strategy, min_size=60, max_size=60)


def fields_of(line):
    return transform(split_fields(line), unquote)


@pytest.fixture
def check(apply):
    def assert_cases(function, cases):
        assert dict(zip(cases, apply(function, list(cases)))) == cases

    return assert_cases


def test_normalize_product(check):
    cases = {
        " Tea  Pot\t": "tea  pot",
        f"{WHITE_SPACE}CRÈME ЛЬНЯНОЙ{WHITE_SPACE}": "crème льняной",
        "   ": "",
        "": "nan",
        None: "nan",
        "N/A": "nan",
        " N/A": "n/a",
        "Null": "null",
    }
    check(normalize_product, cases)


def test_is_blank(check):
    check(
        is_blank,
        {
            "": True,
            WHITE_SPACE: True,
            " x": False,
            "~ ": False,
            "é": False,
            "\x1f": False,
        },
    )


def test_spelling_key(check):
    check(
        spelling_key,
        {
            "tea pot": "teapot",
            "tea-pots": "teapot",
            "glass": "glas",
            "s": "",
            "cups\n": "cups\n",
        },
    )


def test_remove_thousands_commas(check):
    stripped = {
        "1,234,567": "1234567",
        "1,250.50": "1250.50",
        "x,40,100,y": "x,40100,y",
    }
    stripped |= {"١,٢٣٤": "١٢٣٤", "𝟏,𝟐𝟑𝟒": "𝟏𝟐𝟑𝟒"}
    unchanged = ["2,2024", "1,25", "1,234kg", "1,234é", "1,234_", "a,234", "1, 234"]
    check(remove_thousands_commas, stripped | {text: text for text in unchanged})


def test_price_parsing(check):
    valid = {
        "+88": "88",
        ".75": "0.75",
        "5.": "5",
        "2.5e2": "250",
        "\t2,340.50\N{NO-BREAK SPACE}": "2340.5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0." + "3" * 80: "0.3333",
        "0" * 80 + "7": "7",
        "99999999999999.9999": "99999999999999.9999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    overflowing = [
        "99999999999999.99995",
        "1e14",
        "9" * 80,
        "1e999999999",
        "1e2147483647",
        "1e99999999999",
    ]
    malformed = [
        "$35.50",
        "74,90",
        "inf",
        "NaN",
        "18d",
        "1 000",
        "٣",
        ".",
        "-",
        "1e",
        "e5",
        "0x1F",
        "",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        overflowing + malformed
    )
    check(lambda text: parse_amount(text, PRICE_TYPE), expected)


@batch_settings
@given(batches_of(st.decimals(-(10**10), 10**10, places=5)))
def test_quantities_with_thousands_separators_round_half_away_from_zero(apply, numbers):
    rounded = [number.quantize(Decimal("0.001"), ROUND_HALF_UP) for number in numbers]
    actual = apply(
        lambda text: parse_amount(text, QUANTITY_TYPE),
        [f"{number:,}" for number in numbers],
    )
    assert actual == [number if abs(number) < 10**9 else None for number in rounded]


def test_csv_field_parsing(check):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'pan 12", "x,y"': ['pan 12"', ' "x', 'y"'],
        '""""': ['"'],
        '"open,1': None,
        '"a"b,1': None,
        '"a" ,1': None,
        '"a""': None,
    }
    check(fields_of, cases)


def test_very_long_lines_are_split_without_truncation(apply):
    (fields,) = apply(fields_of, ['"' + 'x""' * 100_000 + '"' + ',"y"' * 50_000])
    assert fields == ['x"' * 100_000] + ["y"] * 50_000


@batch_settings
@given(batches_of(st.lists(st.text('a1," ', max_size=5), min_size=1, max_size=4)))
def test_csv_fields_round_trip(apply, rows):
    def quote_if_needed(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in value or value.startswith('"')
            else value
        )

    assert (
        apply(fields_of, [",".join(map(quote_if_needed, row)) for row in rows]) == rows
    )


def _collect_rounded(spark, function, pairs):
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(32,7), b decimal(32,7)",
    )
    return [row[0] for row in df.select(function(col("a"), col("b"))).collect()]


def test_half_even_rounding_applies_only_to_exact_ties(spark):
    pairs = [
        (tie, 1) for tie in ("10.125", "10.135", "1.015", "-1.005", "2.675", "0.005")
    ]
    pairs += [
        ("12500000000000.0000001", "1e14"),
        ("13499999999999.9999999", "-1e14"),
        (1, 0),
    ]
    assert _collect_rounded(spark, rounded_ratio, pairs) == [
        10.12,
        10.14,
        1.02,
        -1.0,
        2.68,
        0.0,
        0.13,
        -0.13,
        None,
    ]


def test_rounding_never_returns_negative_zero(spark):
    assert (
        str(_collect_rounded(spark, rounded_percent, [(-1, 10**9), (0, -5)]))
        == "[0.0, 0.0]"
    )


@batch_settings
@given(
    batches_of(
        st.tuples(
            st.decimals(-999, 999, places=3),
            st.sampled_from(["20", "-4", "0.8", "7", "160"]),
        )
    )
)
def test_percentages_match_exact_fractions(spark, pairs):
    expected = [
        float(round(100 * Fraction(numerator) / Fraction(denominator), 2))
        for numerator, denominator in pairs
    ]
    assert _collect_rounded(spark, rounded_percent, pairs) == expected


def test_product_lowercasing_is_locale_independent(spark):
    locale = getattr(spark._jvm, "java.util.Locale")
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        names_df = spark.createDataFrame([("CAFÉ FILTER",)], ["raw"]).select(
            normalize_product(col("raw"))
        )
        assert (names_df.first()[0], names_df.dtypes[0][1]) == ("café filter", "string")
    finally:
        locale.setDefault(original_locale)
