"""Tests for text, date and money column expressions. The malformed values are synthetic."""

import math
import sys
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from outlay.functions.dates import file_month, fiscal_year, parse_date
from outlay.functions.money import (
    billions,
    millions,
    parse_money,
    percentage,
    rounded_ratio,
)
from outlay.functions.text import (
    SPACE_SEPARATORS,
    default_blank,
    name_stem,
    normalize_name,
    trim_text,
)
from tests.builders import rows, table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def assert_function_results(spark, column_fn, cases: dict, input_type: str = "string"):
    input_df = table(spark, f"`ref. no` {input_type}", [(value,) for value in cases])
    results = [result for (result,) in rows(input_df.select(column_fn("ref. no")))]
    assert dict(zip(cases, results)) == cases


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert SPACE_SEPARATORS == "".join(
        c for c in characters if unicodedata.category(c) == "Zs"
    )


def test_trim_text_strips_spaces_but_not_tabs_or_line_breaks(spark):
    cases = {
        " a  b ": "a  b",
        "\xa0 a　": "a",
        "\ta\n ": "\ta\n",
        "\xa0": "",
        None: None,
    }
    assert_function_results(spark, trim_text, cases)


def test_normalize_name_uppercases_without_expanding_sharp_s(spark):
    cases = {
        " acme ltd\xa0": "ACME LTD",
        "straße": "STRAẞE",
        "café\t": "CAFÉ\t",
        None: None,
    }
    assert_function_results(spark, normalize_name, cases)


def test_blank_values_default_to_unknown(spark):
    cases = {
        None: "Unknown",
        "": "Unknown",
        " \xa0": "Unknown",
        " grant ": "grant",
        "\t": "\t",
    }
    assert_function_results(spark, default_blank, cases)


def test_name_stem_keeps_alphanumerics_and_abbreviates_limited_suffix(spark):
    cases = {
        "A. & B-2 LIMITED.": "AB2LTD",
        "LIMITED CAFÉ": "LIMITEDCAFÉ",
        "X²": "X",
        "--": "",
    }
    assert_function_results(spark, name_stem, cases)


def test_parse_date_accepts_day_first_and_iso_formats(spark, any_ansi_mode):
    valid = ["03/04/2024", "3/4/2024", "2024-04-03", "\xa003/4/2024 "]
    invalid = [
        "",
        "29/02/2023",
        "3/4/24",
        "2024-4-3",
        "3/4/2024 00:00",
        "3/4/2024\n",
        "45385",
    ]
    invalid += [
        "\t3/4/2024",
        "1/13/2024",
        "0/1/2024",
        "1/1/0000",
        "٣/4/2024",
        "2024/04/03",
    ]
    cases = dict.fromkeys(valid, date(2024, 4, 3)) | dict.fromkeys([*invalid, None])
    assert_function_results(spark, parse_date, cases)


@given(st.lists(st.dates(), min_size=30))
def test_parse_date_round_trips_arbitrary_dates(spark, dates):
    cases = {f"{d.day}/{d.month}/{d.year:04}": d for d in dates}
    assert_function_results(
        spark, parse_date, cases | {d.isoformat(): d for d in dates}
    )


def test_file_month_is_parsed_after_first_underscore(spark):
    valid_cases = dict.fromkeys(
        ["a_2024-03.csv", "_2024-03 +extra.csv"], date(2024, 3, 1)
    )
    invalid_cases = dict.fromkeys(
        ["a_b_2024-03.csv", "a_2024-13.csv", "a_2024-3.csv", "2024-03.csv"]
    )
    assert_function_results(spark, file_month, valid_cases | invalid_cases)


def test_fiscal_year_ends_in_march(spark):
    assert_function_results(
        spark, fiscal_year, {date(2024, 3, 31): 2024, date(2024, 4, 1): 2025}, "date"
    )


def test_parse_money_parses_to_two_decimal_places(spark, any_ansi_mode):
    cases = {
        "£1,234.50": "1234.50",
        "\t-£5\r\n": "-5",
        "£ +.5": "0.50",
        "7.": "7",
        "2.88E+04": "28800",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0e99": "0",
        "1e-99999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    assert_function_results(
        spark, parse_money, {text: Decimal(amount) for text, amount in cases.items()}
    )


def test_parse_money_returns_null_for_invalid_input(spark, any_ansi_mode):
    invalid = [
        "",
        " ",
        "£",
        ".",
        "n/a",
        "(5)",
        "5 CR",
        "1 000",
        "12d",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
    ]
    invalid += [
        "\xa05",
        "٥",
        "--5",
        "1e",
        "1e16",
        "9999999999999999.995",
        "1e99999999999",
        None,
    ]
    assert_function_results(spark, parse_money, dict.fromkeys(invalid))


def test_strict_parsing_raises_on_invalid_input_but_allows_null(spark, any_ansi_mode):
    assert_function_results(
        spark, lambda col: parse_money(col, strict=True), {"£5": Decimal(5), None: None}
    )
    with pytest.raises(Exception, match=r"Unreadable amount: \(5\)"):
        assert_function_results(
            spark, lambda col: parse_money(col, strict=True), {"(5)": None}
        )


@given(st.lists(st.decimals(-(10**15), 10**15, places=4), min_size=30))
def test_parse_money_rounds_half_away_from_zero(spark, amounts):
    rounded = {
        amount: amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts
    }
    formats = ["£{:,f}", "{:e}"]
    assert_function_results(
        spark,
        parse_money,
        {fmt.format(a): r for a, r in rounded.items() for fmt in formats},
    )


def test_millions_and_billions_round_exact_decimal_values(spark):
    cases = {
        Decimal("1150000"): 1.2,
        Decimal("-1150000"): -1.2,
        Decimal("1149999.99"): 1.1,
    }
    assert_function_results(spark, millions, cases | {None: None}, "decimal(38,2)")
    cases = {Decimal("1005000000"): 1.01, Decimal("1004999999.99"): 1.0}
    assert_function_results(spark, billions, cases, "decimal(38,2)")


@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-4000, 4000)), min_size=30
    )
)
@example(
    [(1, 2000), (-1, 2000), (1, -2000), (10**20 - 1, 2000 * 10**20), (201, 200), (5, 0)]
)
def test_ratios_avoid_double_rounding(spark, pairs):
    def round_half_up(value: Fraction) -> int:
        return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))

    df = table(
        spark,
        "a decimal(38,2), b decimal(38,2)",
        [map(Decimal, pair) for pair in pairs],
    )
    assert rows(df.select(rounded_ratio("a", "b", 2), percentage("a", "b", 1))) == [
        (
            (
                round_half_up(Fraction(100 * a, b)) / 100,
                round_half_up(Fraction(1000 * a, b)) / 10,
            )
            if b
            else (None, None)
        )
        for a, b in pairs
    ]
