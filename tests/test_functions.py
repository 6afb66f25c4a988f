import hashlib
import math
import re
from contextlib import suppress
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import DoubleType

from loanloom.functions import calendar, keys, loans, parsing, sql
from loanloom.session import create_local_dataframe
from tests.support.odd_exports import generate_corrupted_variants


def assert_expression_results(spark, expression, cases, data_type="string"):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``cases`` to its value."""
    df = create_local_dataframe(spark, ([value] for value in cases), f"x {data_type}")
    assert dict(df.selectExpr("x", expression).collect()) == cases


def test_parse_date_accepts_one_or_two_digits_and_surrounding_spaces(spark):
    valid = dict.fromkeys(["01/05/2021", " 1/5/2021 "], datetime(2021, 1, 5)) | {
        "2/29/2020": datetime(2020, 2, 29)
    }
    assert_expression_results(spark, parsing.parse_date("x", "MM/DD/YYYY"), valid)


def test_parse_date_ignores_daylight_saving_and_calendar_reforms(spark):
    cases = {
        "4-11-2018": datetime(2018, 11, 4),
        "10-10-1582": datetime(1582, 10, 10),
        "1-1-0001": datetime(1, 1, 1),
    }
    assert_expression_results(spark, parsing.parse_date("x", "DD-MM-YYYY"), cases)


def test_unparseable_dates_are_null(spark):
    invalid = [
        None,
        "",
        "2/29/2021",
        "13/1/2021",
        "1/1/21",
        "1/1/0000",
        "1/1/20211",
        "1-1-2021",
        "1/1/2021\n",
    ]
    invalid += ["1/1/2021 10:00", "2021-01-01"]
    assert_expression_results(
        spark, parsing.parse_date("x", "MM/DD/YYYY"), dict.fromkeys(invalid)
    )


def test_unknown_date_format_is_rejected():
    with pytest.raises(ValueError, match="layout"):
        parsing.parse_date("x", "YY/MM")


def test_swapped_dates_are_parsed_by_position(spark):
    valid = dict.fromkeys(
        ["2021-31-01", "2021/31.01", "2021-31-01 10:30:00\n"], datetime(2021, 1, 31)
    )
    invalid = dict.fromkeys(["2021-01-31", " 2021-31-01", "2021-1-1", "0000-01-01"])
    assert_expression_results(spark, parsing.parse_swapped_date("x"), valid | invalid)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "12,500.00": 12500.0,
        " .2 ": 0.2,
        "+5.": 5.0,
        "-1.5e3": -1500.0,
        "1e-999": 0.0,
        "1.7e308": 1.7e308,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            ",",
            "NaN",
            "Infinity",
            "1e999",
            "$1",
            "5%",
            "1d",
            "0x10",
            "\t5",
            "1 2",
            "e",
        ]
    )
    assert_expression_results(spark, parsing.parse_number("x"), valid | invalid)


def test_parse_number_matches_reference_parser_on_fuzzed_input(spark):
    def parse_with_regex(raw):
        cleaned = raw.replace(",", "").strip(" ")
        is_decimal = re.fullmatch(
            r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", cleaned, re.ASCII
        )
        return float(cleaned) if is_decimal and math.isfinite(float(cleaned)) else None

    numbers = generate_corrupted_variants(
        "-1,200.5e1", "0123456789,.+-eE \t\ndf٣", count=5_000
    )
    assert_expression_results(
        spark,
        parsing.parse_number("x"),
        {raw: parse_with_regex(raw) for raw in numbers},
    )


def test_parse_date_matches_reference_parser_on_fuzzed_input(spark):
    def parse_with_regex(raw):
        match = re.fullmatch(r" *(\d\d?)-(\d\d?)-(\d{4}) *", raw, re.ASCII)
        with suppress(ValueError):
            return match and datetime(*map(int, reversed(match.groups())))

    dates = generate_corrupted_variants("29-02-2000", "0000123459-/ \nT+٣", count=5_000)
    assert_expression_results(
        spark,
        parsing.parse_date("x", "DD-MM-YYYY"),
        {raw: parse_with_regex(raw) for raw in dates},
    )


def test_parse_number_normalizes_negative_zero(spark):
    assert_expression_results(
        spark, f"string({parsing.parse_number('x')})", {"-0": "0.0"}
    )


def test_parse_flag_is_true_only_for_recognized_values(spark):
    flags = dict.fromkeys(["1", "true", "True", "t", "T"], True) | dict.fromkeys(
        ["TRUE", "yes", " true", None], False
    )
    assert_expression_results(spark, parsing.parse_flag("x"), flags)
    assert_expression_results(
        spark,
        parsing.parse_flag("x"),
        {True: True, False: False, None: False},
        "boolean",
    )


def test_id_to_string_drops_decimal_point_from_whole_floats(spark):
    ids = {7.0: "7", 12345678901.0: "12345678901", 1.5: "1.5", None: None}
    assert_expression_results(
        spark, parsing.id_to_string("x", DoubleType()), ids, "double"
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    hash_inputs = {"é": "é-B1", "": "-B1", None: f"{keys.NULL_KEY_PLACEHOLDER}-B1"}
    expected = {
        value: hashlib.md5(hash_input.encode()).hexdigest()
        for value, hash_input in hash_inputs.items()
    }
    assert_expression_results(spark, keys.surrogate_key("x", "'B1'"), expected)


def test_row_fingerprint_distinguishes_similar_rows(spark):
    ts = datetime(2024, 1, 1)
    rows = [
        ("a", None, ts),
        (None, "a", ts),
        ("a", "", ts),
        ("a", "", ts.replace(microsecond=1)),
    ]
    rows += [("", "a", ts), ("ab", "c", None), ("a", "bc", None)]
    df = create_local_dataframe(spark, rows, "a string, b string, t timestamp_ntz")
    hash_parts = [
        part
        for row in df.selectExpr(*keys.row_fingerprint(df.columns)).collect()
        for part in row
    ]
    assert len(set(hash_parts)) == 2 * len(rows)


def test_status_category_requires_exact_match(spark):
    categories = {
        "Fully Paid": "Good Loan",
        "Current": "Good Loan",
        "Charged Off": "Bad Loan",
        "current": "Other",
    }
    assert_expression_results(
        spark, loans.status_category("x"), {**categories, "": "Other", None: None}
    )


def test_term_months_extracts_first_digit_sequence(spark):
    terms = {" 36 months": 36, "0012x7": 12, "600": 600} | dict.fromkeys(
        ["0", "601", "9" * 30, "three years", None]
    )
    assert_expression_results(spark, loans.term_months("x"), terms)


def test_month_numbers_round_trip(spark):
    months = {
        datetime(1, 1, 31): date(1, 1, 1),
        datetime(2023, 12, 31, 23, 59): date(2023, 12, 1),
    }
    assert_expression_results(
        spark,
        calendar.month_of_number(calendar.month_number("x")),
        months,
        "timestamp_ntz",
    )


def test_whole_seconds_round_down(spark):
    lags = {
        datetime(2023, 12, 31, 23, 59, 58, 1): 1,
        datetime(2024, 1, 1, 0, 0, 0, 1): -1,
    }
    assert_expression_results(
        spark,
        calendar.whole_seconds_between(
            "x", sql.timestamp_literal(datetime(2024, 1, 1))
        ),
        lags,
        "timestamp_ntz",
    )


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    special_text = 'it\'s a `\\n` "name".x'
    row = (
        spark.range(1)
        .selectExpr(f"{sql.text(special_text)} AS {sql.quoted(special_text)}")
        .first()
    )
    assert row.asDict() == {special_text: special_text}


def test_timezone_aware_timestamps_are_rejected():
    with pytest.raises(ValueError, match="time zone"):
        sql.timestamp_literal(datetime(2024, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("layout", "written"),
    [("YYYY-MM-DD", " 2021-3-04 "), ("DD/YYYY/MM", "  4/2021/03  ")],
)
def test_parse_date_handles_any_field_order_without_regexp_replace(
    spark, layout, written
):
    assert "regexp_replace" not in parsing.parse_date("x", layout)
    assert_expression_results(
        spark,
        parsing.parse_date("x", layout),
        {written: datetime(2021, 3, 4), f"{written}x": None},
    )
