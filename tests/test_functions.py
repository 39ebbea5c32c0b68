"""Test column expressions. All phone numbers and chat messages are synthetic."""

from datetime import date
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F

from clicktill.functions import numbers, phones, text, times
from clicktill.functions.json_values import is_given
from clicktill.period import Period
from tests.support import create_df, settings, collect_tuples, utc


def assert_expression_results(spark, expression, cases, input_type="string"):
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert (
        dict(collect_tuples(input_df.select("value", expression.alias("result"))))
        == cases
    )


def test_extracts_first_valid_mobile_number(spark):
    cases = {
        "sđt +84 909 123 456 nhé": "0909123456",
        "+84 31 234 5678": "0312345678",
        "84912345678": "0912345678",
        "0909.123.456": "0909123456",
        "0909-123-456": "0909123456",
        "10909123456": "0909123456",
        "0909123456, 0912345678": "0909123456",
        "0123456789 hoặc 0912345678": "0912345678",
        "0909123456 0912345678": None,
        "0909123456 2 người": None,
        "+84 0909123456": None,
        "02438123456": None,
        "909123456": None,
        "(090) 912 3456": None,
        "09091２3456": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, phones.extract_mobile_number("value"), cases)


def test_normalizes_phone_numbers_without_validation(spark):
    cases = {
        "+84 909 123 456": "0909123456",
        "909123456": "0909123456",
        "(090) 912 3456": "0909123456",
        "+84 0909123456": "00909123456",
        "849123456": "09123456",
        "12": "012",
        "n/a": None,
        "": None,
    }
    assert_expression_results(spark, phones.normalize_phone(F.col("value")), cases)


def test_parse_money_rounds_half_even_and_rejects_java_specific_literals(spark):
    cases = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        " 7 ": 7,
        "5.000": 5,
        "48e3": 48000,
        ".5": 0,
    }
    cases |= {
        "9999999999999.4999": 9999999999999,
        "2.50000000000000000001": 3,
        "1e-999999999": 0,
    }
    cases |= dict.fromkeys(["5,000", "90d", "1f", "NaN", "Infinity", "0x10", "", "1e"])
    assert_expression_results(spark, numbers.parse_money(F.col("value")), cases)


@pytest.mark.parametrize("places", [0, 1, 2])
def test_ratio_rounds_exact_quotient(spark, places):
    rng = Random(0)
    pairs = [
        (rng.randint(-300, 300), rng.choice([-8, 2, 3, 8, 40, 200])) for _ in range(300)
    ]
    pairs += [(10**18 + 5 * 10**15 - 1, 10**18), (201, 200), (0, 5)]
    ratios = create_df(
        spark, "a bigint, b bigint", [*pairs, (1, 0), (None, 1), (1, None)]
    ).select(
        numbers.ratio("a", "b", places).alias("away"),
        numbers.ratio("a", "b", places, half_even=True).alias("even"),
    )

    def compute_expected(a, b):
        scaled = Fraction(a, b) * 10**places
        half_up = floor(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1)
        return half_up / 10**places, round(scaled) / 10**places

    assert (
        collect_tuples(ratios)
        == [compute_expected(*pair) for pair in pairs] + [(None, None)] * 3
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_time_functions_are_independent_of_session_time_zone(spark, session_zone):
    timestamp_cases = {
        "2026-03-08T02:30:00": utc("2026-03-08T02:30"),
        "2026-03-02 08:15": utc("2026-03-02T08:15"),
        "2026-03-02T08:15+07": utc("2026-03-02T01:15"),
        "2026-03-02T08:15:00+07:00": utc("2026-03-02T01:15"),
        "2026-03-02T08:15:00.25+0000": utc("2026-03-02T08:15:00.250"),
        "2026-03-02": utc("2026-03-02"),
        "2026-06-21T10:30:00,5Z": utc("2026-06-21T10:30:00.500"),
        "20260621T103007Z": utc("2026-06-21T10:30:07"),
        "20260621T1030-0130": utc("2026-06-21T12:00"),
        "20260621": utc("2026-06-21"),
    }
    timestamp_cases |= dict.fromkeys(
        ["2026-0621", "20260621T10:30", "1782012600", "2026-06-21Z"]
    )
    timestamp_cases |= dict.fromkeys(
        ["2026", "08:15:00", "2026-02-30", "2026-03-02T25:00", "now", ""]
    )
    # Asia/Ho_Chi_Minh is UTC+7 today but was UTC+8 in 1969.
    local_midnight = utc("2026-06-19T17:00")
    before_epoch = utc("1969-12-31T15:59:59.5")
    zone = "Asia/Ho_Chi_Minh"
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_expression_results(
            spark,
            times.parse_timestamp(F.col("value"), allow_date=True),
            timestamp_cases,
        )
        assert_expression_results(
            spark, times.parse_timestamp(F.col("value")), {"2026-03-02": None}
        )
        date_cases = {
            local_midnight: date(2026, 6, 20),
            before_epoch: date(1969, 12, 31),
        }
        assert_expression_results(
            spark, times.local_date("value", zone), date_cases, "timestamp"
        )
        time_cases = {local_midnight: "00:00", before_epoch: "23:59"}
        assert_expression_results(
            spark, times.local_clock("value", zone), time_cases, "timestamp"
        )


def test_from_epoch_millis_returns_null_for_invalid_values(spark):
    cases = {
        1782012600000: utc("2026-06-21T03:30"),
        0: None,
        2**62: None,
        -(2**62): None,
    }
    assert_expression_results(
        spark, times.from_epoch_millis(F.col("value")), cases, "bigint"
    )


def test_from_epoch_millis_preserves_values_in_spark_timestamp_range(spark):
    cases = {millis: millis for millis in (10**15, -(10**15), 9 * 10**15)}
    assert_expression_results(
        spark, F.unix_millis(times.from_epoch_millis(F.col("value"))), cases, "bigint"
    )


def test_is_given_distinguishes_falsy_json_values_from_their_string_forms(spark):
    cases = dict.fromkeys(
        ["false", "0", "0.0", "0e0", '""', "[]", "{ }", "null"], False
    )
    cases |= dict.fromkeys(['"0"', '" "', '"false"', '"{}"'], True)
    cases |= dict.fromkeys(['{"x":null}', "[0]", "true", "1"], True)
    assert_expression_results(
        spark, is_given(F.parse_json("value")).eqNullSafe(True), cases
    )


def test_strips_composed_and_decomposed_accents(spark):
    cases = {"Đặt LỊCH": "dat lich", "giá ưu đãi": "gia uu dai"}
    assert_expression_results(spark, text.strip_accents("value"), cases)


def test_word_bigrams_ignore_separators(spark):
    lines = create_df(spark, "line string", [("a, b\n3 giá",), ("one",), ("",)])
    bigrams = lines.select(text.tokenize_words("line").alias("words")).select(
        text.word_bigrams("words")
    )
    assert collect_tuples(bigrams) == [(["a b", "b giá"],), ([],), ([],)]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2026, 6, 2), date(2026, 6, 1))
