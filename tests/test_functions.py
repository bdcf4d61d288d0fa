"""Test column functions on individual values. The edge-case strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.functions import clock, numbers, text
from tests import tables
from tests.checks import settings


def apply_to_values(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, [row[0] for row in df.select(function(F.col("value"))).collect()])
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_parses_plain_decimals_only(spark, ansi):
    valid_cases = {
        "12": 12,
        " 7 ": 7,
        "+5": 5,
        "12.0": 12,
        "-3.7": -3,
        "1999.7": 1999,
        "5.": 5,
        ".5": 0,
        "-.5": 0,
    }
    valid_cases |= {
        "0" * 40 + "9": 9,
        "1." + "9" * 40: 1,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NA",
        "1e3",
        "12d",
        "7,5",
        ".",
        "-",
        "1.2.3",
        "1 2",
        "\t4",
        "4\n",
        "٣",
        "2147483648",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_to_values(spark, text.lenient_int, "string", list(expected))
            == expected
        )


def test_lenient_int_accepts_numeric_types(spark):
    doubles = {-3.7: -3, 1e7: 10_000_000, 1e10: None, float("inf"): None}
    assert apply_to_values(spark, text.lenient_int, "double", list(doubles)) == doubles
    assert apply_to_values(spark, text.lenient_int, "bigint", [5, 2**40]) == {
        5: 5,
        2**40: None,
    }


def test_code_normalization_trims_only_surrounding_spaces(spark):
    expected = {" v1x ": "V1X", "a b": "A B", "äß": "ÄSS", "  ": "", None: None}
    expected |= {"v1x\t": "V1X\t", "\N{NO-BREAK SPACE}a": "\N{NO-BREAK SPACE}A"}
    assert apply_to_values(spark, text.tidy_code, "string", list(expected)) == expected


def test_upper_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert apply_to_values(spark, text.upper_case, "string", ["iä"]) == {"iä": "IÄ"}
    finally:
        locale.setDefault(original_locale)


def test_carrier_code_keeps_only_uppercase_letters_and_digits(spark):
    expected = {
        "aa": "",
        "Aa1": "A1",
        " A A ": "AA",
        "9E*": "9E",
        "a1b2": "12",
        None: None,
    }
    assert (
        apply_to_values(spark, text.carrier_code, "string", list(expected)) == expected
    )
    assert apply_to_values(
        spark, lambda code: text.carrier_code(code, upper_first=True), "string", ["a1*"]
    ) == {"a1*": "A1"}


def test_carrier_name_normalizes_null_placeholders_and_whitespace(spark):
    expected = {" NULL ": None, "N/A": None, " ": None, "null": "null", "n/a": "n/a"}
    expected |= {"\tNULL": " NULL", "A \t B": "A B"}
    assert (
        apply_to_values(spark, text.carrier_name, "string", list(expected)) == expected
    )


def test_micros_to_date_uses_utc(spark):
    expected = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        tables.date_micros("2024-03-01") - 1: date(2024, 2, 29),
    }
    expected |= dict.fromkeys([None, 2**63 - 1, -(2**63)])
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert (
            apply_to_values(spark, clock.micros_to_date, "bigint", list(expected))
            == expected
        )


def test_second_of_day_ignores_date_part(spark):
    expected = {
        tables.clock_micros("14:45") + 999_999: 53_100,
        tables.clock_micros("24:00"): 0,
    }
    expected |= {-1: 86_399, 60_000_000: 60, None: None}
    assert (
        apply_to_values(spark, clock.second_of_day, "bigint", list(expected))
        == expected
    )


def test_epoch_seconds_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        seconds = apply_to_values(
            spark, clock.epoch_seconds, "timestamp_ntz", [dst_gap_time]
        )
    assert (
        seconds[dst_gap_time] == (dst_gap_time - datetime(1970, 1, 1)).total_seconds()
    )


def test_within_half_day_treats_twelve_hour_offset_as_late(spark):
    expected = {43_200: 43_200, -43_200: 43_200, 43_201: -43_199, -85_200: 1_200, 0: 0}
    assert (
        apply_to_values(spark, clock.within_half_day, "bigint", list(expected))
        == expected
    )


def test_integer_division_edge_cases(spark):
    assert apply_to_values(
        spark, lambda value: numbers.div_toward_zero(value, 60), "int", [-90, -30]
    ) == {-90: -1, -30: 0}
    floors = {-1: -15, 14: 0, 15: 15, -(2**31): -2_147_483_655}
    assert (
        apply_to_values(
            spark, lambda value: numbers.floor_to(value, 15), "int", list(floors)
        )
        == floors
    )
