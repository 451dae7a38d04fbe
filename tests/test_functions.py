"""Boundary-value tests for column expressions. Malformed inputs are synthetic."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gaugeloom.functions import numbers, text, times
from tests.comparison import assert_same_rows
from tests.inputs import create_dataframe, utc


def assert_function_results(spark, function, cases, data_type="string"):
    input_df = create_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert_same_rows(
        input_df.withColumn("result", function(F.col("value"))), cases.items()
    )


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "-2.7": -2.7,
        " 2\t": 2.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e2": 100.0,
        "1E-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "nan",
        "inf",
        "1_000",
        "1.5d",
        "0x10",
        "1e999",
        "1\n",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    assert_function_results(spark, text.to_number, valid | dict.fromkeys(invalid))


def test_to_integer_accepts_only_64_bit_integers(spark):
    valid = {"+7": 7, "007": 7, str(-(2**63)): -(2**63), str(2**63 - 1): 2**63 - 1}
    assert_function_results(
        spark,
        text.to_integer,
        valid | dict.fromkeys([str(2**63), "7.0", " 7", "", "-"]),
    )


def test_to_count_truncates_toward_zero(spark):
    cases = {
        "12.7": 12,
        "-12.7": -12,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
    }
    assert_function_results(spark, text.to_count, cases)


def test_header_names_are_unquoted_trimmed_and_lowercased(spark):
    cases = {
        'A," b, ""C"" ",': ["a", 'b, "c"', ""],
        "": [""],
        '""': [""],
        "x,,\tY ": ["x", "", "y"],
    }
    assert_function_results(spark, text.header_names, cases)


def test_find_column_index_uses_last_duplicate_header(spark):
    assert_function_results(
        spark,
        lambda line: text.find_column_index(text.header_names(line), "a"),
        {"a,b,A": 2, "a": 0, "b": None},
    )


def test_midpoint_year(spark):
    valid = {
        "1961-1990": 1975,
        "2020": 2020,
        "2030_2039": 2034,
        " 1990 - 2000 ": 1995,
        "x-1950": 1950,
    }
    assert_function_results(
        spark,
        times.midpoint_year,
        valid | dict.fromkeys(["Historical", "", "0", "99999", "2030s", None]),
    )


def test_date_parsing(spark):
    valid = {
        "2020-2-29": utc(2020, 2, 29),
        "1999-7": utc(1999, 7, 1),
        "3/4/2001": utc(2001, 3, 4),
    }
    valid["1899"] = utc(1899, 1, 1)
    invalid = dict.fromkeys(["2021-02-29", "13/1/2001", "0000", "20200101", "99"])
    assert_function_results(
        spark,
        lambda value: times.parse_timestamp(value, times.DATE_FORMATS),
        valid | invalid,
    )


def test_timestamp_parsing_and_iso_formatting(spark):
    cases = {
        "1/27/2025 12:05:00 am": "2025-01-27T00:05:00+00:00",
        "01/27/2025 1:5:9 PM": "2025-01-27T13:05:09+00:00",
        "1/27/2025 7:05": "2025-01-27T07:05:00+00:00",
        "2025-1-27 7:5:3": "2025-01-27T07:05:03+00:00",
        "2025-01-27T07:05:00.000": "2025-01-27T07:05:00+00:00",
        "2025-01-27T07:05:00.5": "2025-01-27T07:05:00.500000+00:00",
        **dict.fromkeys(
            [
                "1/27/2025 0:05:00 AM",
                "1/27/2025 24:00",
                "2025-01-27 07:05:00.5",
                "2025-2-30 1:0:0",
            ]
        ),
    }
    assert_function_results(
        spark,
        lambda value: times.format_iso_timestamp(
            times.parse_timestamp(value, times.TIMESTAMP_FORMATS)
        ),
        cases,
    )


def test_period_end_is_exclusive_and_handles_pre_epoch_timestamps(spark):
    cases = {
        utc(2025, 1, 1, 10): utc(2025, 1, 1, 11),
        utc(1969, 12, 31, 23, 30): utc(1970, 1, 1),
    }
    assert_function_results(
        spark,
        lambda value: times.period_end(value, timedelta(hours=1)),
        cases,
        "timestamp",
    )


def test_naive_datetime_is_treated_as_utc():
    assert times.as_utc(datetime(2025, 3, 1)) == utc(2025, 3, 1)


def test_value_at_threshold_is_not_an_outlier(spark):
    cases = {0.1 + 0.2: False, 0.31: True, -0.11: True}
    assert_function_results(
        spark,
        lambda value: numbers.is_outlier(value, F.lit(0.1), F.lit(0.1), 2),
        cases,
        "double",
    )
