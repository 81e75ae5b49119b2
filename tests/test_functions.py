"""Edge-case tests for column expressions. All test strings are synthetic."""

from __future__ import annotations

import datetime
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from matchmart.functions import dates, measures, parsing, text
from matchmart.functions.keys import surrogate_key
from matchmart.operators.frames import create_literal_df
from tests.support import day, parse_timestamp


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def check(spark, function, cases: dict, data_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate(spark, function("value"), cases, data_type), strict=True
            )
        )
        == cases
    )


def test_parse_date_accepts_only_the_two_exact_formats(spark):
    valid = {"1950-06-05": day("1950-06-05"), "05/06/1950": day("1950-06-05")}
    invalid = [
        "31/02/1990",
        "1900-02-29",
        "1994-6-7",
        "5/6/1950",
        " 1994-06-07",
        "1994-06-07\n",
        "",
    ]
    invalid += [
        "+11994-06-07",
        "1994/06/07",
        "1994-06-07T00",
        "1994-00-10",
        "١٩٩٤-06-07",
        None,
    ]
    check(spark, parsing.parse_date, valid | dict.fromkeys(invalid))
    check(
        spark,
        parsing.is_day_first,
        {"05/06/1950": True, "1950-06-05": False, None: False},
    )


@given(st.lists(st.dates(datetime.date(1000, 1, 1)), max_size=50))
def test_parse_date_round_trips_both_formats(spark, date_values):
    date_strings = [f"{value:%Y-%m-%d}" for value in date_values] + [
        f"{value:%d/%m/%Y}" for value in date_values
    ]
    assert evaluate(spark, parsing.parse_date("value"), date_strings) == date_values * 2


def test_parse_int_accepts_only_digits_with_optional_sign_and_whitespace(spark):
    valid = {" 2": 2, "02": 2, "+2": 2, "-1": -1, "\t3\n": 3, "2147483647": 2**31 - 1}
    invalid = [
        "2.0",
        "NA",
        "90+3",
        "2147483648",
        "1 2",
        "\x002",
        "\xa02",
        "-",
        "",
        None,
    ]
    check(spark, parsing.parse_int, valid | dict.fromkeys(invalid))


def test_parse_bool_accepts_only_true_and_false(spark):
    cases = {" True ": True, "FALSE": False} | dict.fromkeys(
        ["yes", "0", "t", "", "TRUE\t", None]
    )
    check(spark, parsing.parse_bool, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_fails_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cast_expr = parsing.strict_cast("value", IntegerType())
    assert evaluate(session, cast_expr, [7, None], "bigint") == [7, None]
    with pytest.raises(SparkRuntimeException, match="no int: 2147483648"):
        evaluate(session, cast_expr, [2**31], "bigint")


def test_is_all_caps_requires_two_adjacent_uppercase_letters(spark):
    cases = {
        "USA": True,
        "ÎLE D'OR": True,
        "U.S.A.": False,
        "McDONALD": False,
        "ÉÎ": False,
    }
    check(spark, text.is_all_caps, cases)


def test_text_normalization_expressions(spark):
    check(spark, text.is_blank, {None: True, "": True, "  ": True, "\t": False})
    check(
        spark,
        text.name_key,
        {" ÎLE  X ": "île  x", "A\t": "a\t", "  ": None, None: None},
    )
    check(spark, text.loose_name, {" ÎLE \t ÇÀ\xa0": "ile ca", "\t": None, None: None})
    check(
        spark,
        text.value_shape,
        {"05/06/1950": "99/99/9999", "N/a é": "A/a é", None: None},
    )


def test_surrogate_key_skips_or_replaces_nulls(spark):
    schema = "a date, b int, c string, d boolean"
    df = create_literal_df(spark, [(day("1950-06-01"), None, "É", True)], schema)
    keys_df = df.select(
        surrogate_key(df.columns), surrogate_key(df.columns, {"b": "NA"})
    )
    hash_inputs = ["1950-06-01|É|true", "1950-06-01|NA|É|true"]
    assert list(keys_df.first()) == [
        hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
    ]


def test_date_expressions(spark):
    check(
        spark, dates.decade, {day("1990-01-01"): 1990, day("1989-12-31"): 1980}, "date"
    )
    timestamps = [
        parse_timestamp("1999-12-31 23:59:59.5"),
        parse_timestamp("2000-01-02 01:02:03.9"),
    ]
    elapsed_seconds = dates.seconds_since(F.lit(day("2000-01-01")), "value")
    assert evaluate(spark, elapsed_seconds, timestamps, "timestamp_ntz") == [-1, 90_123]


def test_safe_ratio_rounds_half_away_from_zero(spark):
    odd_numbers_df = spark.range(-20_001, 20_002, 2)
    expected = (F.col("id") + F.signum("id")) / 2 / 10_000
    assert odd_numbers_df.where(
        measures.safe_ratio("id", F.lit(20_000)) != expected
    ).isEmpty()
    assert evaluate(
        spark, measures.safe_ratio(F.lit(1), "value"), [0, None], "int"
    ) == [None, None]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 1], False),
        ([None, None], False),
        ([1, None], True),
        ([1, 2], True),
        ([], False),
    ],
)
def test_has_multiple_values_counts_null_as_a_value(spark, values, expected):
    assert evaluate(spark, measures.has_multiple_values("value"), values, "int") == [
        expected
    ]
