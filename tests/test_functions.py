"""Tests for column expressions, using synthetic malformed and boundary values."""

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from milepost.functions import attributes, documents, measures, parsing, text
from milepost.operators.frames import create_literal_df
from tests.support.plans import configured
from tests.support.rows import evaluate_expression


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def either_dialect(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_expression_results(spark, expression, expected, input_type="string"):
    assert evaluate_expression(spark, expression, expected, input_type) == expected


def test_parse_ymd_requires_eight_digits_and_a_valid_date(spark, either_dialect):
    valid = {
        "20240115": date(2024, 1, 15),
        " 20240229 ": date(2024, 2, 29),
        "20000229": date(2000, 2, 29),
        "15821010": date(1582, 10, 10),
        "99991231": date(9999, 12, 31),
    }
    nonexistent_dates = [
        "19000229",
        "20230229",
        "20240431",
        "20241301",
        "20240100",
        "00000101",
    ]
    malformed = [
        None,
        "",
        "2024115",
        "120240115",
        "2024-01-15",
        "+2024011",
        "２０２４０１１５",
    ]
    other_whitespace = ["\t20240115", "20240115\n", " 20240115"]
    invalid = dict.fromkeys(nonexistent_dates + malformed + other_whitespace)
    assert_expression_results(spark, parsing.parse_ymd("x"), valid | invalid)


def test_parse_mdy_pads_or_truncates_to_eight_characters(spark, either_dialect):
    valid = dict.fromkeys(
        ["03051985", "3051985", " 3051985 ", "03051985xx"], date(1985, 3, 5)
    )
    invalid = dict.fromkeys([None, "", "351985", "13051985", "02301990", "3/5/1985"])
    assert_expression_results(spark, parsing.parse_mdy("x"), valid | invalid)


def test_numbers_round_half_away_from_zero(spark, either_dialect):
    expected = {
        "12000.5": 12001,
        "0.4": 0,
        "0.5": 1,
        "-0.5": -1,
        "2.4999999999999999999999": 2,
    }
    notations = {
        "1e3": 1000,
        "25E-1": 3,
        "+5": 5,
        " 007 ": 7,
        ".5": 1,
        "5.": 5,
        "0" * 50 + "1": 1,
    }
    assert_expression_results(
        spark, parsing.parse_whole_number("x"), expected | notations
    )


def test_numbers_must_be_decimal_and_fit_64_bits(spark, either_dialect):
    limits = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "1e-999999999": 0}
    too_large = [str(2**63), f"{2**63 - 1}.5", "1e999999999", "9" * 400]
    malformed = [
        None,
        "",
        ".",
        "1,000",
        "NaN",
        "Infinity",
        "0x10",
        "12d",
        "1e",
        "\t5",
        "٥",
    ]
    assert_expression_results(
        spark,
        parsing.parse_whole_number("x"),
        limits | dict.fromkeys(too_large + malformed),
    )


def test_calendar_age_ignores_the_birthday_and_completed_age_does_not(spark):
    dobs = [date(1985, 1, 15), date(1985, 1, 16), None]
    as_of = date(2025, 1, 15)
    assert_expression_results(
        spark,
        attributes.calendar_age("x", as_of),
        dict(zip(dobs, [40, 40, None])),
        "date",
    )
    assert_expression_results(
        spark,
        attributes.completed_age("x", as_of),
        dict(zip(dobs, [40, 39, None])),
        "date",
    )


def test_member_is_stale_after_90_days(spark):
    as_of = date(2025, 1, 15)
    expected = {
        as_of - timedelta(days): flag
        for days, flag in [(-5, "N"), (90, "N"), (91, "Y")]
    }
    assert_expression_results(
        spark, attributes.stale_flag("x", F.lit(as_of)), expected | {None: None}, "date"
    )


def test_age_group_bounds_are_inclusive(spark):
    expected = {
        24: "Under 25",
        25: "25-39",
        39: "25-39",
        40: "40-59",
        59: "40-59",
        60: "60+",
    }
    assert_expression_results(spark, attributes.age_group(F.col("x")), expected, "int")


def test_tier_names(spark):
    expected = {"PLT": "Platinum", "BRZ": "Bronze", "DIA": "Unknown", None: "Unknown"}
    assert_expression_results(spark, attributes.tier_name(F.col("x")), expected)


def test_partner_type_is_alliance_unless_home_airline(spark):
    expected = {" OWNAIR": "INTERNAL"} | dict.fromkeys(
        ["Own Air", "", None], "ALLIANCE_PARTNER"
    )
    assert_expression_results(spark, attributes.partner_type("x", "OwnAir"), expected)


def test_normalize_code_trims_spaces_but_not_tabs(spark):
    assert_expression_results(
        spark,
        text.normalize_code("x"),
        {" méx ": "MÉX", "gld\t": "GLD\t", " ": "", None: None},
    )


def test_format_timestamp_truncates_to_milliseconds_and_ignores_time_zone(spark):
    expected = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000",
        datetime(2024, 1, 1, 0, 0, 0, 500_000): "2024-01-01 00:00:00.500",
        datetime(2024, 1, 1, 0, 0, 0, 999_999): "2024-01-01 00:00:00.999",
    }
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_expression_results(
            spark, text.format_timestamp(F.col("x")), expected, "timestamp_ntz"
        )


def test_record_hash_treats_null_as_empty(spark):
    expected = {None: md5(b"|b").hexdigest(), "é": md5("é|b".encode()).hexdigest()}
    assert_expression_results(spark, text.record_hash("x", F.lit("b")), expected)


def test_mean_rounds_half_up_without_floating_point_error(spark):
    mean_of_1_005 = spark.range(200).select(
        F.when(F.col("id") == 0, 2).otherwise(1).alias("x")
    )
    assert (
        mean_of_1_005.agg(measures.rounded_mean(F.sum("x"), F.count("x"), 2)).first()[0]
        == 1.01
    )


def evaluate_on_documents(spark, lines, expression):
    df = create_literal_df(spark, [(line,) for line in lines], "x string").repartition(
        1
    )
    return dict(
        documents.with_parsed_document(df, "x").select("x", expression).collect()
    )


def test_document_must_be_a_single_strict_json_value(spark):
    valid = ['{"a": 1}', " [1, 2] ", "5", '"text"', "null"]
    malformed = ["", '{"a": 1', "{'a': 1}", "{a: 1}", '{"a": NaN}', '{"a": 01}', "[1,]"]
    malformed += ["{1e50: 1}", '{"a": 01e3}', '{"a": 1.e3}']
    extra_content = ['{"a": 1} x', '{"a": 1}{"a": 2}', "1, 2", "1]", '{"a": 1, "a": 2}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        malformed + extra_content, False
    )
    assert evaluate_on_documents(spark, expected, F.isnotnull("document")) == expected


def test_json_values_are_extracted_as_plain_text(spark):
    text_by_json_value = {
        r'" aé\"b "': ' aé"b ',
        "12.50": "12.5",
        "100.0": "100",
        "1.5e3": "1500",
        "1e21": "1" + "0" * 21,
        "25e-8": "0.00000025",
        "1234567890123456789e0": "1234567890123456789",
        "-12345678901234567.8900E+2": "-1234567890123456789",
        "1234567890" * 4 + "1": "1234567890" * 4 + "1",
        "1.5e-60": "0." + "0" * 59 + "15",
        "0e5": "0",
        r'"\" 1e3, \\"': '" 1e3, \\',
        "true": "true",
        "null": None,
        '[1, {"b": 2}]': '[1,{"b":2}]',
    }
    expected = {f'{{"a": {value}}}': text for value, text in text_by_json_value.items()}
    expected |= {'{"A": 1}': None, '[{"a": 1}]': None}
    assert (
        evaluate_on_documents(spark, expected, documents.json_text("document", "a"))
        == expected
    )


def test_json_types(spark):
    expected = {
        "{}": "object",
        "[]": "array",
        '""': "string",
        "true": "boolean",
        "null": "null",
    }
    expected |= dict.fromkeys(["1", "1.5", "1e3", "1" * 30], "number")
    assert (
        evaluate_on_documents(spark, expected, documents.json_type("document"))
        == expected
    )
