"""Tests for column expressions: money, discounts, calendar columns, text and strict parsing."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tests.support import at
from tillhouse.functions import dates, money, parsing, text
from tillhouse.functions.discount import discounted_price, register_discount
from tillhouse.sources.schemas import create_local_df


def evaluate_expression(spark, expression, data_type, values):
    """Apply a column expression and return a dict mapping each input value to its result."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.repartition(1).select("value", expression(F.col("value"))).collect())


def round_to_cents(value):
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_unit_price_rounds_half_away_from_zero(spark):
    cases = [
        (cents / 100, units)
        for cents in [*range(-30, 31), 100_5, 999_999_999_99]
        for units in (-4, 1, 2, 3, 8)
    ]
    df = create_local_df(spark, cases, "amount double, units int")
    for amount, units, price in df.select(
        "*", money.unit_price(F.col("amount"), F.col("units"))
    ).collect():
        assert price == round_to_cents(Decimal(str(amount)) / units)


def test_unit_price_is_null_for_zero_units_or_null_inputs(spark):
    df = create_local_df(
        spark, [(1.0, 0), (1.0, None), (None, 2)], "amount double, units int"
    ).repartition(1)
    assert df.select(
        money.unit_price(F.col("amount"), F.col("units"))
    ).distinct().collect() == [(None,)]


def test_sum_cents_is_exact_and_returns_zero_for_all_nulls(spark):
    total = money.sum_cents(money.to_cents(F.col("amount")))
    amounts = create_local_df(spark, [(0.1,)] * 30 + [(None,)], "amount double")
    assert amounts.agg(total).first()[0] == 3.0
    assert amounts.where("amount IS NULL").agg(total).first()[0] == 0.0


def test_money_text_has_two_decimals_and_no_exponent(spark):
    expected = {
        1234.5: "1234.50",
        -3.0: "-3.00",
        0.0: "0.00",
        1e10: "10000000000.00",
        None: None,
    }
    assert evaluate_expression(spark, money.money_text, "double", expected) == expected


def test_discount_is_exact_in_sql_and_column_apis(spark):
    register_discount(spark)
    prices = spark.range(-500, 2500).select((F.col("id") / 100).alias("price"))
    sql_expr = F.expr("CAST(round(apply_discount(price), 2) AS DOUBLE)")
    for price, *results in prices.select(
        "price", discounted_price(F.col("price")), sql_expr
    ).collect():
        assert results == [round_to_cents(Decimal(str(price)) * Decimal("0.90"))] * 2


def test_discount_accepts_high_precision_and_extreme_doubles(spark):
    register_discount(spark)
    results = spark.sql(
        "SELECT apply_discount(1.23456), apply_discount(1e300), apply_discount(1e-30)"
    ).first()
    assert results == (1.111104, 1e300 * 0.9, 1e-30 * 0.9)


def test_discount_can_be_registered_in_catalog_with_custom_rate(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS pricing")
    register_discount(spark, "pricing.clearance", Decimal("0.25"))
    assert spark.newSession().sql("SELECT pricing.clearance(10.0D)").first()[
        0
    ] == Decimal("7.5")


def test_calendar_columns_extract_date_parts_and_propagate_nulls(strained):
    expected = {
        at("2023-12-31 23:59:59.999999"): (2023, 12, 4, "Dec"),
        at("2024-01-01"): (2024, 1, 1, "Jan"),
        at("2024-05-15"): (2024, 5, 2, "May"),
        None: (None, None, None, None),
    }

    def build_calendar_struct(value):
        return F.struct(*dates.calendar_columns(value).values())

    assert (
        evaluate_expression(strained, build_calendar_struct, "timestamp_ntz", expected)
        == expected
    )


def test_time_spans_ignore_daylight_saving_time(strained):
    start = dates.timestamp_ntz_lit(at("2024-03-09 23:00"))
    end = dates.timestamp_ntz_lit(at("2024-03-10 02:30:00.5"))
    expressions = (
        dates.seconds_between(start, end),
        dates.days_between(start, end),
        dates.month_start(end),
    )
    assert strained.range(1).select(*expressions).first() == (
        3.5 * 3600 + 0.5,
        1,
        date(2024, 3, 1),
    )


def test_email_validation_domain_extraction_and_normalization(spark):
    # These email addresses are synthetic test data.
    expected = {
        " Ann@Shop.example ": (True, "Shop.example ", "ann@shop.example"),
        "a@b@c": (True, "b", None),
        "a@": (True, "", None),
        "@b": (True, "b", None),
        "none": (False, None, None),
        None: (False, None, None),
    }

    def parse_email(email):
        return F.struct(
            text.is_email(email), text.email_domain(email), text.normalize_email(email)
        )

    assert evaluate_expression(spark, parse_email, "string", expected) == expected


def test_full_name_requires_both_names_unless_skip_missing(spark):
    def build_full_names(first):
        return F.array(
            text.full_name(first, F.lit("Lee")),
            text.full_name(first, F.lit("Lee"), skip_missing=True),
        )

    assert evaluate_expression(spark, build_full_names, "string", ["Ann", None]) == {
        "Ann": ["Ann Lee"] * 2,
        None: [None, "Lee"],
    }


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        (
            "int",
            {" -007 ": -7, "999999999": 999999999},
            ["1234567890", "+1", "1.0", "3\n", "\t3", "٣", ""],
        ),
        (
            "double",
            {"12": 12.0, "-0.5": -0.5},
            ["1.234", "1.", ".5", "NaN", "1e3", "1,50", "1234567890123"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-02-29": at("2024-02-29"),
                "1900-01-01 23:59:59": at("1900-01-01 23:59:59"),
            },
            [
                "2023-02-29",
                "1899-12-31",
                "2024-1-1",
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
            ],
        ),
        ("array<int>", {}, ["[1]"]),
    ],
)
def test_parse_text_accepts_only_strict_formats(spark, kind, fitting, misfits):
    expected = fitting | dict.fromkeys([*misfits, None])
    parsed = evaluate_expression(
        spark,
        lambda value: parsing.parse_text(value, DataType.fromDDL(kind)),
        "string",
        expected,
    )
    assert parsed == expected


def test_json_parsing_requires_single_well_formed_object(spark):
    # These invalid payloads are synthetic test data.
    invalid = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"},{"a":"2"}',
        '{"a":"1"}]',
        "{'a':'1'}",
        '[{"a":"1"}]',
        "null",
        "",
    ]
    expected = {
        ' {"a":"1","b":{"c":2},"b":null} ': (["a", "b"], "1"),
        '{"a":1,"A":"2"}': (["a", "A"], None),
        "{}": ([], None),
    } | dict.fromkeys(invalid, (None, None))

    def parse_json(value):
        return F.struct(
            parsing.json_field_names(value), parsing.json_string_field(value, "a")
        )

    assert evaluate_expression(spark, parse_json, "string", expected) == expected
