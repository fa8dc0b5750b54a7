"""Tests for column expressions and config validation."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playworth.config import Assumptions, OfferPolicy, PlayScope, Segmentation
from playworth.functions import dates, money, numbers, text
from tests.helpers import make_df


def evaluate_expression(spark, expression, sql_type, values):
    df = make_df(spark, list(enumerate(values)), position="int", value=sql_type)
    return [
        row[1]
        for row in sorted(df.select("position", expression(F.col("value"))).collect())
    ]


def assert_expression_results(spark, expression, sql_type, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, sql_type, cases),
                strict=True,
            )
        )
        == cases
    )


def test_parse_amount_is_strict(spark):
    valid = {"1,234.5": 1234.5, " 7 ": 7, "1.5E+2": 150, "-.5": -0.5, "+3.": 3}
    missing = dict.fromkeys(
        [None, "", " ", "NA", "N/A", "NULL", "null", "NaN", " nan"], 0
    )
    invalid = dict.fromkeys(
        ["abc", "41f", "inf", "1e999", "na", "5\n", "\t5", ",", "٣", "1 2"]
    )
    assert_expression_results(
        spark, text.parse_amount, "string", valid | missing | invalid
    )


def test_parse_number_rejects_thousands_separator(spark):
    assert_expression_results(
        spark,
        text.parse_number,
        "string",
        {" 2.0": 2, "1,0": None, "3d": None, "NaN": None},
    )


def test_parse_date_accepts_only_exact_iso_dates(spark):
    invalid = [
        "2026-02-30",
        "2026-1-5",
        "2026-01-05 ",
        "2026-01-05T00",
        "2026",
        "0000-01-01",
        None,
    ]
    assert_expression_results(
        spark,
        text.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_weeks_start_on_monday(spark):
    cases = {
        date(2025, 12, 7): date(2025, 12, 1),
        date(2025, 12, 8): date(2025, 12, 8),
        date(2026, 1, 1): date(2025, 12, 29),
    }
    assert_expression_results(spark, dates.week_start, "date", cases)


@pytest.mark.usefixtures("spread_out")
def test_midnight_timestamp_maps_to_same_day_in_any_time_zone(spark):
    # This midnight falls in a daylight saving gap in the session time zone.
    cases = {
        datetime(2025, 9, 7): date(2025, 9, 7),
        datetime(2025, 9, 7, 0, 0, 0, 1): date(2025, 9, 8),
    }
    assert_expression_results(spark, dates.first_midnight, "timestamp_ntz", cases)


def test_offer_amount_does_not_round_up_exact_multiples(spark):
    assert_expression_results(
        spark,
        money.offer_amount,
        "double",
        {10: 10, 100: 10, 100.01: 20, 300: 30, 0: 0, -5: 0},
    )
    policy = OfferPolicy(rate=0.25, step=5)
    assert_expression_results(
        spark,
        lambda value: money.offer_amount(value, policy),
        "double",
        {20: 5, 21: 10},
    )


def test_undefined_ratios_return_zero_or_null(spark):
    numerator = F.lit(10)
    cases = {4: 2.5, 0: 0, None: 0, 1e-320: 0}
    assert_expression_results(
        spark, lambda value: numbers.ratio_or_zero(numerator, value), "double", cases
    )
    assert_expression_results(
        spark,
        lambda value: numbers.ratio_or_null(numerator, value),
        "double",
        {4: 2.5, 0: None},
    )


def test_round_metric_rounds_half_away_from_zero_despite_float_error(spark):
    assert_expression_results(
        spark,
        numbers.round_metric,
        "double",
        {2.5: 3, -2.5: -3, 16.499999999999996: 17, 2.4999: 2},
    )
    assert_expression_results(
        spark,
        lambda value: numbers.round_metric(value, 2),
        "double",
        {1.005: 1.01, None: None},
    )


def test_round_metric_avoids_double_rounding(spark):
    assert_expression_results(
        spark, numbers.round_metric, "double", {16.4999997: 16, -16.499999999997: -16}
    )
    assert_expression_results(
        spark,
        lambda value: numbers.round_metric(value - 1, 2, 1.0),
        "double",
        {1.005: 0.01},
    )


def test_deterministic_sum_is_exact_under_any_partitioning(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(3, 3) for _ in range(5000)]
    df = make_df(spark, [(value,) for value in values], value="double")
    total = numbers.deterministic_sum(F.col("value"))
    assert {df.repartition(n).agg(total).first()[0] for n in (1, 3, 16)} == {
        math.fsum(values)
    }


@pytest.mark.parametrize(
    "build",
    [
        lambda: PlayScope(date(2026, 1, 1), date(2025, 1, 1), ("S",), "P"),
        lambda: PlayScope(date(2025, 1, 1), date(2025, 1, 1), (), "P"),
        lambda: PlayScope(
            date(2025, 1, 1), date(2025, 1, 1), ("S",), "P", default_rtp=96
        ),
        lambda: OfferPolicy(step=0),
        lambda: Segmentation(max_clusters=0),
        lambda: Segmentation(min_weekly_theo=-1),
        lambda: Assumptions(redemption_rate=30),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()
