"""Tests for rounding, calendar fields and code labels."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from reelvotes.functions import calendar, codes, means
from tests.compare import collect_rows


def all_small_means(spark):
    return spark.range(1, 201).selectExpr(
        "id AS rated", "explode(sequence(-id, 5 * id)) AS stars"
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    for rating_sum, rating_count, actual in collect_rows(
        all_small_means(spark).select("stars", "rated", means.rounded_mean())
    ):
        assert actual == float(
            (Decimal(rating_sum) / rating_count).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )


def test_printed_mean_matches_printf(spark):
    for rating_sum, rating_count, actual in collect_rows(
        all_small_means(spark).select("stars", "rated", means.printed_mean())
    ):
        assert actual == float(f"{rating_sum / rating_count:.2f}"), (
            rating_sum,
            rating_count,
        )


def test_format_two_decimals_omits_thousands_separator(spark):
    df = spark.createDataFrame(
        [(1234567.125,), (float("inf"),), (None,)], "value double"
    )
    assert collect_rows(df.select(means.format_two_decimals(col("value")))) == [
        ("1234567.12",),
        ("Infinity",),
        (None,),
    ]


def test_stddev_uses_population_formula(spark):
    ratings_df = spark.createDataFrame(
        [(1, 1), (1, 5), (1, None), (2, 3), (3, None)], "movie_id int, rating int"
    )
    totals_df = ratings_df.groupBy("movie_id").agg(
        *means.vote_totals(), means.sum_of_squares()
    )
    assert dict(
        collect_rows(totals_df.select("movie_id", means.population_stddev()))
    ) == {1: 2.0, 2: 0.0, 3: None}


def test_rating_year_uses_utc_and_is_null_when_out_of_range(spark):
    expected = {
        978_307_199: 2000,
        978_307_200: 2001,
        0: 1970,
        253_402_300_799: 9999,
        253_402_300_800: None,
        -1: None,
    }
    timestamps_df = spark.createDataFrame(
        [(timestamp,) for timestamp in expected], "timestamp_val bigint"
    )
    assert (
        dict(
            collect_rows(timestamps_df.select("timestamp_val", calendar.rating_year()))
        )
        == expected
    )


def test_unknown_age_codes_map_to_oldest_group(spark):
    expected = {1: "Under 18", 45: "45-49", 56: "56+", 30: "56+", None: "56+"}
    ages_df = spark.createDataFrame([(age,) for age in expected], "age int")
    assert dict(collect_rows(ages_df.select("age", codes.age_group()))) == expected
