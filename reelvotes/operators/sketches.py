"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from reelvotes.functions.calendar import has_valid_time, rating_year
from reelvotes.operators.genres import known_genres
from reelvotes.operators.joins import lookup_join, union_all
from reelvotes.operators.votes import count_by, drop_null_ids

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REACH_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a movie's count is below 0.04% of that year's votes.
TRACKED_MOVIES = 10_000


def reach_sketches(
    ratings: DataFrame, movies: DataFrame, genre_names: DataFrame
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the raters per genre and year. Sketches from later loads can be appended."""
    votes = (
        drop_null_ids(ratings)
        .filter(has_valid_time())
        .select("user_id", "movie_id", rating_year().alias("year_rated"))
    )
    return (
        lookup_join(votes, known_genres(movies, genre_names), "movie_id")
        .groupBy("genre", "year_rated")
        .agg(hll_sketch_agg("user_id", REACH_PRECISION).alias("sketch"))
    )


def audience_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and year from :func:`reach_sketches`. Null means all genres or years."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("genre", "year_rated").agg(estimate.alias("approx_users"))


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the vote count per user and per movie."""
    counts = union_all(
        count_by(
            ratings.filter(f"{entity}_id IS NOT NULL"), f"{entity}_id", name="votes"
        ).selectExpr(f"'{entity}' AS entity", "votes")
        for entity in ("user", "movie")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        counts.groupBy("entity")
        .agg(
            percentile_approx("votes", fractions, QUANTILE_ACCURACY).alias(
                "num_ratings"
            )
        )
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr("entity", "inline(arrays_zip(percentile, num_ratings))")
    )


def heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find every movie with at least ``min_share`` of a year's votes. Movies just below it may be included.

    Only one frequent-items sketch per task and year is shuffled. The threshold is 10% below
    ``min_share``, a margin larger than the maximum estimation error.
    """
    threshold = 0.9 * min_share
    max_items = math.ceil(1.2 / threshold)
    num_counters = max(TRACKED_MOVIES, 35 * max_items)
    return (
        ratings.filter(col("movie_id").isNotNull() & has_valid_time())
        .groupBy(rating_year().alias("year_rated"))
        .agg(
            expr("count(*) AS votes"),
            expr(f"approx_top_k(movie_id, {max_items}, {num_counters}) AS leaders"),
        )
        .selectExpr(
            "year_rated", "votes", "inline(leaders) AS (movie_id, approx_ratings)"
        )
        .filter(f"approx_ratings >= {threshold}D * votes")
        .drop("votes")
    )
