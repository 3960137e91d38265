"""Common filters, deduplication and aggregations of the ratings, used by most jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from reelvotes.functions.codes import has_valid_rating
from reelvotes.functions.means import sum_of_squares, vote_totals
from reelvotes.schemas import MIN_LIKED_RATING, RATING_VALUES
from reelvotes.workspace import materialize

USER_MOVIE_KEY = ["user_id", "movie_id"]


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``movie_id``."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def user_favorites(ratings: DataFrame, min_rating: int = MIN_LIKED_RATING) -> DataFrame:
    """Return the ratings of at least ``min_rating``, keeping duplicates and null ids."""
    return ratings.filter(f"rating >= {min_rating}").select(*USER_MOVIE_KEY, "rating")


def distinct_interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, movie) pairs."""
    return drop_null_ids(ratings).select(*USER_MOVIE_KEY).distinct()


def distinct_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct liked (user, movie) pairs. A later, lower vote does not cancel a like."""
    return distinct_interactions(user_favorites(ratings))


def materialize_by_user(df: DataFrame) -> DataFrame:
    """Materialize ``df`` clustered by ``user_id``, so that per-user sums are reduced before any shuffle.

    A rebalance, unlike a repartition, splits the skewed partition of a very active user.
    """
    return materialize(df.hint("rebalance", "user_id").sortWithinPartitions("user_id"))


def materialize_likes(ratings: DataFrame) -> DataFrame:
    """Materialize :func:`distinct_likes` for jobs that read the result several times."""
    return materialize_by_user(distinct_likes(ratings))


def valid_votes(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null user and movie ids and a rating from 1 to 5."""
    return (
        drop_null_ids(ratings)
        .filter(has_valid_rating())
        .select(*USER_MOVIE_KEY, "rating", "timestamp_val")
    )


def latest_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest valid vote for each (user, movie) pair.

    Votes are ordered by timestamp, with nulls treated as oldest and ties broken by the higher rating.
    """
    if not isinstance(ratings.schema["rating"].dataType, IntegralType):
        latest = (
            valid_votes(ratings)
            .groupBy(USER_MOVIE_KEY)
            .agg(expr("max(struct(timestamp_val, rating)) AS vote"))
        )
        return latest.select(*USER_MOVIE_KEY, "vote.rating", "vote.timestamp_val")
    # Integer ratings have few values, and a max timestamp per value allows hash aggregation, unlike a struct.
    ts_cols = {stars: f"last_{stars}" for stars in reversed(RATING_VALUES)}
    ts_aggs = [
        expr(f"max(if(rating = {stars}, timestamp_val, NULL)) AS {name}")
        for stars, name in ts_cols.items()
    ]
    latest = f"greatest({', '.join(ts_cols.values())})"
    cases = " ".join(f"WHEN {name} THEN {stars}" for stars, name in ts_cols.items())
    return (
        valid_votes(ratings)
        .groupBy(USER_MOVIE_KEY)
        .agg(expr("max(rating) AS highest"), *ts_aggs)
        .selectExpr(
            *USER_MOVIE_KEY,
            f"CASE {latest} {cases} ELSE highest END AS rating",
            f"{latest} AS timestamp_val",
        )
    )


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ``votes``, ``rated``, ``stars`` and ``squares`` for each non-null ``movie_id``."""
    return (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(*vote_totals(), sum_of_squares())
    )


def user_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ``votes``, ``rated`` and ``stars`` for each non-null ``user_id``."""
    return ratings.filter("user_id IS NOT NULL").groupBy("user_id").agg(*vote_totals())


def count_by(df: DataFrame, *keys: str, name: str) -> DataFrame:
    """Count the rows per key into a column called ``name``."""
    return df.groupBy(*keys).agg(expr(f"count(*) AS {name}"))
