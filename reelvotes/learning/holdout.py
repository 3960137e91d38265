"""Leave-last-out split: hold out each user's most recent row for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelvotes.operators.joins import lookup_join
from reelvotes.operators.votes import materialize_by_user
from reelvotes.workspace import materialize


def split_latest_holdout(
    ratings: DataFrame, eligible: str = "true", min_rows: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split ``ratings``, which has one row per user and movie, into training and holdout sets.

    For each user with at least ``min_rows`` rows matching the SQL predicate ``eligible``, the latest
    matching row is held out. Null timestamps sort oldest, and ties go to the higher ``movie_id``.
    """
    ratings = materialize_by_user(ratings)
    latest = (
        ratings.filter(eligible)
        .groupBy("user_id")
        .agg(
            expr("count(*) AS size"),
            expr("max(struct(timestamp_val, movie_id)).movie_id AS latest_movie"),
        )
        .filter(f"size >= {min_rows}")
    )
    with_latest = lookup_join(ratings, materialize(latest), "user_id", how="left")
    flagged = materialize(
        with_latest.selectExpr(
            "user_id", "movie_id", "rating", "movie_id <=> latest_movie AS held_out"
        )
    )
    return flagged.filter("NOT held_out").drop("held_out"), flagged.filter(
        "held_out"
    ).drop("held_out")
