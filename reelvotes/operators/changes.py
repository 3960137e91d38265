"""Change detection between an incoming batch and an existing table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from reelvotes.operators.votes import USER_MOVIE_KEY

# Storage schema for the output of :func:`vote_changes`. Doubles support both whole and half-star ratings.
VOTE_CHANGES_SCHEMA = "user_id bigint, movie_id bigint, rating double, timestamp_val bigint, replaced_rating double"


def vote_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming votes that are new or newer than the current ones, with the ``replaced_rating``.

    Both inputs must hold one valid vote per user and movie.
    """
    existing = current.selectExpr(
        *USER_MOVIE_KEY, "rating AS replaced_rating", "timestamp_val AS replaced_time"
    )
    # Structs compare field by field with nulls first, so a vote with a null timestamp is the oldest.
    is_newer = "struct(timestamp_val, rating) > struct(replaced_time AS timestamp_val, replaced_rating AS rating)"
    return (
        incoming.join(existing, USER_MOVIE_KEY, "left")
        .filter(is_newer)
        .drop("replaced_time")
    )


def update_totals(totals: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`vote_changes` output to ``votes`` and ``stars`` per key. An updated vote changes only ``stars``."""
    deltas = changes.selectExpr(
        *keys,
        "bigint(replaced_rating IS NULL) AS votes",
        "rating - zeroifnull(replaced_rating) AS stars",
    )
    sums = [expr("sum(votes) AS votes"), expr("sum(stars) AS stars")]
    return totals.unionByName(deltas).groupBy(*keys).agg(*sums)


def catalogue_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming entry (one per movie) with a ``status`` of inserted, updated or unchanged."""
    existing = current.selectExpr("movie_id", "struct(title, genres) AS stored")
    status = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN stored = struct(title, genres) THEN 'unchanged'
        ELSE 'updated' END"""
    return incoming.join(existing, "movie_id", "left").selectExpr(
        "movie_id", "title", "genres", f"{status} AS status"
    )


def find_new_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``current``, using null-safe equality.

    ``current`` is first semi-joined to the incoming rows, which avoids shuffling it when the
    incoming batch is small enough for Spark to broadcast.
    """
    row_struct = struct(*incoming.columns).alias("row")
    candidates = incoming.distinct().select(row_struct)
    existing = (
        current.select(row_struct).join(candidates, "row", "left_semi").distinct()
    )
    return candidates.join(existing, "row", "left_anti").select("row.*")
