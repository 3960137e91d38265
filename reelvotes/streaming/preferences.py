"""Incremental updates to each user's preferred genre as votes arrive or are revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelvotes.operators.changes import VOTE_CHANGES_SCHEMA, update_totals, vote_changes
from reelvotes.operators.joins import lookup_join
from reelvotes.operators.ranking import first_per_group
from reelvotes.operators.votes import USER_MOVIE_KEY, latest_votes
from reelvotes.recommend.by_genre import FAVOURITE_FIRST
from reelvotes.sources.keyed_table import KeyedTable
from reelvotes.streaming.sinks import upsert_sink


def preference_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`maintain_preferred_genre`."""
    schema = "user_id bigint, preferred_genre string, user_avg_rating double, genre_count bigint"
    return KeyedTable(spark, path, schema, ("user_id",))


def maintain_preferred_genre(
    votes: DataFrame, genres: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Maintain each user's preferred genre, based on their latest vote for each movie.

    ``genres`` is a static table of distinct ``movie_id`` and ``genre`` pairs. Each batch looks up only the votes it
    may replace and applies the deltas to the stored totals per user and genre, without rescanning user history.
    """
    current_votes = KeyedTable(
        table.spark, f"{table.path}/votes", VOTE_CHANGES_SCHEMA, tuple(USER_MOVIE_KEY)
    )
    schema = "user_id bigint, genre string, votes bigint, stars double"
    keys = ("user_id", "genre")
    totals = KeyedTable(
        table.spark, f"{table.path}/totals", schema, keys, found_by=("user_id",)
    )

    def update_preferences(batch: DataFrame, version: int) -> DataFrame:
        incoming = latest_votes(batch)
        current_votes.commit(
            version,
            vote_changes(current_votes.read(version, matching=incoming), incoming),
        )
        changes = current_votes.changes(version)
        genre_changes = lookup_join(changes, genres, "movie_id")
        totals.commit(
            version,
            update_totals(totals.read(version, matching=changes), genre_changes, *keys),
        )
        genre_means = totals.changes(version).selectExpr(
            "user_id",
            "genre AS preferred_genre",
            "stars / votes AS user_avg_rating",
            "votes AS genre_count",
        )
        return first_per_group(genre_means, ["user_id"], FAVOURITE_FIRST)

    return upsert_sink(votes, table, update_preferences)
