"""Running aggregates over the vote stream. Each micro-batch upserts the rows that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, sequence, unix_date
from pyspark.sql.streaming import DataStreamWriter

from reelvotes.functions.calendar import rating_date, has_valid_time
from reelvotes.functions.means import sum_totals, mean, population_stddev, vote_totals
from reelvotes.operators.joins import union_all
from reelvotes.operators.ranking import top_k_per_group
from reelvotes.operators.votes import (
    USER_MOVIE_KEY,
    drop_null_ids,
    movie_totals,
    valid_votes,
)
from reelvotes.schemas import MIN_LIKED_RATING, parse_column_types
from reelvotes.sources.keyed_table import KeyedTable
from reelvotes.streaming.sinks import upsert_sink


def movie_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`maintain_movie_stats`."""
    schema = (
        "movie_id bigint, num_ratings bigint, avg_rating double, rating_stddev double"
    )
    return KeyedTable(spark, path, schema, ("movie_id",))


def maintain_movie_stats(votes: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain each movie's rating count, mean and standard deviation. Ratings are not deduplicated."""
    stats = movie_totals(votes.filter("rating IS NOT NULL")).select(
        "movie_id",
        expr("votes AS num_ratings"),
        mean().alias("avg_rating"),
        population_stddev().alias("rating_stddev"),
    )
    return upsert_sink(stats, table)


def daily_genre_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`maintain_daily_genre_activity`."""
    schema = "day date, genre string, votes bigint, rated bigint, stars double"
    return KeyedTable(
        spark, path, schema, ("day", "genre"), found_by=("day",), period="day"
    )


def read_daily_genre_activity(table: KeyedTable) -> DataFrame:
    """Read the vote count and mean rating for each stored day and genre."""
    return table.read().select(
        "day", "genre", expr("votes AS num_ratings"), mean().alias("avg_rating")
    )


def maintain_daily_genre_activity(
    votes: DataFrame, genres: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Maintain each genre's vote totals per UTC day, deduplicating redelivered votes.

    ``genres`` is a static table of distinct ``movie_id`` and ``genre`` pairs. Spark's streaming deduplication would
    send all duplicates of a vote to one task. Instead, each batch is deduplicated with a regular aggregation, which
    drops duplicates before the shuffle, and is then anti-joined against the votes stored for the same days.
    """
    schema = (
        "day date, user_id bigint, movie_id bigint, rating double, timestamp_val bigint"
    )
    seen_votes = KeyedTable(
        table.spark,
        f"{table.path}/votes",
        schema,
        tuple(parse_column_types(schema)),
        period="day",
    )

    def update_daily_totals(batch: DataFrame, version: int) -> DataFrame:
        incoming = batch.withColumns(
            {"day": rating_date(), "rating": col("rating").cast("double")}
        ).distinct()
        seen_votes.commit(
            version,
            incoming.join(
                seen_votes.read(version, matching=incoming),
                seen_votes.columns,
                "left_anti",
            ),
        )
        new_votes = seen_votes.changes(version)
        per_genre = (
            new_votes.groupBy("day", "movie_id")
            .agg(*vote_totals())
            .join(genres, "movie_id")
        )
        return (
            union_all([per_genre, table.read(version, matching=new_votes)])
            .groupBy("day", "genre")
            .agg(*sum_totals())
        )

    return upsert_sink(
        valid_votes(votes).filter(has_valid_time()), table, update_daily_totals
    )


def trending_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`maintain_trending_movies`."""
    schema = "window_start date, rank int, movie_id bigint, num_likers bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ("window_start", "rank"),
        found_by=("window_start",),
        period="window_start",
    )


def build_like_window_masks(votes: DataFrame, window_days: int) -> DataFrame:
    """Build bitmasks of the windows containing a like, per user and movie. Each ``block`` covers 64 start dates."""
    starts = explode(
        sequence(unix_date(rating_date()) - (window_days - 1), unix_date(rating_date()))
    ).alias("start")
    likes = (
        drop_null_ids(votes)
        .filter(has_valid_time() & (col("rating") >= MIN_LIKED_RATING))
        .select(*USER_MOVIE_KEY, starts)
    )
    return likes.groupBy(expr("shiftright(start, 6) AS block"), *USER_MOVIE_KEY).agg(
        expr("bit_or(shiftleft(1L, start & 63)) AS windows")
    )


def maintain_trending_movies(
    votes: DataFrame, table: KeyedTable, window_days: int = 7, k: int = 10
) -> DataStreamWriter:
    """Maintain the top ``k`` movies per sliding window, ranked by the number of distinct users who liked them.

    A window of ``window_days`` starts at each UTC midnight. The stored masks from :func:`build_like_window_masks`
    identify which likes in a batch are new. Counts never decrease, so only a window's previous top ``k`` and the
    movies whose counts changed need to be reranked.
    """
    schema = "block int, user_id bigint, movie_id bigint, windows bigint, added bigint"
    like_masks = KeyedTable(
        table.spark,
        f"{table.path}/likers",
        schema,
        ("block", *USER_MOVIE_KEY),
        period="block",
    )
    schema = "window_start date, movie_id bigint, num_likers bigint"
    count_keys = ("window_start", "movie_id")
    counts = KeyedTable(
        table.spark, f"{table.path}/counts", schema, count_keys, period="window_start"
    )

    def update_top_movies(batch: DataFrame, version: int) -> DataFrame:
        incoming = build_like_window_masks(batch, window_days)
        existing = like_masks.read(version, matching=incoming).selectExpr(
            *like_masks.keys, "windows AS known"
        )
        merged = incoming.join(existing, list(like_masks.keys), "left").selectExpr(
            *like_masks.keys,
            "windows & ~zeroifnull(known) AS added",
            "windows | zeroifnull(known) AS windows",
        )
        like_masks.commit(version, merged.filter("added != 0"))

        bits = like_masks.changes(version).selectExpr(
            "*", "explode(sequence(0, 63)) AS bit"
        )
        bits = bits.filter("getbit(added, bit) = 1")
        deltas = bits.selectExpr(
            "date_from_unix_date(64 * block + bit) AS window_start",
            "movie_id",
            "1L AS num_likers",
        )
        partial_counts = deltas.unionByName(counts.read(version, matching=deltas))
        counts.commit(
            version,
            partial_counts.groupBy(*count_keys).agg(
                expr("sum(num_likers) AS num_likers")
            ),
        )

        changed_counts = counts.changes(version)
        grouped = union_all(
            [changed_counts, table.read(version, matching=changed_counts)]
        ).groupBy(*count_keys)
        candidates = grouped.agg(expr("max(num_likers) AS num_likers"))
        return top_k_per_group(
            candidates, ["window_start"], ["-num_likers", "movie_id"], k
        )

    return upsert_sink(votes, table, update_top_movies)
