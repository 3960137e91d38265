"""Queries that replay all archived input through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reelvotes.operators.genres import known_genres
from reelvotes.queries import sql_terms as sql
from reelvotes.sources.dataset import Dataset
from reelvotes.streaming import aggregates, ingest, preferences, sessions
from reelvotes.streaming.replay import replay_lines, replay_votes
from reelvotes.workspace import materialize, new_temp_path


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rating files into a year-partitioned table, quarantining malformed lines."""
    output_dir = new_temp_path(spark, "ingest")
    replay_lines(
        Dataset(spark, data_dir).lines("ratings"),
        lambda lines: ingest.ingest_ratings(lines, f"{output_dir}/ratings"),
        lambda lines: ingest.quarantine_ratings(lines, f"{output_dir}/quarantine"),
    )
    return ingest.read_ingested_ratings(spark, f"{output_dir}/ratings")


STREAM_INGEST_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, timestamp_val, {sql.YEAR_RATED} AS year_rated FROM {sql.RATING_FIELDS}
WHERE {sql.IDS_NOT_NULL} AND rating IS NOT NULL"""


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's running rating count, mean and standard deviation."""
    table = aggregates.movie_stats_table(spark, new_temp_path(spark, "movie_stats"))
    replay_votes(
        Dataset(spark, data_dir).new_ratings,
        lambda df: aggregates.maintain_movie_stats(df, table),
    )
    return table.read()


STREAM_MOVIE_STATS_SQL = """
SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating, stddev_pop(rating) AS rating_stddev
FROM new_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id"""


def stream_daily_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated ratings by genre and event date, including late-arriving records."""
    data = Dataset(spark, data_dir)
    genres = materialize(known_genres(data.movies, data.genre_names))
    table = aggregates.daily_genre_table(spark, new_temp_path(spark, "daily_genres"))
    replay_votes(
        data.new_ratings,
        lambda df: aggregates.maintain_daily_genre_activity(df, genres, table),
    )
    return aggregates.read_daily_genre_activity(table)


STREAM_DAILY_GENRE_ACTIVITY_SQL = f"""
SELECT {sql.DAY_RATED} AS day, genre, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT DISTINCT user_id, movie_id, rating, timestamp_val FROM new_ratings)
JOIN {sql.KNOWN_GENRES} USING (movie_id)
WHERE {sql.IDS_NOT_NULL} AND rating BETWEEN 1 AND 5 AND {sql.VALID_TIME} GROUP BY ALL"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-liked movies per 7-day sliding window, counting distinct users."""
    table = aggregates.trending_table(spark, new_temp_path(spark, "trending"))
    replay_votes(
        Dataset(spark, data_dir).new_ratings,
        lambda df: aggregates.maintain_trending_movies(df, table),
    )
    return table.read()


STREAM_TRENDING_MOVIES_SQL = f"""
SELECT window_start, {sql.rank_sql("count(DISTINCT user_id) DESC, movie_id", "window_start")}, movie_id,
    count(DISTINCT user_id) AS num_likers
FROM (
    SELECT user_id, movie_id, {sql.DAY_RATED} - unnest(range(7))::INT AS window_start
    FROM new_ratings WHERE {sql.IDS_NOT_NULL} AND rating >= 4 AND {sql.VALID_TIME})
GROUP BY window_start, movie_id QUALIFY rank <= 10"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after more than 30 minutes of inactivity."""
    table = sessions.session_table(spark, new_temp_path(spark, "sessions"))
    replay_votes(
        Dataset(spark, data_dir).new_ratings,
        lambda df: sessions.maintain_rating_sessions(df, table),
    )
    return sessions.read_rating_sessions(table)


STREAM_RATING_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, timestamp_val - lag(timestamp_val) OVER (PARTITION BY user_id ORDER BY timestamp_val) AS gap
    FROM new_ratings WHERE user_id IS NOT NULL AND {sql.VALID_TIME}),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY timestamp_val) AS sitting FROM gaps)
SELECT user_id, min(timestamp_val) AS session_start, max(timestamp_val) AS session_end, count(*) AS num_ratings,
    avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting"""


def stream_preferred_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's preferred genre as new and updated ratings arrive."""
    data = Dataset(spark, data_dir)
    genres = materialize(known_genres(data.movies, data.genre_names))
    table = preferences.preference_table(spark, new_temp_path(spark, "preferences"))
    replay_votes(
        data.new_ratings,
        lambda df: preferences.maintain_preferred_genre(df, genres, table),
    )
    return table.read()


STREAM_PREFERRED_GENRE_SQL = f"""
SELECT user_id, genre AS preferred_genre, sum(rating) / count(*) AS user_avg_rating, count(*) AS genre_count
FROM {sql.latest_votes_sql("new_ratings")} JOIN {sql.KNOWN_GENRES} USING (movie_id) GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_avg_rating DESC, genre_count DESC, genre) = 1"""
