"""Queries for incremental loads and upserts into existing tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelvotes.plans import maintenance
from reelvotes.queries import sql_terms as sql
from reelvotes.sources.dataset import Dataset
from reelvotes.sources.layouts import PARQUET, RATINGS_BY_YEAR, load_table
from reelvotes.workspace import create_temp_database, new_temp_path


def year_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new ratings into the year-partitioned table, updating only the partitions that gain rows."""
    data = Dataset(spark, data_dir)
    layout = replace(RATINGS_BY_YEAR, storage=PARQUET)
    table = load_table(
        data.ratings,
        layout,
        create_temp_database(spark, "years"),
        new_temp_path(spark, "years"),
    )
    return maintenance.refresh_year_partitions(table.name, data.new_ratings)


YEAR_PARTITION_REFRESH_SQL = f"""
SELECT {sql.YEAR_RATED} AS year_rated, count(*) AS row_count, count(*) FILTER (added) AS added_rows,
    coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM (
    SELECT *, false AS added FROM ratings
    UNION ALL
    SELECT *, true FROM (SELECT user_id, movie_id, rating, timestamp_val FROM new_ratings EXCEPT FROM ratings))
GROUP BY ALL"""


def current_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rating per user and movie, handling new, updated, late and duplicate records."""
    return maintenance.update_current_ratings(
        Dataset(spark, data_dir), new_temp_path(spark, "current_ratings")
    )


CURRENT_RATINGS_UPSERT_SQL = f"""
SELECT merged.*, CASE WHEN earlier.rating IS NULL THEN 'inserted'
    WHEN earlier.rating = merged.rating AND earlier.timestamp_val IS NOT DISTINCT FROM merged.timestamp_val
    THEN 'unchanged' ELSE 'updated' END AS status
FROM {sql.latest_votes_sql(sql.ALL_RATINGS)} merged
LEFT JOIN {sql.latest_votes_sql("ratings")} earlier USING (user_id, movie_id)"""


def movie_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-movie means in weekly batches, using only each user's latest rating."""
    return maintenance.update_movie_stats(
        Dataset(spark, data_dir), new_temp_path(spark, "movie_stats")
    )


MOVIE_STATS_INCREMENTAL_SQL = f"""
SELECT movie_id, count(*) AS num_ratings, avg(merged.rating) AS avg_rating,
    count(earlier.rating) AS previous_ratings, avg(earlier.rating) AS previous_avg_rating
FROM {sql.latest_votes_sql(sql.ALL_RATINGS)} merged
LEFT JOIN {sql.latest_votes_sql("ratings")} earlier USING (user_id, movie_id)
GROUP BY movie_id"""


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer raw movies file into the catalogue and return one row per movie."""
    return maintenance.update_catalogue(
        Dataset(spark, data_dir), new_temp_path(spark, "catalogue")
    )


CATALOGUE_UPSERT_SQL = f"""
WITH earlier AS (
    FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1)
SELECT movie_id, coalesce(newer.title, earlier.title) AS title, coalesce(newer.genres, earlier.genres) AS genres,
    CASE WHEN earlier.movie_id IS NULL THEN 'inserted' WHEN newer.movie_id IS NULL THEN 'kept'
        WHEN newer.title = earlier.title AND newer.genres = earlier.genres THEN 'unchanged' ELSE 'updated' END AS status
FROM earlier FULL JOIN {sql.LATEST_CATALOGUE} newer USING (movie_id)"""
