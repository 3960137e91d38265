"""Approximate queries for cases where exact counts or all-pairs comparisons are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from reelvotes.operators import sketches
from reelvotes.operators.lookalikes import lookalike_users
from reelvotes.queries import sql_terms as sql
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import new_temp_path, save_parquet


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre and year, with totals across both, from stored sketches."""
    data = Dataset(spark, data_dir)
    reach_sketches = sketches.reach_sketches(
        data.ratings, data.movies, data.genre_names
    )
    return sketches.audience_reach(
        save_parquet(reach_sketches, new_temp_path(spark, "reach_sketches"))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of votes per user and per movie, for choosing vote thresholds."""
    return sketches.activity_quantiles(Dataset(spark, data_dir).ratings)


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's heavy hitters (movies with roughly 0.5% of all votes or more), with estimated counts."""
    return sketches.heavy_hitter_movies(Dataset(spark, data_dir).ratings)


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose rated movies have high Jaccard similarity: similar tastes or duplicate accounts."""
    return lookalike_users(Dataset(spark, data_dir).ratings)


APPROX_LOOKALIKE_USERS_SQL = f"""
WITH sets AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {sql.INTERACTIONS} QUALIFY size >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_movies,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY ALL HAVING jaccard >= 0.5"""
