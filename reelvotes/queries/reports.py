"""Queries that build the summary report tables from the raw files."""

from pyspark.sql import DataFrame, SparkSession

from reelvotes.operators import reports
from reelvotes.plans.reporting import run_report_from_raw
from reelvotes.queries import sql_terms as sql
from reelvotes.queries.text_jobs import MOVIE_MEAN_JOB_SQL, movie_mean_job
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import new_temp_path

_TITLED_MEANS = f"""(
    SELECT movie_id, coalesce(title, movie_id::VARCHAR) AS title, avg_rating, num_ratings
    FROM ({MOVIE_MEAN_JOB_SQL}) LEFT JOIN {sql.LATEST_CATALOGUE} USING (movie_id))"""


def report_top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most-rated movies from ``movie_mean_job``, including those missing from the catalogue."""
    return reports.report_top_popular(
        movie_mean_job(spark, data_dir), Dataset(spark, data_dir).lines("movies")
    )


REPORT_TOP_POPULAR_SQL = f"""
SELECT {sql.rank_sql("num_ratings DESC, movie_id")}, movie_id, title, num_ratings, avg_rating
FROM {_TITLED_MEANS} QUALIFY rank <= 15"""


def report_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 highest-rated movies from ``movie_mean_job`` with at least 200 ratings, even if uncatalogued."""
    return reports.report_top_rated(
        movie_mean_job(spark, data_dir), Dataset(spark, data_dir).lines("movies")
    )


REPORT_TOP_RATED_SQL = f"""
SELECT {sql.rank_sql("avg_rating DESC, movie_id")}, * FROM {_TITLED_MEANS} WHERE num_ratings >= 200 QUALIFY rank <= 15"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each star rating in the raw ratings file."""
    return reports.rating_distribution(Dataset(spark, data_dir).lines("ratings"))


RATING_DISTRIBUTION_SQL = f"""
WITH stars AS (SELECT trunc(rating) AS star FROM {sql.RATING_FIELDS} WHERE rating IS NOT NULL)
SELECT rating::INT AS rating, count(star) AS num_ratings,
    coalesce(100 * count(star) / (SELECT nullif(count(*), 0) FROM stars), 0) AS pct
FROM range(1, 6) scale(rating) LEFT JOIN stars ON star = rating GROUP BY rating"""


def top_genres_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by rating count from the raw ratings and movies files."""
    data = Dataset(spark, data_dir)
    return reports.top_genres_by_votes(data.lines("ratings"), data.lines("movies"))


TOP_GENRES_BY_VOTES_SQL = f"""
SELECT {sql.rank_sql("count(*) DESC, genre")}, genre, count(*) AS num_ratings
FROM {sql.RATING_FIELDS}
JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM {sql.LATEST_CATALOGUE} WHERE genres <> '')
    USING (movie_id)
GROUP BY genre QUALIFY rank <= 10"""


def votes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 age codes by rating count from the raw ratings and users files."""
    data = Dataset(spark, data_dir)
    return reports.votes_by_age(data.lines("ratings"), data.lines("users"))


VOTES_BY_AGE_SQL = f"""
SELECT {sql.rank_sql("count(*) DESC, age")}, age, count(*) AS num_ratings
FROM {sql.RATING_FIELDS}
JOIN (SELECT user_id, arg_max(age, line_no) AS age FROM {sql.USER_FIELDS} WHERE age IS NOT NULL GROUP BY user_id)
    USING (user_id)
GROUP BY age QUALIFY rank <= 10"""


def gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, rating count and mean rating by gender (M, F), including users with no ratings."""
    data = Dataset(spark, data_dir)
    return reports.gender_summary(data.lines("ratings"), data.lines("users"))


GENDER_SUMMARY_SQL = f"""
SELECT gender, count(DISTINCT user_id) AS num_users, count(rating) AS num_ratings,
    coalesce(avg(rating), 0) AS avg_rating
FROM (VALUES ('M'), ('F')) genders(gender)
LEFT JOIN (SELECT user_id, arg_max(gender, line_no) AS gender FROM {sql.USER_FIELDS} WHERE len(f) >= 2 GROUP BY user_id)
    USING (gender)
LEFT JOIN {sql.RATING_FIELDS} USING (user_id)
GROUP BY gender"""


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by gender and by age code from the raw users file."""
    return reports.user_demographics(Dataset(spark, data_dir).lines("users"))


USER_DEMOGRAPHICS_SQL = f"""
WITH profiles AS (FROM {sql.USER_FIELDS} WHERE len(f) >= 5 AND age IS NOT NULL)
SELECT 'gender' AS dimension, gender AS value, count(*) AS num_users FROM profiles GROUP BY gender
UNION ALL SELECT 'age', age::VARCHAR, count(*) FROM profiles GROUP BY age"""


def summary_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all summary report tables and return the overall metrics."""
    return run_report_from_raw(Dataset(spark, data_dir), new_temp_path(spark, "report"))


SUMMARY_REPORT_RUN_SQL = f"""
SELECT *, coalesce(total_ratings // nullif(total_movies, 0), 0) AS avg_votes_per_movie,
    coalesce(total_ratings // nullif(total_users, 0), 0) AS avg_votes_per_user
FROM (SELECT
    (SELECT count(DISTINCT movie_id) FROM {sql.MOVIE_FIELDS} WHERE len(f) >= 3) AS total_movies,
    (SELECT count(rating) FROM {sql.RATING_FIELDS}) AS total_ratings,
    (SELECT count(age) FROM {sql.USER_FIELDS} WHERE len(f) >= 5 AND gender IN ('M', 'F')) AS total_users)"""
