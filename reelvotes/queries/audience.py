"""Dashboard queries for audience demographics, genre preferences and trends over time."""

from pyspark.sql import DataFrame, SparkSession

from reelvotes.operators import audience
from reelvotes.queries import sql_terms as sql
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import materialize


def audience_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of vote count, distinct raters and mean rating by genre, gender and age, with all subtotals."""
    data = Dataset(spark, data_dir)
    with data.sized_tasks():
        return materialize(
            audience.audience_dashboard_cube(
                data.ratings, data.users, data.movies, data.genre_names
            )
        )


AUDIENCE_DASHBOARD_CUBE_SQL = f"""
WITH votes AS (
    FROM ratings
    JOIN (FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY gender, age) = 1) USING (user_id)
    WHERE rating BETWEEN 1 AND 5)
SELECT grouping(gender, age)::INT AS level, genre, gender, age, count(*) AS num_ratings,
    count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating
FROM votes JOIN {sql.KNOWN_GENRES} USING (movie_id) GROUP BY genre, CUBE (gender, age)
UNION ALL
SELECT 4 + grouping(gender, age)::INT, NULL, gender, age, count(*), count(DISTINCT user_id), avg(rating)
FROM votes SEMI JOIN {sql.KNOWN_GENRES} USING (movie_id) GROUP BY CUBE (gender, age) HAVING count(*) > 0"""


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly votes and mean rating per genre, with month-over-month vote change and a 3-month rolling mean."""
    data = Dataset(spark, data_dir)
    return audience.genre_monthly_trend(data.ratings, data.movies, data.genre_names)


GENRE_MONTHLY_TREND_SQL = f"""
WITH monthly AS (
    SELECT genre, date_trunc('month', {sql.DAY_RATED})::DATE AS month_start, count(*) AS votes, sum(rating) AS stars
    FROM ratings JOIN {sql.KNOWN_GENRES} USING (movie_id) WHERE rating BETWEEN 1 AND 5 AND {sql.VALID_TIME}
    GROUP BY ALL)
SELECT m.genre, m.month_start, m.votes AS num_ratings, m.stars / m.votes AS avg_rating,
    (m.votes - sum(if(date_diff('month', e.month_start, m.month_start) = 1, e.votes, 0)))::BIGINT AS ratings_change,
    sum(e.stars) / sum(e.votes) AS avg_rating_3m
FROM monthly m JOIN monthly e ON m.genre = e.genre AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY m.genre, m.month_start, m.votes, m.stars"""


def release_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, vote count and mean rating by release decade, parsed from the titles."""
    data = Dataset(spark, data_dir)
    return audience.release_decade_summary(data.ratings, data.movies)


RELEASE_DECADE_SUMMARY_SQL = r"""
WITH decades AS (
    SELECT movie_id, min(try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT)) // 10 * 10 AS decade
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT decade, count(DISTINCT d.movie_id) AS num_movies, count(DISTINCT r.movie_id) AS rated_movies,
    count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM decades d LEFT JOIN ratings r ON d.movie_id = r.movie_id AND rating BETWEEN 1 AND 5 GROUP BY decade"""


def occupation_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count, mean rating and lift over the overall audience, by occupation and genre."""
    data = Dataset(spark, data_dir)
    return audience.occupation_genre_profile(
        data.ratings, data.users, data.movies, data.occupations, data.genre_names
    )


OCCUPATION_GENRE_PROFILE_SQL = f"""
SELECT occupation, occupation_name, genre, count(*) AS num_ratings, avg(rating) AS avg_rating,
    count(*) / sum(count(*)) OVER (PARTITION BY occupation)
        / (sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER ()) AS lift
FROM ratings
JOIN (SELECT user_id, min(occupation) AS occupation FROM users JOIN occupations USING (occupation) GROUP BY user_id)
    USING (user_id)
JOIN occupations USING (occupation) JOIN {sql.KNOWN_GENRES} USING (movie_id)
WHERE rating BETWEEN 1 AND 5 GROUP BY occupation, occupation_name, genre"""


def weighted_top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten movies by Bayesian average of deduplicated votes, to discount small samples."""
    data = Dataset(spark, data_dir)
    return audience.weighted_top_movies_per_genre(
        data.ratings, data.movies, data.genre_names
    )


WEIGHTED_TOP_MOVIES_PER_GENRE_SQL = f"""
WITH votes AS {sql.latest_votes_sql("ratings")},
scored AS (
    SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating,
        round((sum(rating) + 100 * (SELECT avg(rating) FROM votes)) / (count(*) + 100), 6) AS weighted_rating
    FROM votes GROUP BY movie_id)
SELECT genre, {sql.rank_sql("weighted_rating DESC, movie_id", "genre")}, scored.*
FROM scored JOIN {sql.KNOWN_GENRES} USING (movie_id) QUALIFY rank <= 10"""


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts of raters grouped by the month of their first vote."""
    return audience.rater_cohort_retention(Dataset(spark, data_dir).ratings)


RATER_COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT user_id, date_trunc('month', {sql.DAY_RATED})::DATE AS month_start FROM ratings
    WHERE user_id IS NOT NULL AND {sql.VALID_TIME}),
cohorts AS (
    SELECT user_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_users
    FROM dated GROUP BY user_id)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_users,
    count(DISTINCT user_id) AS active_users, count(*) AS num_ratings, active_users / cohort_users AS retention
FROM dated JOIN cohorts USING (user_id) GROUP BY cohort_month, month_start, cohort_users"""
