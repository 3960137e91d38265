"""Rankings and breakdowns of the typed ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelvotes.operators import analyses, genres
from reelvotes.operators.counts import row_counts
from reelvotes.operators.votes import movie_totals, user_totals
from reelvotes.plans.reporting import run_analyses
from reelvotes.queries import sql_terms as sql
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import materialize, new_temp_path

_RATED_ENTRIES = f"""(
    SELECT movie_id, title, genres, {sql.rounded_mean_sql()} AS avg_rating,
        round(stddev_pop(rating)::DECIMAL(30, 12), 2)::DOUBLE AS rating_stddev, count(*) AS num_ratings
    FROM ratings JOIN movies USING (movie_id) GROUP BY ALL)"""
_AUDIENCE_VOTES = (
    f"ratings JOIN users USING (user_id) JOIN {sql.MOVIE_GENRES} USING (movie_id)"
)


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue's genre lists into a movie-genre bridge table."""
    return genres.movie_genres(Dataset(spark, data_dir).movies)


MOVIE_GENRES_SQL = f"SELECT movie_id, genre FROM {sql.MOVIE_GENRES}"


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated catalogued movies with at least 100 votes."""
    data = Dataset(spark, data_dir)
    return analyses.top_rated_movies(movie_totals(data.ratings), data.movies)


TOP_RATED_MOVIES_SQL = f"""
SELECT {sql.rank_sql("avg_rating DESC, movie_id, title, genres")}, * EXCLUDE rating_stddev
FROM {_RATED_ENTRIES} WHERE num_ratings >= 100 QUALIFY rank <= 10"""


def controversial_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by rating standard deviation, among those with at least 100 votes."""
    data = Dataset(spark, data_dir)
    return analyses.controversial_movies(movie_totals(data.ratings), data.movies)


CONTROVERSIAL_MOVIES_SQL = f"""
SELECT {sql.rank_sql("rating_stddev DESC, movie_id, title, genres")}, *
FROM {_RATED_ENTRIES} WHERE num_ratings >= 100 QUALIFY rank <= 10"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten catalogued movies with the most votes."""
    data = Dataset(spark, data_dir)
    return analyses.most_rated_movies(movie_totals(data.ratings), data.movies)


MOST_RATED_MOVIES_SQL = f"""
SELECT {sql.rank_sql("num_ratings DESC, movie_id, title, genres")}, movie_id, title, genres, num_ratings, avg_rating
FROM {_RATED_ENTRIES} QUALIFY rank <= 10"""


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count and mean rating for each genre."""
    data = Dataset(spark, data_dir)
    return analyses.genre_rating_summary(movie_totals(data.ratings), data.movies)


GENRE_RATING_SUMMARY_SQL = f"""
SELECT genre, count(*) AS total_ratings, {sql.rounded_mean_sql()} AS avg_rating
FROM ratings JOIN {sql.MOVIE_GENRES} USING (movie_id) GROUP BY genre"""


def best_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres with at least 1000 votes by mean rating, with the number of rated movies in each."""
    data = Dataset(spark, data_dir)
    return analyses.best_genres(movie_totals(data.ratings), data.movies)


BEST_GENRES_SQL = f"""
SELECT genre, count(*) AS num_ratings, {sql.rounded_mean_sql()} AS avg_rating, count(DISTINCT movie_id) AS num_movies
FROM ratings JOIN {sql.MOVIE_GENRES} USING (movie_id) GROUP BY genre HAVING count(*) >= 1000"""


def activity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rater count, vote count and mean rating for each age group."""
    data = Dataset(spark, data_dir)
    return analyses.activity_by_age(user_totals(data.ratings), data.users)


ACTIVITY_BY_AGE_SQL = f"""
SELECT age, {sql.AGE_GROUP}, count(DISTINCT user_id) AS num_users, count(*) AS total_ratings,
    {sql.rounded_mean_sql()} AS avg_rating
FROM ratings JOIN users USING (user_id) GROUP BY age"""


def activity_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rater count, vote count and mean rating for each gender."""
    data = Dataset(spark, data_dir)
    return analyses.activity_by_gender(user_totals(data.ratings), data.users)


ACTIVITY_BY_GENDER_SQL = f"""
SELECT gender, count(DISTINCT user_id) AS num_users, count(*) AS total_ratings, {sql.rounded_mean_sql()} AS avg_rating
FROM ratings JOIN users USING (user_id) GROUP BY gender"""


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty users by vote count, with their gender, age code and mean rating."""
    data = Dataset(spark, data_dir)
    return analyses.most_active_users(user_totals(data.ratings), data.users)


MOST_ACTIVE_USERS_SQL = f"""
SELECT {sql.rank_sql("count(*) DESC, user_id, gender, age")}, user_id, gender, age, count(*) AS num_ratings,
    {sql.rounded_mean_sql()} AS avg_rating
FROM ratings JOIN users USING (user_id) GROUP BY user_id, gender, age QUALIFY rank <= 20"""


def _materialize_audience_totals(data: Dataset, attribute: str) -> DataFrame:
    with data.sized_tasks():
        return materialize(
            analyses.audience_totals(data.ratings, data.users, attribute)
        )


def genres_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count and mean rating by age group and genre."""
    data = Dataset(spark, data_dir)
    return analyses.genres_by_age(
        _materialize_audience_totals(data, "age"), data.movies
    )


GENRES_BY_AGE_SQL = f"""
SELECT age, {sql.AGE_GROUP}, genre, count(*) AS num_ratings, {sql.rounded_mean_sql()} AS avg_rating
FROM {_AUDIENCE_VOTES} GROUP BY age, genre"""


def top_genres_per_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres by vote count in each age group."""
    data = Dataset(spark, data_dir)
    return analyses.top_genres_per_age(
        _materialize_audience_totals(data, "age"), data.movies
    )


TOP_GENRES_PER_AGE_SQL = f"""
SELECT age, age_group, {sql.rank_sql("num_ratings DESC, genre", "age")}, genre, num_ratings
FROM ({GENRES_BY_AGE_SQL}) QUALIFY rank <= 5"""


def genres_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's vote count and mean rating pivoted by gender, with the difference between the means."""
    data = Dataset(spark, data_dir)
    return analyses.genres_by_gender(
        _materialize_audience_totals(data, "gender"), data.movies
    )


GENRES_BY_GENDER_SQL = f"""
SELECT *, round(female_avg_rating - male_avg_rating, 2) AS gap FROM (
    SELECT genre, count(*) FILTER (gender = 'M') AS male_ratings, count(*) FILTER (gender = 'F') AS female_ratings,
        {sql.rounded_mean_sql("if(gender = 'M', rating, NULL)")} AS male_avg_rating,
        {sql.rounded_mean_sql("if(gender = 'F', rating, NULL)")} AS female_avg_rating
    FROM {_AUDIENCE_VOTES} GROUP BY genre)"""


def analysis_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten rating analyses over one snapshot, write the results, and return their row counts."""
    return row_counts(
        run_analyses(Dataset(spark, data_dir), new_temp_path(spark, "analyses")),
        label="analysis",
    )


ANALYSIS_SUITE_RUN_SQL = f"""
SELECT 'top_rated_movies' AS analysis, count(*) AS row_count FROM ({TOP_RATED_MOVIES_SQL})
UNION ALL SELECT 'controversial_movies', count(*) FROM ({CONTROVERSIAL_MOVIES_SQL})
UNION ALL SELECT 'most_rated_movies', count(*) FROM ({MOST_RATED_MOVIES_SQL})
UNION ALL SELECT 'genre_rating_summary', count(*) FROM ({GENRE_RATING_SUMMARY_SQL})
UNION ALL SELECT 'best_genres', count(*) FROM ({BEST_GENRES_SQL})
UNION ALL SELECT 'activity_by_age', count(*) FROM ({ACTIVITY_BY_AGE_SQL})
UNION ALL SELECT 'activity_by_gender', count(*) FROM ({ACTIVITY_BY_GENDER_SQL})
UNION ALL SELECT 'most_active_users', count(*) FROM ({MOST_ACTIVE_USERS_SQL})
UNION ALL SELECT 'genres_by_age', count(*) FROM ({GENRES_BY_AGE_SQL})
UNION ALL SELECT 'genres_by_gender', count(*) FROM ({GENRES_BY_GENDER_SQL})"""
