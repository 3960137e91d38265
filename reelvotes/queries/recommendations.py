"""Queries for count-based recommenders, which need no model training."""

from pyspark.sql import DataFrame, SparkSession

from reelvotes.operators.votes import materialize_likes
from reelvotes.plans.reporting import create_favorites_view, run_recommendations
from reelvotes.queries import sql_terms as sql
from reelvotes.recommend import (
    backtest,
    by_genre,
    collaborative,
    neighbours,
    popular,
    rules,
)
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import materialize, new_temp_path


def user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the view of likes (ratings of 4 or higher)."""
    return create_favorites_view(Dataset(spark, data_dir).ratings)


USER_FAVORITES_SQL = "SELECT user_id, movie_id, rating FROM ratings WHERE rating >= 4"


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target user, find all other users who liked at least one of the same movies."""
    data = Dataset(spark, data_dir)
    return collaborative.find_similar_users(data.ratings, data.target_users)


SIMILAR_USERS_SQL = f"""
SELECT DISTINCT mine.user_id AS target_id, theirs.user_id
FROM {sql.LIKES} mine JOIN {sql.LIKES} theirs ON mine.movie_id = theirs.movie_id AND mine.user_id <> theirs.user_id
WHERE mine.user_id IN (FROM target_users)"""


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen movies per target user, based on the likes of similar users."""
    data = Dataset(spark, data_dir)
    return collaborative.recommend_collaborative(
        data.ratings, data.movies, data.target_users
    )


RECOMMEND_COLLABORATIVE_SQL = f"""
SELECT target_id, {sql.rank_sql("avg_rating DESC, num_recommendations DESC, movie_id, title, genres", "target_id")},
    * EXCLUDE target_id
FROM (
    SELECT target_id, movie_id, title, genres, {sql.rounded_mean_sql()} AS avg_rating, count(*) AS num_recommendations
    FROM ({SIMILAR_USERS_SQL}) JOIN ratings r USING (user_id) JOIN movies USING (movie_id)
    WHERE rating >= 4 AND NOT EXISTS (FROM ratings seen WHERE seen.user_id = target_id AND seen.movie_id = r.movie_id)
    GROUP BY ALL HAVING count(*) >= 5)
QUALIFY rank <= 10"""


def preferred_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the highest mean rating for each user."""
    data = Dataset(spark, data_dir)
    with data.sized_tasks():
        return materialize(by_genre.preferred_genre(data.ratings, data.movies))


PREFERRED_GENRE_SQL = f"""
SELECT user_id, genre AS preferred_genre, sum(rating) / count(rating) AS user_avg_rating, count(*) AS genre_count
FROM ratings JOIN {sql.MOVIE_GENRES} USING (movie_id) WHERE user_id IS NOT NULL GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_avg_rating DESC, genre_count DESC, genre) = 1"""


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 highest-rated unseen movies in each user's preferred genre."""
    data = Dataset(spark, data_dir)
    with data.sized_tasks():
        return materialize(by_genre.recommend_by_genre(data.ratings, data.movies))


RECOMMEND_BY_GENRE_SQL = f"""
SELECT user_id, {sql.rank_sql("avg_rating DESC, movie_id, title, genres", "user_id")}, movie_id, title, genres, avg_rating
FROM ({PREFERRED_GENRE_SQL})
JOIN (SELECT DISTINCT * FROM {sql.MOVIE_GENRES}) ON genre = preferred_genre
JOIN (SELECT movie_id, {sql.rounded_mean_sql()} AS avg_rating FROM ratings GROUP BY ALL HAVING count(*) >= 50)
    USING (movie_id)
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10"""


def recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the favourites view and write the top 10 collaborative and genre recommendations per target user."""
    data = Dataset(spark, data_dir)
    return run_recommendations(
        data, data.target_users, new_temp_path(spark, "recommendations")
    )


RECOMMENDATION_RUN_SQL = f"""
SELECT 'collaborative' AS method, * EXCLUDE num_recommendations FROM ({RECOMMEND_COLLABORATIVE_SQL})
UNION ALL SELECT 'genre', * FROM ({RECOMMEND_BY_GENRE_SQL}) WHERE user_id IN (FROM target_users)"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours by cosine similarity of user likes."""
    data = Dataset(spark, data_dir)
    with data.sized_tasks():
        return materialize(neighbours.similar_movies(materialize_likes(data.ratings)))


SIMILAR_MOVIES_SQL = f"""
WITH likes AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS likers FROM {sql.LIKES})
SELECT movie_id, {sql.rank_sql("similarity DESC, similar_movie_id", "movie_id")}, * EXCLUDE movie_id
FROM (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS num_users,
        round(count(*) / sqrt(max(a.likers * b.likers)), 6) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 5)
QUALIFY rank <= 10"""


def recommend_by_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen movies per user by co-occurrence similarity to the movies they liked."""
    data = Dataset(spark, data_dir)
    with data.sized_tasks():
        return materialize(
            neighbours.recommend_by_cooccurrence(
                materialize_likes(data.ratings), data.ratings
            )
        )


RECOMMEND_BY_COOCCURRENCE_SQL = f"""
SELECT user_id, {sql.rank_sql("score DESC, movie_id", "user_id")}, movie_id, score::DOUBLE AS score
FROM (
    SELECT user_id, similar_movie_id AS movie_id, sum(similarity::DECIMAL(7, 6)) AS score
    FROM {sql.LIKES} JOIN ({SIMILAR_MOVIES_SQL}) USING (movie_id) GROUP BY user_id, similar_movie_id)
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10"""


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users with no likes, recommend the most-liked movies in their gender and age band."""
    data = Dataset(spark, data_dir)
    return popular.recommend_cold_start(data.ratings, data.users)


RECOMMEND_COLD_START_SQL = f"""
WITH members AS (
    FROM (SELECT DISTINCT user_id, gender, age FROM users) WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id) = 1),
charts AS (
    SELECT gender, age, movie_id, count(*) AS num_likers FROM members JOIN {sql.LIKES} USING (user_id) GROUP BY ALL)
SELECT user_id, {sql.rank_sql("num_likers DESC, movie_id", "user_id")}, movie_id, num_likers
FROM (FROM members ANTI JOIN {sql.LIKES} USING (user_id)) JOIN charts USING (gender, age)
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10"""


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the genre recommender against a popularity baseline, using later likes as the holdout set."""
    data = Dataset(spark, data_dir)
    return backtest.recommender_backtest(data.ratings, data.movies, data.new_ratings)


RECOMMENDER_BACKTEST_SQL = f"""
WITH wanted AS (
    SELECT DISTINCT user_id, movie_id FROM new_ratings ANTI JOIN ratings USING (user_id, movie_id)
    WHERE rating >= 4 AND {sql.IDS_NOT_NULL} AND user_id IN (SELECT user_id FROM ratings)),
chart AS (SELECT movie_id, count(*) AS votes FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
lists AS (
    SELECT DISTINCT 'genre' AS method, user_id, movie_id FROM ({RECOMMEND_BY_GENRE_SQL})
    UNION ALL
    SELECT 'popular', user_id, movie_id
    FROM (FROM (SELECT DISTINCT user_id FROM wanted), chart) ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, movie_id) <= 10),
hits AS (
    SELECT method, (SELECT count(DISTINCT user_id) FROM wanted) AS num_users, count(user_id) AS num_hits,
        count(DISTINCT user_id) AS pleased
    FROM (VALUES ('genre'), ('popular')) methods(method)
    LEFT JOIN (FROM lists SEMI JOIN wanted USING (user_id, movie_id)) USING (method) GROUP BY method)
SELECT method, num_users, num_hits, num_hits / nullif(10 * num_users, 0) AS precision_at_10,
    pleased / nullif(num_users, 0) AS hit_rate
FROM hits"""


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form 'users who like movies A and B also like movie C'."""
    return rules.mine_association_rules(
        materialize_likes(Dataset(spark, data_dir).ratings)
    )


LIKED_TOGETHER_RULES_SQL = f"""
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS likers, count(DISTINCT user_id) OVER () AS all_users
    FROM {sql.LIKES}),
pairs AS (
    SELECT user_id, a.movie_id AS movie_a, b.movie_id AS movie_b,
        count(*) OVER (PARTITION BY a.movie_id, b.movie_id) AS pair_users
    FROM likes a JOIN likes b USING (user_id, all_users) WHERE a.movie_id < b.movie_id
    QUALIFY pair_users >= greatest(5, all_users / 1000))
SELECT movie_a, movie_b, movie_id AS movie_c, count(*) AS num_users, count(*) / pair_users AS confidence,
    confidence / (likers / all_users) AS lift
FROM pairs JOIN likes USING (user_id) WHERE movie_id NOT IN (movie_a, movie_b)
GROUP BY movie_a, movie_b, movie_id, pair_users, likers, all_users
HAVING count(*) >= greatest(5, all_users / 1000) AND confidence >= 0.3"""
