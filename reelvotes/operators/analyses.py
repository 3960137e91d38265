"""Rankings of movies and users, and breakdowns by genre, age and gender.

Results match inner joins of the raw tables, where a duplicate catalogue or profile row fans out
its votes. They are computed from pre-aggregated votes instead: ``by_movie``
(:func:`~reelvotes.operators.votes.movie_totals`), ``by_user``
(:func:`~reelvotes.operators.votes.user_totals`) and ``by_audience`` (:func:`audience_totals`).
This reduces a hot movie or user key to one row before the join and lets several analyses share a scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelvotes.functions.codes import age_group
from reelvotes.functions.means import sum_totals, mean, population_stddev, rounded_mean
from reelvotes.operators.genres import genre_listings
from reelvotes.operators.joins import lookup_join
from reelvotes.operators.ranking import sort_columns, top_k, top_k_per_group
from reelvotes.operators.votes import count_by

ENTRY_COLUMNS = ["movie_id", "title", "genres"]
PROFILE_COLUMNS = ["gender", "age"]


def catalogue_entries(movies: DataFrame) -> DataFrame:
    """Return the distinct catalogue rows, with each row's occurrence count in ``copies``."""
    return count_by(movies, *ENTRY_COLUMNS, name="copies")


def _rated_entries(by_movie: DataFrame, movies: DataFrame, min_votes: int) -> DataFrame:
    measures = [
        rounded_mean().alias("avg_rating"),
        F.round(population_stddev(), 2).alias("rating_stddev"),
        expr("votes * copies AS num_ratings"),
    ]
    entries = catalogue_entries(movies).join(by_movie, "movie_id")
    return entries.select(*ENTRY_COLUMNS, *measures).filter(
        f"num_ratings >= {min_votes}"
    )


def top_rated_movies(
    by_movie: DataFrame, movies: DataFrame, min_votes: int = 100, k: int = 10
) -> DataFrame:
    """Return the top ``k`` catalogue entries by rounded mean rating, among those with at least ``min_votes``."""
    entries = _rated_entries(by_movie, movies, min_votes).drop("rating_stddev")
    return top_k(entries, ["-avg_rating", *ENTRY_COLUMNS], k)


def controversial_movies(
    by_movie: DataFrame, movies: DataFrame, min_votes: int = 100, k: int = 10
) -> DataFrame:
    """Return the top ``k`` catalogue entries by rating standard deviation, among those with at least ``min_votes``."""
    return top_k(
        _rated_entries(by_movie, movies, min_votes),
        ["-rating_stddev", *ENTRY_COLUMNS],
        k,
    )


def most_rated_movies(by_movie: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` catalogue entries by vote count."""
    entries = _rated_entries(by_movie, movies, min_votes=1).select(
        *ENTRY_COLUMNS, "num_ratings", "avg_rating"
    )
    return top_k(entries, ["-num_ratings", *ENTRY_COLUMNS], k)


def best_genres(
    by_movie: DataFrame, movies: DataFrame, min_votes: int = 1000
) -> DataFrame:
    """Return the genres with at least ``min_votes`` and their rated movie counts, highest mean rating first."""
    return (
        by_movie.join(genre_listings(movies), "movie_id")
        .groupBy("genre")
        .agg(*sum_totals("copies"), expr("count(*) AS num_movies"))
        .filter(f"votes >= {min_votes}")
        .select(
            "genre",
            expr("votes AS num_ratings"),
            rounded_mean().alias("avg_rating"),
            "num_movies",
        )
        .orderBy(*sort_columns(["-avg_rating", "genre"]))
    )


def _genre_totals(totals: DataFrame, movies: DataFrame, *attributes: str) -> DataFrame:
    return (
        totals.join(genre_listings(movies), "movie_id")
        .groupBy("genre", *attributes)
        .agg(*sum_totals("copies"))
    )


def genre_rating_summary(by_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Return vote count and mean rating per genre, most votes first. A vote counts once per genre of its movie."""
    return (
        _genre_totals(by_movie, movies)
        .select(
            "genre", expr("votes AS total_ratings"), rounded_mean().alias("avg_rating")
        )
        .orderBy(*sort_columns(["-total_ratings", "genre"]))
    )


def _activity_by_attribute(
    by_user: DataFrame, users: DataFrame, attribute: str
) -> DataFrame:
    return (
        count_by(users, "user_id", attribute, name="copies")
        .join(by_user, "user_id")
        .groupBy(attribute)
        .agg(expr("count(*) AS num_users"), *sum_totals("copies"))
        .select(
            attribute,
            "num_users",
            expr("votes AS total_ratings"),
            rounded_mean().alias("avg_rating"),
        )
    )


def activity_by_age(by_user: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct rater count, vote count and mean rating per age code."""
    activity = _activity_by_attribute(by_user, users, "age")
    labelled = activity.select(
        "age", age_group(), "num_users", "total_ratings", "avg_rating"
    )
    return labelled.orderBy(*sort_columns(["age"]))


def activity_by_gender(by_user: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct rater count, vote count and mean rating per raw gender value."""
    return _activity_by_attribute(by_user, users, "gender")


def most_active_users(by_user: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` users by vote count, excluding users without a profile."""
    profiles = count_by(users, "user_id", *PROFILE_COLUMNS, name="copies").join(
        by_user, "user_id"
    )
    measures = [
        expr("votes * copies AS num_ratings"),
        rounded_mean().alias("avg_rating"),
    ]
    return top_k(
        profiles.select("user_id", *PROFILE_COLUMNS, *measures),
        ["-num_ratings", "user_id", *PROFILE_COLUMNS],
        k,
    )


def audience_totals(
    ratings: DataFrame, users: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate vote totals by movie and the given profile columns."""
    votes = ratings.selectExpr(
        "*", "1 AS votes", "int(rating IS NOT NULL) AS rated", "rating AS stars"
    )
    profiles = count_by(users, "user_id", *attributes, name="copies")
    return (
        lookup_join(votes, profiles, "user_id")
        .groupBy("movie_id", *attributes)
        .agg(*sum_totals("copies"))
    )


def _genres_per_age(by_audience: DataFrame, movies: DataFrame) -> DataFrame:
    measures = [expr("votes AS num_ratings"), rounded_mean().alias("avg_rating")]
    return _genre_totals(by_audience, movies, "age").select(
        "age", age_group(), "genre", *measures
    )


def genres_by_age(by_audience: DataFrame, movies: DataFrame) -> DataFrame:
    """Return vote count and mean rating per age code and genre."""
    return _genres_per_age(by_audience, movies).orderBy(
        *sort_columns(["age_group", "-num_ratings", "age", "genre"])
    )


def top_genres_per_age(
    by_audience: DataFrame, movies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` genres by vote count for each age code."""
    ranked = top_k_per_group(
        _genres_per_age(by_audience, movies), ["age"], ["-num_ratings", "genre"], k
    )
    return ranked.select("age", "age_group", "rank", "genre", "num_ratings")


def genres_by_gender(by_audience: DataFrame, movies: DataFrame) -> DataFrame:
    """Pivot each genre's vote count and mean rating by gender. ``gap`` is the female mean minus the male mean."""

    def gender_sum_sql(column: str, gender: str) -> str:
        return f"sum(if(gender = '{gender}', {column} * copies, 0))"

    gender_codes = {"male": "M", "female": "F"}
    counts = [
        expr(f"{gender_sum_sql('votes', gender)} AS {label}_ratings")
        for label, gender in gender_codes.items()
    ]
    means = [
        expr(
            f"round(try_divide({gender_sum_sql('stars', gender)}, {gender_sum_sql('rated', gender)}), 2) AS {label}_avg_rating"
        )
        for label, gender in gender_codes.items()
    ]
    return (
        by_audience.join(genre_listings(movies), "movie_id")
        .groupBy("genre")
        .agg(*counts, *means)
        .selectExpr("*", "round(female_avg_rating - male_avg_rating, 2) AS gap")
        .orderBy(expr("male_ratings + female_ratings").desc(), "genre")
    )


def ratings_by_gender_age(by_user: DataFrame, users: DataFrame) -> DataFrame:
    """Return the unrounded mean rating and vote count per gender and age code.

    Every step before the final aggregation is keyed by user, so tables with matching buckets need no shuffle there.
    """
    return (
        by_user.join(
            count_by(users, "user_id", *PROFILE_COLUMNS, name="copies"), "user_id"
        )
        .groupBy(PROFILE_COLUMNS)
        .agg(*sum_totals("copies"))
        .select(
            *PROFILE_COLUMNS, mean().alias("avg_rating"), expr("votes AS num_ratings")
        )
        .orderBy(*sort_columns(PROFILE_COLUMNS))
    )
