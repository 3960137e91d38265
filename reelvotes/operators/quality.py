"""Data quality checks that validate the typed tables against the data dictionary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from reelvotes.functions.codes import has_valid_rating, normalized_title
from reelvotes.operators.genres import GENRE_TOKENS_EXPR
from reelvotes.operators.joins import lookup_join, union_all
from reelvotes.operators.votes import USER_MOVIE_KEY, count_by
from reelvotes.schemas import AGE_BANDS, GENDERS
from reelvotes.workspace import materialize

MIN_RATINGS_PER_USER = 20


def _count_violations(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return one violation total per check. Each check is a SQL expression for a row's violation count."""
    checks_sql = ", ".join(
        f"struct('{name}' AS check_name, coalesce(sum({expr}), 0) AS violations)"
        for name, expr in checks.items()
    )
    return df.selectExpr(f"array({checks_sql}) AS checks").selectExpr("inline(checks)")


def _checks_per_user(ratings: DataFrame, users: DataFrame) -> DataFrame:
    has_null_sql = " OR ".join(f"{name} IS NULL" for name in ratings.columns)
    per_pair = ratings.groupBy(USER_MOVIE_KEY).agg(
        F.expr("count(*) AS votes"),
        F.expr(f"count_if({has_null_sql}) AS incomplete"),
        count_if(~has_valid_rating()).alias("off_scale"),
    )
    per_user = per_pair.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("votes", "incomplete", "off_scale")),
        F.expr(
            "sum(if(user_id IS NULL OR movie_id IS NULL, 0, votes - 1)) AS repeated"
        ),
    )
    profile_counts = count_by(
        users.filter("user_id IS NOT NULL"), "user_id", name="profiles"
    )
    checks = {
        "rating_null_field": "incomplete",
        "rating_out_of_range": "off_scale",
        "rating_repeated_pair": "repeated",
        "rating_unknown_user": "if(user_id IS NOT NULL AND profiles IS NULL, votes, 0)",
        "user_repeated_id": "profiles - 1",
        f"user_under_{MIN_RATINGS_PER_USER}_ratings": f"if(votes >= {MIN_RATINGS_PER_USER}, 0, profiles)",
    }
    return _count_violations(per_user.join(profile_counts, "user_id", "full"), checks)


def _checks_per_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    vote_counts = count_by(
        ratings.filter("movie_id IS NOT NULL"), "movie_id", name="votes"
    )
    entry_counts = count_by(
        movies.filter("movie_id IS NOT NULL"), "movie_id", name="entries"
    )
    checks = {
        "rating_unknown_movie": "if(entries IS NULL, votes, 0)",
        "movie_repeated_id": "entries - 1",
    }
    return _count_violations(vote_counts.join(entry_counts, "movie_id", "full"), checks)


def _genre_check(movies: DataFrame, genre_names: DataFrame) -> DataFrame:
    genre_lists = count_by(movies, "genres", name="entries")
    unmatched = genre_lists.selectExpr("*", GENRE_TOKENS_EXPR).join(
        genre_names, "genre", "left_anti"
    )
    invalid_lists = (
        unmatched.select("genres", "entries")
        .distinct()
        .unionByName(genre_lists.filter("genres IS NULL"))
    )
    return _count_violations(invalid_lists, {"movie_bad_genre": "entries"})


def _profile_checks(users: DataFrame, occupations: DataFrame) -> DataFrame:
    lookup = occupations.selectExpr("occupation", "true AS listed")
    profile_counts = count_by(
        users, "gender", "age", "occupation", name="profiles"
    ).join(lookup, "occupation", "left")
    checks = {
        "user_bad_gender": f"if(gender IN {GENDERS}, 0, profiles)",
        "user_bad_age": f"if(age IN {tuple(AGE_BANDS)}, 0, profiles)",
        "user_bad_occupation": "if(listed, 0, profiles)",
    }
    return _count_violations(profile_counts, checks)


def data_quality_audit(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    genre_names: DataFrame,
) -> DataFrame:
    """Count the rows that fail each null, range, allowed-value, uniqueness and referential integrity check."""
    return union_all(
        [
            _checks_per_user(ratings, users),
            _checks_per_movie(ratings, movies),
            _genre_check(movies, genre_names),
            _profile_checks(users, occupations),
        ]
    )


def duplicate_catalogue_entries(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles that appear under multiple movie ids, with their per-id and combined rating counts."""
    entries = movies.select(normalized_title().alias("title_key"), "movie_id")
    entries = entries.filter("movie_id IS NOT NULL AND title_key != ''").distinct()
    duplicate_titles = count_by(entries, "title_key", name="num_ids").filter(
        "num_ids > 1"
    )
    duplicates = materialize(
        lookup_join(entries, duplicate_titles, "title_key", how="left_semi")
        .join(count_by(ratings, "movie_id", name="num_ratings"), "movie_id", "left")
        .fillna({"num_ratings": 0})
    )
    title_totals = duplicates.groupBy("title_key").agg(
        F.expr("min(movie_id) AS first_movie_id"),
        F.expr("sum(num_ratings) AS combined_ratings"),
    )
    return lookup_join(duplicates, title_totals, "title_key").select(
        "title_key", "movie_id", "first_movie_id", "num_ratings", "combined_ratings"
    )
