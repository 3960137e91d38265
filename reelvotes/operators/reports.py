"""Tables for the summary report.

Each is built from raw lines (``line_no``, ``line``) and validates only the fields it uses.
Catalogue and profile lines with the same id are deduplicated by keeping the last line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelvotes.operators.counts import row_counts
from reelvotes.operators.genres import movie_genres
from reelvotes.operators.line_stats import top_movies_by_mean
from reelvotes.operators.ranking import first_per_group, top_k
from reelvotes.operators.votes import count_by, user_totals
from reelvotes.schemas import GENDERS, RATING_VALUES
from reelvotes.sources.delimited import filter_parseable_lines


def get_latest_records(
    lines: DataFrame, source: str, key: str, *fields: str
) -> DataFrame:
    """Return ``fields`` for each ``key``, taken from the last line in which they all parse."""
    records = filter_parseable_lines(lines, source, key, *fields)
    return first_per_group(records, [key], ["-line_no"]).select(key, *fields)


def latest_catalogue(movie_lines: DataFrame) -> DataFrame:
    """Return the latest ``title`` and ``genres`` for each ``movie_id``."""
    return get_latest_records(movie_lines, "movies", "movie_id", "title", "genres")


def _with_titles(
    ranked: DataFrame, movie_lines: DataFrame, *measures: str
) -> DataFrame:
    """Add titles to a top-k list, using the id for unknown movies. Only the ranked movies' lines are shuffled."""
    matched = filter_parseable_lines(
        movie_lines, "movies", "movie_id", "title", "genres"
    ).join(ranked, "movie_id", "left_semi")
    titles = matched.groupBy("movie_id").agg(expr("max_by(title, line_no) AS title"))
    return (
        ranked.join(titles, "movie_id", "left")
        .selectExpr(
            "rank", "movie_id", "coalesce(title, string(movie_id)) AS title", *measures
        )
        .orderBy("rank")
    )


def report_top_popular(
    movie_stats: DataFrame, movie_lines: DataFrame, k: int = 15
) -> DataFrame:
    """Return the most-voted movies, including those missing from the catalogue."""
    ranked = top_k(movie_stats, ["-num_ratings", "movie_id"], k)
    return _with_titles(ranked, movie_lines, "num_ratings", "avg_rating")


def report_top_rated(
    movie_stats: DataFrame, movie_lines: DataFrame, k: int = 15, min_votes: int = 200
) -> DataFrame:
    """Return the top-rated movies with at least ``min_votes``, including those missing from the catalogue."""
    return _with_titles(
        top_movies_by_mean(movie_stats, k, min_votes),
        movie_lines,
        "avg_rating",
        "num_ratings",
    )


def rating_distribution(rating_lines: DataFrame) -> DataFrame:
    """Compute the count and percentage per star value. 4.5 counts as 4; the total includes out-of-range ratings."""
    bins_sql = ", ".join(
        f"struct({value} AS rating, count_if(rating >= {value} AND rating < {value + 1}) AS num_ratings)"
        for value in RATING_VALUES
    )
    return (
        filter_parseable_lines(rating_lines, "ratings", "rating")
        .selectExpr("count(*) AS total", f"array({bins_sql}) AS stars")
        .selectExpr("total", "inline(stars)")
        .selectExpr(
            "rating",
            "num_ratings",
            "coalesce(try_divide(100 * num_ratings, total), 0) AS pct",
        )
    )


def top_genres_by_votes(
    rating_lines: DataFrame, movie_lines: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` genre tokens by vote count, excluding movies with an empty genre list."""
    vote_counts = count_by(
        filter_parseable_lines(rating_lines, "ratings", "movie_id"),
        "movie_id",
        name="votes",
    )
    genres = movie_genres(latest_catalogue(movie_lines).filter("genres != ''"))
    per_genre = (
        genres.join(vote_counts, "movie_id")
        .groupBy("genre")
        .agg(expr("sum(votes) AS num_ratings"))
    )
    return top_k(per_genre, ["-num_ratings", "genre"], k)


def votes_by_age(
    rating_lines: DataFrame, user_lines: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` raw age codes by vote count."""
    vote_counts = count_by(
        filter_parseable_lines(rating_lines, "ratings", "user_id"),
        "user_id",
        name="votes",
    )
    ages = get_latest_records(user_lines, "users", "user_id", "age")
    per_age = (
        ages.join(vote_counts, "user_id")
        .groupBy("age")
        .agg(expr("sum(votes) AS num_ratings"))
    )
    return top_k(per_age, ["-num_ratings", "age"], k)


def gender_summary(rating_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Compute the user count, rating count and unrounded mean per gender, including users with no ratings."""
    totals = user_totals(
        filter_parseable_lines(rating_lines, "ratings", "user_id", "rating")
    )
    profiles = get_latest_records(user_lines, "users", "user_id", "gender").join(
        totals, "user_id", "left"
    )
    genders_sql = ", ".join(
        f"""struct('{gender}' AS gender, count_if(gender = '{gender}') AS num_users,
            coalesce(sum(rated) FILTER (WHERE gender = '{gender}'), 0) AS num_ratings,
            sum(stars) FILTER (WHERE gender = '{gender}') AS stars)"""
        for gender in GENDERS
    )
    return (
        profiles.selectExpr(f"array({genders_sql}) AS genders")
        .selectExpr("inline(genders)")
        .selectExpr(
            "gender",
            "num_users",
            "num_ratings",
            "coalesce(try_divide(stars, num_ratings), 0) AS avg_rating",
        )
    )


def _complete_profiles(user_lines: DataFrame) -> DataFrame:
    return filter_parseable_lines(user_lines, "users", "gender", "age", "zipcode")


def user_demographics(user_lines: DataFrame) -> DataFrame:
    """Count complete profile lines per gender and per age code."""
    unpivoted = _complete_profiles(user_lines).selectExpr(
        "stack(2, 'gender', gender, 'age', string(age)) AS (dimension, value)"
    )
    return count_by(unpivoted, "dimension", "value", name="num_users")


def dataset_kpis(
    rating_lines: DataFrame, movie_lines: DataFrame, user_lines: DataFrame
) -> DataFrame:
    """Return one row of movie, rating and user counts, plus average votes per movie and per user, rounded down."""
    tables = {
        "total_movies": filter_parseable_lines(
            movie_lines, "movies", "movie_id", "genres"
        )
        .select("movie_id")
        .distinct(),
        "total_ratings": filter_parseable_lines(rating_lines, "ratings", "rating"),
        "total_users": _complete_profiles(user_lines).filter(
            col("gender").isin(*GENDERS)
        ),
    }
    totals = (
        row_counts(tables).groupBy().pivot("table_name", list(tables)).sum("row_count")
    )
    return totals.selectExpr(
        "*",
        "coalesce(total_ratings DIV nullif(total_movies, 0), 0) AS avg_votes_per_movie",
        "coalesce(total_ratings DIV nullif(total_users, 0), 0) AS avg_votes_per_user",
    )
