"""Movie, user and genre statistics and rankings computed directly from raw lines.

Ids are not validated against the catalogue or the profiles, so unknown movies and users are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelvotes.functions.means import printed_mean, vote_totals
from reelvotes.operators.genres import GENRE_TOKENS_EXPR
from reelvotes.operators.ranking import top_k
from reelvotes.operators.votes import count_by
from reelvotes.sources.delimited import (
    filter_parseable_lines,
    trim_sql,
    with_parsed_fields,
)

# Bands for a movie's mean rating. They overlap, and the last two together cover every movie.
MEAN_BANDS = ("=5.00", ">=4.50", ">=4.00", ">=3.50", "<3.50")


def line_totals(rating_lines: DataFrame, key: str) -> DataFrame:
    """Aggregate vote totals by ``movie_id`` or ``user_id``.

    A line with a non-numeric rating is grouped separately, with its text in ``unreadable``,
    so that a single scan produces both the statistics and the malformed-line report.
    """
    return (
        with_parsed_fields(rating_lines, "ratings", [key, "rating"])
        .filter("num_fields >= 3")
        .groupBy(key, expr("if(rating IS NULL, line, NULL) AS unreadable"))
        .agg(*vote_totals())
    )


def unreadable_lines(totals: DataFrame) -> DataFrame:
    """Return the malformed lines in :func:`line_totals` with their occurrence counts."""
    return totals.filter("unreadable IS NOT NULL").selectExpr(
        "unreadable AS line", "votes AS occurrences"
    )


def movie_rating_stats(totals: DataFrame) -> DataFrame:
    """Compute each rated movie's two-decimal mean and rating count from per-movie totals."""
    rated_movies = totals.filter("movie_id IS NOT NULL AND rated > 0")
    return rated_movies.select(
        "movie_id", printed_mean().alias("avg_rating"), expr("rated AS num_ratings")
    )


def user_activity(totals: DataFrame) -> DataFrame:
    """Compute each rater's rating count and two-decimal mean from per-user totals."""
    raters = totals.filter("user_id IS NOT NULL AND rated > 0")
    return raters.select(
        "user_id", expr("rated AS num_ratings"), printed_mean().alias("avg_rating")
    )


def movies_per_genre(movie_lines: DataFrame) -> DataFrame:
    """Count occurrences of each trimmed genre token. Tokens containing a tab cannot be written, so are dropped."""
    tokens = filter_parseable_lines(movie_lines, "movies", "genres").selectExpr(
        GENRE_TOKENS_EXPR
    )
    genres = tokens.selectExpr(f"{trim_sql('genre')} AS genre").filter(
        r"genre != '' AND NOT contains(genre, '\t')"
    )
    return count_by(genres, "genre", name="num_movies")


def top_movies_by_mean(
    movie_stats: DataFrame, k: int = 20, min_votes: int = 1
) -> DataFrame:
    """Return the top ``k`` rows of :func:`movie_rating_stats` by mean rating."""
    return top_k(
        movie_stats.filter(f"num_ratings >= {min_votes}"),
        ["-avg_rating", "movie_id"],
        k,
    )


def top_users_by_count(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`user_activity` by rating count."""
    return top_k(activity, ["-num_ratings", "user_id"], k)


def movie_mean_bands(movie_stats: DataFrame) -> DataFrame:
    """Compute the count and percentage of rated movies in each of :data:`MEAN_BANDS`."""
    bands_sql = ", ".join(
        f"struct('{band}' AS band, count_if(avg_rating {band}) AS num_movies)"
        for band in MEAN_BANDS
    )
    return (
        movie_stats.selectExpr("count(*) AS all_movies", f"array({bands_sql}) AS bands")
        .selectExpr("all_movies", "inline(bands)")
        .selectExpr(
            "band",
            "num_movies",
            "coalesce(try_divide(100 * num_movies, all_movies), 0) AS pct",
        )
    )
