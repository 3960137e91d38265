"""Bridge tables between movies and genres."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from reelvotes.operators.votes import count_by

GENRE_TOKENS_EXPR = r"explode(split(genres, r'\|')) AS genre"


def movie_genres(movies: DataFrame) -> DataFrame:
    """Explode each catalogue row into its raw genre tokens, keeping padded, empty and duplicate tokens."""
    return movies.selectExpr("movie_id", GENRE_TOKENS_EXPR)


def genre_listings(movies: DataFrame) -> DataFrame:
    """Deduplicate :func:`movie_genres` to avoid join fan-out, keeping each row's count in ``copies``."""
    return count_by(movie_genres(movies), "movie_id", "genre", name="copies")


def known_genres(movies: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Return the distinct (movie, genre) pairs across all catalogue rows, for allowed genres only."""
    return (
        movie_genres(movies.filter("movie_id IS NOT NULL"))
        .join(genre_names, "genre", "left_semi")
        .distinct()
    )


def known_genre_sets(movies: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Collect :func:`known_genres` into one ``genre_set`` array per movie, bounded by the number of genres."""
    return (
        known_genres(movies, genre_names)
        .groupBy("movie_id")
        .agg(collect_list("genre").alias("genre_set"))
    )


def collect_genres(genre_names: DataFrame) -> list[str]:
    """Collect the allowed genres as a sorted list, for models that store one value per genre."""
    return sorted(row.genre for row in genre_names.select("genre").collect())
