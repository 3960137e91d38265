"""Predict a movie's genre from the users who rated it.

Labels propagate in two steps: from labelled movies to their raters, and from the raters to the
unlabelled movies. Each allowed genre has its own column, so neither step explodes the ratings by genre.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, expr, get, lit

from reelvotes.operators.joins import lookup_join
from reelvotes.workspace import materialize

# Pseudo-count that shrinks each user's genre affinities towards the global prior.
SMOOTHING = 5


def _user_genre_weights(
    interactions: DataFrame, labelled: DataFrame, genres: list[str]
) -> DataFrame:
    """Sum the genre weights of each user's rated movies, down-weighting popular movies as less informative."""
    movie_weights = interactions.groupBy("movie_id").agg(
        expr("1 / ln(2 + count(*)) AS weight")
    )
    weight_per_genre = expr("weight / size(genre_set)")
    movies = labelled.join(movie_weights, "movie_id").select(
        "movie_id",
        "weight",
        *(
            (array_contains("genre_set", genre).cast("int") * weight_per_genre).alias(
                f"genre_{index}"
            )
            for index, genre in enumerate(genres)
        ),
    )
    sums = [expr(f"sum({name}) AS {name}") for name in movies.columns[1:]]
    return lookup_join(interactions, movies, "movie_id").groupBy("user_id").agg(*sums)


def predict_genres(
    interactions: DataFrame,
    labelled: DataFrame,
    genres: list[str],
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return ``num_raters`` and a ``predicted_genre`` for each rated movie that is not in ``labelled``.

    ``interactions`` holds materialized, distinct user-movie pairs; ``labelled`` has a ``genre_set`` per movie.
    The prediction is the genre for which the raters' affinity most exceeds the average user's, in standard errors.
    A movie whose raters rated no labelled movies falls back to the most common genre.
    """
    if not genres:
        raise ValueError("There are no genres to choose from.")
    user_weights = materialize(_user_genre_weights(interactions, labelled, genres))
    indices = range(len(genres))
    priors = user_weights.selectExpr(
        *(f"coalesce(sum(genre_{index}) / sum(weight), 0)" for index in indices)
    ).first()

    def affinity_sql(index: int) -> str:
        if not priors[index]:
            return "double('-inf')"
        excess = (
            f"(genre_{index} - {priors[index]!r}D * weight) / (weight + {smoothing})"
        )
        return f"round(coalesce(sum({excess}), 0) / sqrt({priors[index]!r}D), 9)"

    candidates = ", ".join(
        f"struct({affinity_sql(index)} AS leaning, {priors[index]!r}D AS prior, {index} AS place)"
        for index in indices
    )
    unlabelled = lookup_join(interactions, labelled, "movie_id", how="left_anti")
    return (
        lookup_join(unlabelled, user_weights, "user_id", how="left")
        .groupBy("movie_id")
        .agg(
            expr("count(*) AS num_raters"),
            expr(f"array_max(array({candidates})).place AS place"),
        )
        .select(
            "movie_id", "num_raters", get(lit(genres), "place").alias("predicted_genre")
        )
    )


def genre_accuracy(
    predictions: DataFrame, genre_sets: DataFrame, min_raters: int = 20
) -> DataFrame:
    """Return one row with the accuracy overall and for movies with at least ``min_raters`` raters.

    A prediction is correct if it matches any of the movie's true genres.
    """
    evaluated = predictions.join(genre_sets, "movie_id").selectExpr(
        f"num_raters >= {min_raters} AS well_rated",
        "int(array_contains(genre_set, predicted_genre)) AS correct",
    )
    return evaluated.selectExpr(
        "count(*) AS num_movies",
        "avg(correct) AS accuracy",
        "count_if(well_rated) AS well_rated_movies",
        "avg(correct) FILTER (WHERE well_rated) AS well_rated_accuracy",
    )
