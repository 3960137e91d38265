"""The bipartite k-core of the user-movie rating graph."""

from itertools import count

from pyspark.sql import DataFrame

from reelvotes.operators.joins import lookup_join
from reelvotes.operators.votes import (
    count_by,
    distinct_interactions,
    materialize_by_user,
)
from reelvotes.workspace import IterationCheckpointer, materialize


def _find_low_degree_ids(edges: DataFrame, key: str, min_degree: int) -> DataFrame:
    """Return the ids whose degree is below ``min_degree``.

    The result quickly becomes small. Materializing it lets Spark see its size and avoid shuffling the edges.
    """
    return materialize(
        count_by(edges, key, name="degree").filter(f"degree < {min_degree}").select(key)
    )


def dense_rating_core(
    ratings: DataFrame, min_movies: int = 20, min_users: int = 5
) -> DataFrame:
    """Find the largest subgraph with at least ``min_movies`` movies per user and ``min_users`` users per movie.

    Removing low-degree users lowers the degree of movies and vice versa, so the two sides are pruned
    alternately until one is unchanged.
    """
    edges = materialize_by_user(distinct_interactions(ratings))
    checkpointer = IterationCheckpointer()
    for iteration in count():
        low_degree_users = _find_low_degree_ids(edges, "user_id", min_movies)
        if iteration and low_degree_users.isEmpty():
            break
        edges = checkpointer.advance(
            lookup_join(edges, low_degree_users, "user_id", how="left_anti")
        )
        low_degree_movies = _find_low_degree_ids(edges, "movie_id", min_users)
        if low_degree_movies.isEmpty():
            break
        edges = lookup_join(edges, low_degree_movies, "movie_id", how="left_anti")
    endpoints = edges.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (entity, id)"
    )
    return count_by(endpoints, "entity", "id", name="num_links")
