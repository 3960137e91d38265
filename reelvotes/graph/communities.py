"""User communities, computed as connected components of the graph of users and their liked movies."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from reelvotes.operators.joins import lookup_join
from reelvotes.workspace import materialize


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader in ``mapping``, leaving unmatched nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "merged_into"), column, how="left")
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        *df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by ``edges`` (``a``, ``b``) with its component's ``leader``.

    Uses randomized contraction (Boegeholz et al., ICDE 2020): each iteration reseeds the hash and merges
    every node into the lowest-hash member of its neighbourhood. The graph shrinks by a constant factor
    each time, so the number of iterations is logarithmic in its size, even for one long chain.
    """
    edges = _normalize_edges(edges)
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        neighbourhoods = edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
        )
        mapping = neighbourhoods.groupBy("node").agg(
            expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
        )
        mappings.append(mapping)
        edges = _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))

    leaders = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        leaders = _relabel(mapping, "leader", leaders)
    return leaders


def taste_communities(likes: DataFrame) -> DataFrame:
    """Return each user's community, identified by its lowest user id, with its user and movie counts.

    ``likes`` must be materialized and deduplicated. Linking all of a user's movies to one anchor movie
    reduces the input to a movie-only graph.
    """
    anchors = likes.groupBy("user_id").agg(expr("min(movie_id) AS component"))
    movie_edges = lookup_join(likes, anchors, "user_id").selectExpr(
        "movie_id AS a", "component AS b"
    )
    leaders = materialize(connected_components(movie_edges))

    users = _relabel(anchors, "component", leaders)
    movies = _relabel(
        likes.selectExpr("movie_id AS component").distinct(), "component", leaders
    )
    communities = (
        users.unionByName(movies, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            expr("min(user_id) AS community_id"),
            expr("count(user_id) AS num_users"),
            expr("count_if(user_id IS NULL) AS num_movies"),
        )
    )
    return lookup_join(users, communities, "component").drop("component")
