"""Tests and pure Python reference implementations for the iterative graph jobs."""

from collections import Counter

import pytest

from reelvotes.graph.communities import connected_components
from tests.compare import collect_rows


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_distances(source_user, user_movies, movie_users):
    distances, frontier, hops = {}, {source_user}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        movies = {movie for user in frontier for movie in user_movies.get(user, ())}
        frontier, hops = {
            user for movie in movies for user in movie_users[movie]
        } - distances.keys(), hops + 1
    return distances


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = spark.range(300).filter("id != 199").selectExpr("id AS a", "id + 1 AS b")
    component_by_node = dict(collect_rows(connected_components(edges_df)))
    assert sorted(Counter(component_by_node.values()).values()) == [101, 200]
    assert len({component_by_node[node] for node in range(200)}) == 1


def propagate_weights(weights, neighbours):
    next_weights = Counter()
    for node, weight in weights.items():
        for neighbour in neighbours[node]:
            next_weights[neighbour] += weight / len(neighbours[node])
    return next_weights
