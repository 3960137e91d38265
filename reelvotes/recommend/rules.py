"""Association rules: people who like these two movies also like that one."""

from pyspark.sql import DataFrame

from reelvotes.operators.joins import lookup_join
from reelvotes.operators.pairs import (
    count_frequent_pairs,
    set_busiest_aside,
    with_partners,
)
from reelvotes.operators.votes import count_by
from reelvotes.workspace import materialize


def mine_association_rules(
    liked: DataFrame,
    min_users: int = 5,
    one_user_in: int = 1000,
    min_confidence: float = 0.3,
) -> DataFrame:
    """The rules from ``movie_a < movie_b`` to ``movie_c``, with their confidence and lift.

    ``liked`` holds stored, distinct likes. All three movies must be liked by ``min_users`` users and
    by one user in ``one_user_in``. The search goes level by level (Agrawal and Srikant, VLDB 1994)
    and stops at three. FP-growth cannot stop there, and a few copied accounts would make it list
    every subset of their likes.
    """
    all_users = liked.select("user_id").distinct().count()
    support = max(min_users, -(-all_users // one_user_in))
    others, movies = set_busiest_aside(liked, support)
    pairs = count_frequent_pairs(others, movies, support)
    pairs = materialize(pairs.selectExpr("item", "partner", "num_users AS pair_users"))

    rules = _find_frequent_triples(others, movies, pairs, support).selectExpr(
        "num_users", "stack(3, x, y, z, x, z, y, y, z, x) AS (item, partner, movie_id)"
    )
    return (
        lookup_join(
            lookup_join(rules, pairs, "item", "partner"),
            movies.toDF("likers", "movie_id", "busy"),
            "movie_id",
        )
        .selectExpr(
            "least(item, partner) AS movie_a",
            "greatest(item, partner) AS movie_b",
            "movie_id AS movie_c",
            "num_users",
            "num_users / pair_users AS confidence",
            f"num_users / pair_users / (likers / {all_users}) AS lift",
        )
        .filter(f"confidence >= {min_confidence}D")
    )


def _find_frequent_triples(
    others: DataFrame, movies: DataFrame, pairs: DataFrame, support: int
) -> DataFrame:
    """The movies ``x``, ``y`` and ``z``, rarest first, that enough users like together.

    A triple is counted from its rarest movie, among those of a user's likes that form a frequent
    pair with it. Rare movies have few such partners, which keeps these baskets short. The busiest
    users have no baskets and are added from the movies' bits.
    """
    ends = pairs.selectExpr("explode(array(item, partner)) AS item")
    in_two_pairs = movies.join(
        count_by(ends, "item", name="degree").filter("degree > 1"), "item", "left_semi"
    )
    items = lookup_join(
        others.withColumnRenamed("movie_id", "item"), in_two_pairs, "item"
    )
    items = items.selectExpr("user_id", "struct(audience, item) AS item")
    user_pairs = with_partners(items, ["user_id"], sized_by=others).selectExpr(
        "user_id", "item.item AS x", "partner.*"
    )
    frequent = pairs.selectExpr("item AS x", "partner AS item")
    baskets = materialize(
        lookup_join(user_pairs, frequent, "x", "item", how="left_semi")
    )
    listed = with_partners(baskets, ["user_id", "x"]).selectExpr(
        "x", "item AS y", "partner AS z"
    )
    triples = count_by(listed, "x", "y", "z", name="num_others").selectExpr(
        "*", "-1L AS busy"
    )
    for movie in "xyz":
        triples = (
            lookup_join(
                triples, movies.selectExpr(f"item AS {movie}", "busy AS own"), movie
            )
            .selectExpr("x", "y", "z", "num_others", "busy & own AS busy")
            .filter(f"num_others + bit_count(busy) >= {support}")
        )
    return triples.selectExpr(
        "x", "y", "z", "num_others + bit_count(busy) AS num_users"
    )
