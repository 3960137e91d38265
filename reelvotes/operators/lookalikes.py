"""Similarity join that finds pairs of users who rated largely the same movies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelvotes.operators.joins import lookup_join
from reelvotes.operators.pairs import with_partners
from reelvotes.operators.ranking import number_rows
from reelvotes.operators.votes import (
    count_by,
    distinct_interactions,
    materialize_by_user,
)
from reelvotes.workspace import materialize

# How many rare movies two users must share before their histories are compared.
REQUIRED_RARE_MATCHES = 3

# Tolerance so that floating-point error does not exclude a value exactly on an integer bound.
_SLACK = 1e-9


def lookalike_users(
    ratings: DataFrame, min_jaccard: float = 0.5, min_movies: int = 20
) -> DataFrame:
    """Find pairs of users with at least ``min_movies`` each and a Jaccard similarity of at least ``min_jaccard``.

    This is a prefix-filtered similarity join (Xiao et al., WWW 2008; Wang et al., SIGMOD 2012) with
    no false negatives. MinHash would put a fixed fraction of all users in the buckets of the popular
    movies. Here candidates are generated only from the rarest movies in each history, and identical
    histories are deduplicated first.
    """
    interactions = materialize_by_user(distinct_interactions(ratings))
    members = materialize(_group_identical_histories(interactions, min_movies))
    representatives = members.filter("user_id = history").select("user_id", "size")
    histories = materialize(
        lookup_join(interactions, representatives, "user_id").withColumnRenamed(
            "user_id", "history"
        )
    )

    matches = _verify_candidates(
        materialize(_candidates(histories, min_jaccard, min_movies)),
        histories,
        min_jaccard,
    )
    for side in ("a", "b"):
        users = members.selectExpr(f"history AS history_{side}", f"user_id AS {side}")
        matches = lookup_join(users, matches, f"history_{side}")
    identical_pairs = with_partners(
        members.selectExpr("history", "size", "user_id AS item"), ["history", "size"]
    )
    return matches.selectExpr(
        "least(a, b) AS user_a", "greatest(a, b) AS user_b", "shared_movies", "jaccard"
    ).union(identical_pairs.selectExpr("item", "partner", "size", "1D"))


def _group_identical_histories(interactions: DataFrame, min_movies: int) -> DataFrame:
    """Return each user's ``size`` and ``history``, the lowest id among users with an identical set of movies.

    A history is identified by its size and an order-independent 128-bit digest.
    """
    digest_cols = ["size", "digest_1", "digest_2"]
    user_digests = (
        interactions.groupBy("user_id")
        .agg(
            expr("count(*) AS size"),
            expr("bit_xor(xxhash64(1, movie_id)) AS digest_1"),
            expr("bit_xor(xxhash64(2, movie_id)) AS digest_2"),
        )
        .filter(f"size >= {min_movies}")
    )
    history_ids = user_digests.groupBy(digest_cols).agg(expr("min(user_id) AS history"))
    return lookup_join(user_digests, history_ids, *digest_cols).select(
        "user_id", "size", "history"
    )


def _candidates(histories: DataFrame, min_jaccard: float, min_movies: int) -> DataFrame:
    """Generate candidate pairs of histories using prefix filtering.

    Each history is sorted rarest movie first. If two share at least t movies, then their i-th shared
    movie is followed by at least t - i others in both, so the popular suffix of each can be pruned.
    A movie's ``reach`` is the largest overlap for which it can be among the first few shared movies.
    """
    popularity = count_by(histories, "movie_id", name="raters")
    ranked = number_rows(
        lookup_join(histories, popularity, "movie_id"),
        ["history"],
        ["raters", "movie_id"],
    )
    overlap_ratio = min_jaccard / (1 + min_jaccard) - _SLACK
    min_partner_size = f"greatest({min_movies}, {min_jaccard}D * size)"
    prefix_items = (
        ranked.selectExpr(
            "*", f"size - position + {REQUIRED_RARE_MATCHES - 1} AS reach"
        )
        .filter(f"reach >= {overlap_ratio}D * (size + {min_partner_size})")
        .selectExpr("movie_id", "struct(size, history, reach) AS item")
    )
    # The item is the smaller history in each pair, so a tighter bound applies before its partners are expanded.
    prefix_matches = (
        with_partners(materialize(prefix_items), ["movie_id"])
        .filter(f"item.reach >= {overlap_ratio}D * 2 * item.size")
        .selectExpr(
            "item.history AS history_a",
            "partner.history AS history_b",
            "item.size + partner.size AS both_sizes",
            "least(item.reach, partner.reach) AS reach",
        )
    )
    min_overlap = f"{overlap_ratio}D * both_sizes"
    counts = count_by(
        prefix_matches.filter(f"reach >= {min_overlap}"),
        "history_a",
        "history_b",
        "both_sizes",
        name="meetings",
    )
    return counts.filter(f"meetings >= least({REQUIRED_RARE_MATCHES}, {min_overlap})")


def _verify_candidates(
    candidates: DataFrame, histories: DataFrame, min_jaccard: float
) -> DataFrame:
    movies_of_a = lookup_join(
        histories.selectExpr("history AS history_a", "movie_id"),
        candidates,
        "history_a",
    )
    shared = movies_of_a.join(
        histories.selectExpr("history AS history_b", "movie_id"),
        ["history_b", "movie_id"],
    )
    return (
        count_by(shared, "history_a", "history_b", "both_sizes", name="shared_movies")
        .selectExpr("*", "shared_movies / (both_sizes - shared_movies) AS jaccard")
        .filter(f"jaccard >= {min_jaccard}D")
    )
