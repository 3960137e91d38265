"""User-based collaborative filtering, where users are similar if they share a liked movie.

A single popular movie makes most users similar to most targets. To avoid materializing every
(target, user) pair, similarity is encoded as one bitmask per user and batch of targets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelvotes.operators.analyses import ENTRY_COLUMNS, catalogue_entries
from reelvotes.operators.joins import lookup_join
from reelvotes.operators.ranking import top_k_per_group
from reelvotes.operators.votes import drop_null_ids, user_favorites
from reelvotes.recommend.targets import TARGETS_PER_BATCH, batched_targets, slots_in_use
from reelvotes.recommend.unseen import exclude_seen
from reelvotes.workspace import materialize


def _build_similarity_masks(likes: DataFrame, targets: DataFrame) -> DataFrame:
    """Build a ``slots`` bitmask per user and batch of the targets that share a liked movie, including self-matches."""
    movie_masks = (
        lookup_join(likes, targets, "user_id")
        .groupBy("movie_id", "batch")
        .agg(expr("bit_or(shiftleft(1L, slot)) AS slots"))
    )
    shared_likes = lookup_join(likes, materialize(movie_masks), "movie_id")
    return shared_likes.groupBy("user_id", "batch").agg(expr("bit_or(slots) AS slots"))


def _aggregate_neighbour_votes(
    likes: DataFrame, masks: DataFrame, slots: range
) -> DataFrame:
    """Count (``votes``) and sum (``stars``) similar users' ratings per movie and target (``batch``, ``slot``)."""
    slot_aggregates = ", ".join(
        f"struct(sum(getbit(slots, {slot})) AS votes, sum(getbit(slots, {slot}) * rating) AS stars)"
        for slot in slots
    )
    return (
        lookup_join(likes, masks, "user_id")
        .groupBy("batch", "movie_id")
        .agg(expr(f"array({slot_aggregates}) AS per_slot"))
        .selectExpr("batch", "movie_id", "posexplode(per_slot) AS (slot, totals)")
        .select("batch", "slot", "movie_id", "totals.*")
        .filter("votes > 0")
    )


def find_similar_users(ratings: DataFrame, target_users: DataFrame) -> DataFrame:
    """For each ``target_id``, find all other users who liked at least one of the same movies."""
    targets = batched_targets(target_users)
    matched_slots = (
        _build_similarity_masks(drop_null_ids(user_favorites(ratings)), targets)
        .selectExpr("*", f"explode(sequence(0, {TARGETS_PER_BATCH - 1})) AS slot")
        .filter("getbit(slots, slot) = 1")
    )
    user_pairs = lookup_join(
        matched_slots,
        targets.withColumnRenamed("user_id", "target_id"),
        "batch",
        "slot",
    )
    return user_pairs.filter("user_id != target_id").select("target_id", "user_id")


def recommend_collaborative(
    ratings: DataFrame,
    movies: DataFrame,
    target_users: DataFrame,
    min_support: int = 5,
    k: int = 10,
) -> DataFrame:
    """Recommend the top ``k`` unseen movies per target user, ranked by mean rating among similar users.

    Only likes are counted, and a catalogue entry needs at least ``min_support`` of them. The target's
    own likes need no separate filter because they are all for seen movies, which are excluded.
    """
    targets = batched_targets(target_users)
    likes = drop_null_ids(user_favorites(ratings))
    support = _aggregate_neighbour_votes(
        likes,
        materialize(_build_similarity_masks(likes, targets)),
        slots_in_use(targets),
    )
    seen = lookup_join(ratings, targets, "user_id", how="left_semi")
    unseen = exclude_seen(lookup_join(support, targets, "batch", "slot"), seen)
    candidates = (
        unseen.join(catalogue_entries(movies), "movie_id")
        .select(
            expr("user_id AS target_id"),
            *ENTRY_COLUMNS,
            expr("round(stars / votes, 2) AS avg_rating"),
            expr("votes * copies AS num_recommendations"),
        )
        .filter(f"num_recommendations >= {min_support}")
    )
    ranked = top_k_per_group(
        candidates,
        ["target_id"],
        ["-avg_rating", "-num_recommendations", *ENTRY_COLUMNS],
        k,
    )
    return ranked.select(
        "target_id", "rank", *ENTRY_COLUMNS, "avg_rating", "num_recommendations"
    )
