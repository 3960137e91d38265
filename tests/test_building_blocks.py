"""Tests for the skew-aware joins, rankings and pair counts that keep hot keys from overloading a task."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from reelvotes.operators.edges import BucketedEdges
from reelvotes.operators.joins import lookup_join
from reelvotes.operators.ranking import number_rows, top_k, top_k_per_group
from reelvotes.operators.votes import count_by, distinct_likes, materialize_by_user
from reelvotes.plans import snapshot
from reelvotes.queries.ingest import CLEAN_SNAPSHOT_BUILD_SQL, clean_snapshot_build
from reelvotes.queries.recommendations import (
    RECOMMEND_BY_COOCCURRENCE_SQL,
    recommend_by_cooccurrence,
)
from reelvotes.recommend import rules
from reelvotes.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA
from reelvotes.session import session_settings
from reelvotes.sources.dataset import Dataset
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    physical_plan,
    collect_rows,
    count_unshuffled_bucket_scans,
)

# Make Spark treat a few megabytes as too large to broadcast or to process in a single task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 7, id % 5000) AS movie_id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    facts_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "key bigint, fact string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, None), (4, "z"), (None, "n")],
        "key bigint, detail string",
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, "key", how=how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_lookup_join_matches_int_and_bigint_keys(spark):
    facts_df = spark.createDataFrame([(1,), (2,)], "key bigint")
    assert collect_rows(
        lookup_join(facts_df, spark.createDataFrame([(1,)], "key int"), "key")
    ) == [(1,)]


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, skewed):
    degrees_df = count_by(skewed, "movie_id", name="degree")
    with session_settings(spark, LARGE_DATA_CONF):
        assert "skew=true" not in executed_plan(
            skewed.join(degrees_df, "movie_id").groupBy("movie_id").sum()
        )
        assert "skew=true" in executed_plan(
            lookup_join(skewed, degrees_df, "movie_id").groupBy("movie_id").sum()
        )


def test_lookup_join_never_broadcasts_fact_table(spark):
    assert "BuildLeft" not in executed_plan(
        lookup_join(spark.range(10), spark.range(10_000), "id")
    )


def test_materialize_by_user_splits_only_hot_users_across_files(spark, skewed):
    with session_settings(spark, LARGE_DATA_CONF):
        materialized_df = materialize_by_user(skewed.toDF("movie_id", "user_id"))
    user_files_df = materialized_df.select("user_id", "_metadata.file_name").distinct()
    files_per_user = dict(collect_rows(user_files_df.groupBy("user_id").count()))
    assert files_per_user[7] > 1 == statistics.median(files_per_user.values())


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in executed_plan(top_k(skewed, ["-user_id"], 3))
    assert "row_number(), 3, Partial" in executed_plan(
        top_k_per_group(skewed, ["movie_id"], ["-user_id"], 3)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = executed_plan(distinct_likes(Dataset(spark, odd_dir).ratings))
    assert (
        "GreaterThanOrEqual(rating,4)" in plan
        and "struct<user_id:bigint,movie_id:bigint,rating:int>" in plan
    )


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 11) AS team", "nullif(id % 7, 0) AS score"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, ["team"], ["-score", "id"])
    row_number_expr = (
        "row_number() OVER (PARTITION BY team ORDER BY score DESC NULLS LAST, id) - 1"
    )
    assert_same_rows(numbered_df, collect_rows(df.selectExpr("*", row_number_expr)))


def test_bucketed_edges_join_balances_hot_key_and_matches_plain_join(spark, skewed):
    degrees_df = count_by(skewed, "movie_id", name="degree")
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = BucketedEdges(skewed).join(degrees_df, "movie_id")
        assert count_unshuffled_bucket_scans(physical_plan(joined_df)) == 1
        partition_sizes = Counter(
            collect_rows(joined_df.selectExpr("spark_partition_id()"))
        ).values()
    assert max(partition_sizes) < 3 * statistics.mean(partition_sizes)
    assert (
        sum(partition_sizes) == skewed.count()
        and joined_df.exceptAll(skewed.join(degrees_df, "movie_id")).isEmpty()
    )


def brute_force_association_rules(likes_by_user, support):
    itemset_counts = Counter(
        itemset
        for movies in likes_by_user.values()
        for size in (1, 2, 3)
        for itemset in combinations(movies, size)
    )
    for itemset, n_users in itemset_counts.items():
        for consequent in itemset if len(itemset) == 3 and n_users >= support else ():
            antecedent = tuple(movie for movie in itemset if movie != consequent)
            if (confidence := n_users / itemset_counts[antecedent]) >= 0.3:
                yield *antecedent, consequent, n_users, confidence, confidence / (
                    itemset_counts[(consequent,)] / len(likes_by_user)
                )


def create_likes_df(spark, likes_by_user):
    rows = [(user, movie) for user, movies in likes_by_user.items() for movie in movies]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint")


def test_association_rules_require_min_support_of_one_per_thousand_users(spark):
    likes_by_user = {
        user: [1, 2, 3] if user < 7 else [4, 5, 6] if user < 13 else [user]
        for user in range(6001)
    }
    expected = list(brute_force_association_rules(likes_by_user, support=7))
    assert len(expected) == 3
    assert_same_rows(
        rules.mine_association_rules(create_likes_df(spark, likes_by_user)), expected
    )


def test_users_who_like_all_movies_count_toward_support_without_baskets(spark, written):
    rng = random.Random(5)
    likes_by_user = {
        user: sorted(rng.sample(range(40), 40 if user < 4 else rng.randint(1, 9)))
        for user in range(200)
    }
    assert_same_rows(
        rules.mine_association_rules(
            create_likes_df(spark, likes_by_user), min_users=7
        ),
        brute_force_association_rules(likes_by_user, 7),
    )
    (baskets_df,) = (df for df in written if {"x", "item"} <= set(df.columns))
    assert baskets_df.filter("user_id < 4").isEmpty()


def test_bucketed_edges_preaggregate_only_hot_keys_before_shuffle(spark, skewed):
    with session_settings(spark, LARGE_DATA_CONF):
        totals_df = BucketedEdges(skewed).totals(skewed, "movie_id", F.sum("user_id"))
        plan = executed_plan(totals_df)
    assert (
        plan.index("partial_sum")
        < plan.index("REPARTITION_BY_COL")
        < plan.index("ENSURE_REQUIREMENTS")
    )
    assert plan.index("ENSURE_REQUIREMENTS") < plan.rindex("partial_sum")
    assert_same_rows(totals_df, collect_rows(skewed.groupBy("movie_id").sum("user_id")))


def test_snapshot_assigns_row_ids_only_for_hot_or_null_users(
    spark, odd_dir, monkeypatch, written
):
    monkeypatch.setattr(snapshot, "MAX_VOTES_PER_TASK", 35)
    assert_matches_sql(
        clean_snapshot_build(spark, odd_dir), odd_dir, CLEAN_SNAPSHOT_BUILD_SQL
    )
    ratings_per_user = Counter(
        row.user_id for row in Dataset(spark, odd_dir).ratings.collect()
    )
    (numbered_df,) = (df for df in written if "row_id" in df.columns)
    assert (
        0
        < numbered_df.count()
        == sum(n for user, n in ratings_per_user.items() if user is None or n > 35)
        < ratings_per_user.total()
    )
