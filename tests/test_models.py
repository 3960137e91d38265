"""Tests for model output on edge-case data and model quality on holdout data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from reelvotes.learning.holdout import split_latest_holdout
from reelvotes.schemas import RATINGS_SCHEMA
from reelvotes.sources.dataset import Dataset
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data(request, spark):
    return Dataset(spark, request.getfixturevalue(request.param))


@pytest.fixture
def has_tastes(data, medium_dir):
    """Return whether the dataset has learnable preferences. Ratings in the edge-case dataset are random."""
    return data.folder == medium_dir


def read_evaluation(data, output_dir):
    return data.spark.read.parquet(str(output_dir / "evaluation")).collect()


def collect_ranked_lists(df):
    """Return each user's movies in rank order, asserting that ranks are consecutive and scores non-increasing."""
    recs_by_user = defaultdict(list)
    for user, rank, movie, score in sorted(
        collect_rows(df.select("user_id", "rank", "movie_id", "score"))
    ):
        assert rank == len(recs_by_user[user]) + 1 and math.isfinite(score)
        assert all(
            score <= prev_score and movie != prev_movie
            for prev_movie, prev_score in recs_by_user[user]
        )
        recs_by_user[user].append((movie, score))
    return {user: [movie for movie, _ in recs] for user, recs in recs_by_user.items()}


def test_latest_ratings_are_held_out_from_training(spark):
    rows = [
        (1, movie, 3, timestamp)
        for movie, timestamp in [(1, None), (2, -5), (3, 9), (4, 9), (5, 1)]
    ]
    rows += [(2, movie, 3, None) for movie in range(5)] + [
        (3, movie, 3, movie) for movie in range(4)
    ]
    train_df, holdout_df = split_latest_holdout(
        spark.createDataFrame(rows, RATINGS_SCHEMA)
    )
    assert_same_rows(holdout_df, [(1, 4, 3), (2, 4, 3)])
    assert_same_rows(train_df.union(holdout_df), [row[:3] for row in rows])
