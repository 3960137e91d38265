"""Tests that hyperparameters are selected using only training data and are applied to the saved model."""

import pytest
from pyspark.sql import functions as F

from reelvotes.learning.like_model import LikeModel, LikeModelConfig
from reelvotes.learning.rating_model import RatingModelConfig, RatingModel
from reelvotes.plans import tuning
from reelvotes.sources.dataset import Dataset
from tests import odd_site
from tests.compare import assert_same_rows, collect_rows


def read_trials(spark, output_dir):
    return spark.read.parquet(str(output_dir / "trials")).select(
        "trial", "loss", "chosen"
    )


def read_chosen_trial(spark, output_dir):
    (chosen_row,) = read_trials(spark, output_dir).filter("chosen").collect()
    return chosen_row.trial


def test_holdout_ratings_do_not_affect_model_selection(spark, odd_dir, tmp_path):
    trials = tuning.build_trials(
        RatingModelConfig(num_factors=1, passes=1), num_factors=[2]
    )
    predictions_df = tuning.tune_rating_model(
        Dataset(spark, odd_dir), str(tmp_path / "before"), trials
    )
    user_factors_df = RatingModel.load(spark, str(tmp_path / "before" / "model")).users
    assert (
        len(user_factors_df.first().vector)
        == 1 + trials[read_chosen_trial(spark, tmp_path / "before")].num_factors
    )

    holdout_keys = set(collect_rows(predictions_df.select("user_id", "movie_id")))
    ratings = [
        (
            user,
            movie,
            (
                6 - rating
                if (user, movie) in holdout_keys and rating in range(1, 6)
                else rating
            ),
            timestamp,
        )
        for user, movie, rating, timestamp in odd_site.TABLES["ratings"]
    ]
    assert ratings != odd_site.TABLES["ratings"]
    modified_data = Dataset(
        spark, odd_site.write_tables(tmp_path / "site", ratings=ratings)
    )
    tuning.tune_rating_model(modified_data, str(tmp_path / "after"), trials)
    assert_same_rows(
        read_trials(spark, tmp_path / "after"),
        collect_rows(read_trials(spark, tmp_path / "before")),
    )


def test_like_model_tuning_selects_personalized_config(spark, medium_dir, tmp_path):
    trials = [LikeModelConfig(evidence_share=0.0), LikeModelConfig(weights_per_movie=7)]
    tuning.tune_like_model(Dataset(spark, medium_dir), str(tmp_path), trials)
    assert read_chosen_trial(spark, tmp_path) == 1
    weights_df = LikeModel.load(spark, str(tmp_path / "model")).weights
    assert weights_df.groupBy("movie_id").count().agg(F.max("count")).first()[0] == 7


def test_holdout_genres_do_not_affect_model_selection(spark, odd_dir, tmp_path):
    movies = [
        (*row[:2], "Unused") if (row[0] or 1) % 5 == 0 else row
        for row in odd_site.TABLES["movies"]
    ]
    relabelled_dir = odd_site.write_tables(
        tmp_path / "site", ratings=odd_site.TABLES["ratings"], movies=movies
    )
    for name, data_dir in [("before", odd_dir), ("after", relabelled_dir)]:
        tuning.tune_genre_model(Dataset(spark, data_dir), str(tmp_path / name))
    baseline = collect_rows(read_trials(spark, tmp_path / "before"))
    assert [loss for _, loss, chosen in baseline if chosen] == pytest.approx(
        [min(loss for _, loss, _ in baseline)]
    )
    assert_same_rows(read_trials(spark, tmp_path / "after"), baseline)


def test_first_trial_is_selected_when_validation_set_is_empty(
    spark, empty_dir, tmp_path
):
    assert tuning.tune_genre_model(
        Dataset(spark, empty_dir), str(tmp_path), trials=[5, 1]
    ).isEmpty()
    assert_same_rows(read_trials(spark, tmp_path), [(0, None, True), (1, None, False)])
