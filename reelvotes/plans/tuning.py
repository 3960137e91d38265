"""Hyperparameter tuning on a validation split of the training data, so the test set is evaluated only once."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from reelvotes.learning.genre_model import SMOOTHING, genre_accuracy, predict_genres
from reelvotes.learning.holdout import split_latest_holdout
from reelvotes.learning.like_model import LikeModel, LikeModelConfig, hide_latest_likes
from reelvotes.learning.rating_model import (
    RatingModelConfig,
    RatingModel,
    prediction_errors,
)
from reelvotes.operators.genres import collect_genres, known_genre_sets
from reelvotes.operators.joins import lookup_join
from reelvotes.operators.votes import (
    USER_MOVIE_KEY,
    latest_votes,
    distinct_interactions,
    materialize_by_user,
    user_favorites,
)
from reelvotes.plans.training import (
    HOLD_OUT_ONE_IN,
    train_genre_model,
    train_like_model,
    train_rating_model,
)
from reelvotes.recommend.backtest import score_lists
from reelvotes.session import run_concurrently
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import materialize, save_parquet


def build_trials[Settings](
    baseline: Settings, **param_values: Sequence[float]
) -> tuple[Settings, ...]:
    """Return ``baseline``, then one variant per value in ``param_values``, changing one field at a time."""
    return baseline, *(
        replace(baseline, **{name: value})
        for name, values in param_values.items()
        for value in values
    )


RATING_TRIALS = build_trials(
    RatingModelConfig(),
    num_factors=(4, 8),
    factor_penalty=(2.0, 8.0),
    bias_penalty=(1.5, 6.0),
)
LIKE_TRIALS = build_trials(
    LikeModelConfig(),
    weights_per_movie=(5, 20),
    shrinkage=(5, 80),
    evidence_share=(0.25, 1.0),
)
GENRE_TRIALS = (SMOOTHING, 1, 25)


def _validation_split(
    ratings: DataFrame, split_fn: Callable[[DataFrame], Sequence[DataFrame]]
) -> Sequence[DataFrame]:
    """Drop all ratings for the user-movie pairs ``split_fn`` holds out, then split the rest into train/validation."""
    _, test_df = split_fn(ratings)
    return split_fn(
        lookup_join(
            ratings, test_df.select(*USER_MOVIE_KEY), *USER_MOVIE_KEY, how="left_anti"
        )
    )


def _select_best_trial[Settings](
    data: Dataset,
    output_dir: str,
    trials: Sequence[Settings],
    loss_fn: Callable[[Settings], DataFrame],
) -> Settings:
    """Save all results to ``trials`` and return the first trial with the lowest loss. Null losses rank last."""
    losses = run_concurrently(
        data.spark, lambda config: loss_fn(config).first()[0], trials
    )
    best_index = min(
        range(len(trials)), key=lambda i: math.inf if losses[i] is None else losses[i]
    )
    rows = [
        (i, repr(config), losses[i], i == best_index) for i, config in enumerate(trials)
    ]
    report_df = data.spark.createDataFrame(
        rows, "trial int, settings string, loss double, chosen boolean"
    )
    save_parquet(report_df, f"{output_dir}/trials")
    return trials[best_index]


def tune_rating_model(
    data: Dataset, output_dir: str, trials: Sequence[RatingModelConfig] = RATING_TRIALS
) -> DataFrame:
    """Run :func:`train_rating_model` with the config that minimizes RMSE on each user's second-to-last rating."""
    train_df, val_df = _validation_split(
        data.ratings, lambda ratings: split_latest_holdout(latest_votes(ratings))
    )

    def compute_rmse(config: RatingModelConfig) -> DataFrame:
        return prediction_errors(
            RatingModel.fit(train_df, config).predict(val_df), train_df
        ).select("model_rmse")

    return train_rating_model(
        data, output_dir, _select_best_trial(data, output_dir, trials, compute_rmse)
    )


def tune_like_model(
    data: Dataset, output_dir: str, trials: Sequence[LikeModelConfig] = LIKE_TRIALS
) -> DataFrame:
    """Run :func:`train_like_model` with the config that minimizes miss rate on each user's second-to-last like."""
    train_df, val_df = _validation_split(data.ratings, hide_latest_likes)
    likes = user_favorites(train_df).select(*USER_MOVIE_KEY)

    def compute_miss_rate(config: LikeModelConfig) -> DataFrame:
        model = LikeModel.fit(likes, config)
        most_liked = materialize(model.most_liked(likes, train_df))
        recommendations = model.recommend(
            likes, train_df, most_liked, evidence_share=config.evidence_share
        )
        return score_lists({"learned": recommendations}, val_df).selectExpr(
            "1 - hit_rate"
        )

    return train_like_model(
        data,
        output_dir,
        _select_best_trial(data, output_dir, trials, compute_miss_rate),
    )


def tune_genre_model(
    data: Dataset, output_dir: str, trials: Sequence[float] = GENRE_TRIALS
) -> DataFrame:
    """Run :func:`train_genre_model` with the smoothing that minimizes error on a quarter of the labelled movies."""
    genre_sets = materialize(known_genre_sets(data.movies, data.genre_names))
    fold_expr = f"pmod(movie_id, {HOLD_OUT_ONE_IN})"
    train_df = genre_sets.filter(f"{fold_expr} > 1")
    val_df = genre_sets.filter(f"{fold_expr} = 1")
    interactions = materialize_by_user(distinct_interactions(data.ratings))
    genres = collect_genres(data.genre_names)

    def compute_error_rate(smoothing: float) -> DataFrame:
        return genre_accuracy(
            predict_genres(interactions, train_df, genres, smoothing), val_df
        ).selectExpr("1 - accuracy")

    return train_genre_model(
        data,
        output_dir,
        _select_best_trial(data, output_dir, trials, compute_error_rate),
    )
