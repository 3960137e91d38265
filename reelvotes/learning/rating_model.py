"""Rating prediction using biased matrix factorization.

A rating is modelled as the global mean, plus a user bias and a movie bias, plus the dot product of
their latent factors (Koren, Bell and Volinsky, 2009). Training uses alternating least squares (ALS).
MLlib's ALS supports only 32-bit ids, has no bias terms and holds all of a movie's ratings in one
task; here the normal equations are plain sums, so a hot movie is aggregated across many tasks.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, pandas_udf

from reelvotes.operators.edges import BucketedEdges
from reelvotes.operators.joins import lookup_join
from reelvotes.schemas import MAX_RATING, MIN_RATING
from reelvotes.workspace import IterationCheckpointer, materialize, save_all_parquet


@dataclass(frozen=True)
class RatingModelConfig:
    """Hyperparameters for the model's rank, iteration count and L2 regularization."""

    num_factors: int = 6
    passes: int = 5
    bias_penalty: float = 3.0
    factor_penalty: float = 4.0
    factor_penalty_per_vote: float = 0.05


@dataclass(frozen=True)
class RatingModel:
    """One row with the global ``mean``, and a ``vector`` per user and per movie: the bias, then the latent factors."""

    overall: DataFrame
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, config: RatingModelConfig = RatingModelConfig()
    ) -> "RatingModel":
        """Fit the model on a materialized DataFrame with ``user_id``, ``movie_id`` and ``rating``."""
        global_mean = materialize(ratings.selectExpr("avg(rating) AS mean"))
        residuals = ratings.selectExpr(
            "user_id",
            "movie_id",
            f"rating - {global_mean.first()[0] or 0.0!r}D AS residual",
        )
        initial_factors = ", ".join(
            f"hash({factor}, user_id) / {2**32}D"
            for factor in range(config.num_factors)
        )
        with_users = residuals.selectExpr(
            "*", f"array(0D, {initial_factors}) AS vector"
        )
        edges = BucketedEdges(residuals)
        movie_checkpointer = IterationCheckpointer()
        user_checkpointer = IterationCheckpointer()
        for _ in range(config.passes):
            movies = movie_checkpointer.advance(
                _fit_factors(edges, with_users, "movie_id", config)
            )
            users = user_checkpointer.advance(
                _fit_factors(edges, edges.join(movies, "movie_id"), "user_id", config)
            )
            with_users = edges.join(users, "user_id")
        return cls(
            global_mean, users, _fit_factors(edges, with_users, "movie_id", config)
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one."""
        save_all_parquet(vars(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a saved model from ``path``."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("overall", "users", "movies")
            )
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unknown users and movies get zero bias and factors."""
        joined = lookup_join(
            pairs, self.users.toDF("user_id", "taste"), "user_id", how="left"
        )
        joined = lookup_join(
            joined, self.movies.toDF("movie_id", "traits"), "movie_id", how="left"
        )
        dot_product = "aggregate(slice(zip_with(taste, traits, (a, b) -> a * b), 2, size(taste)), 0D, (a, b) -> a + b)"
        estimate = self.overall.scalar() + expr(
            f"zeroifnull(taste[0]) + zeroifnull(traits[0]) + zeroifnull({dot_product})"
        )
        clipped = least(
            greatest(estimate, lit(float(MIN_RATING))), lit(float(MAX_RATING))
        )
        return joined.select(*pairs.columns, clipped.alias("prediction"))


def _fit_factors(
    edges: BucketedEdges, residuals: DataFrame, key: str, config: RatingModelConfig
) -> DataFrame:
    """Fit one ridge regression per ``key``, using residuals joined to the other side's fixed ``vector``."""
    features = [
        "1D",
        *(f"vector[{factor + 1}]" for factor in range(config.num_factors)),
    ]
    gram_terms = [
        f"sum({features[row]} * {features[column]})"
        for row, column in zip(*np.triu_indices(len(features)))
    ]
    rhs_terms = [f"sum({feature} * (residual - vector[0]))" for feature in features]
    sums = edges.totals(
        residuals, key, expr(f"struct({', '.join(gram_terms + rhs_terms)}) AS sums")
    )
    return sums.select(
        key, _solve_normal_equations(col("sums"), config).alias("vector")
    )


def _solve_normal_equations(sums: Column, config: RatingModelConfig) -> Column:
    size = config.num_factors + 1
    penalty = np.diag(
        [config.bias_penalty] + [config.factor_penalty] * config.num_factors
    )
    penalty_per_rating = np.diag(
        [0.0] + [config.factor_penalty_per_vote] * config.num_factors
    )
    rows, columns = np.triu_indices(size)

    @pandas_udf("array<double>")
    def solve(batch: pd.DataFrame) -> pd.Series:
        gram_terms, rhs_terms = np.hsplit(batch.to_numpy(dtype=float), [len(rows)])
        matrices = np.empty((len(batch), size, size))
        matrices[:, rows, columns] = matrices[:, columns, rows] = gram_terms
        rating_counts = matrices[:, :1, :1]
        solutions = np.linalg.solve(
            matrices + penalty + rating_counts * penalty_per_rating,
            rhs_terms[..., None],
        )
        return pd.Series(list(solutions[..., 0]))

    return solve(sums)


def prediction_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of a baseline that predicts each movie's training mean."""
    movie_means = training.groupBy("movie_id").agg(expr("avg(rating) AS movie_mean"))
    baseline = coalesce("movie_mean", training.selectExpr("avg(rating)").scalar())
    return (
        lookup_join(predictions, movie_means, "movie_id", how="left")
        .withColumn("baseline", baseline)
        .selectExpr(
            "count(*) AS num_ratings",
            "sqrt(avg(pow(prediction - rating, 2))) AS model_rmse",
            "sqrt(avg(pow(baseline - rating, 2))) AS baseline_rmse",
        )
    )
