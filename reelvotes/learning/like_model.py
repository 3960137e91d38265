"""Personalized top-k recommendations from a sparse linear item-item model of likes.

The probability that a user likes a movie starts at the movie's ``base_rate``. Each movie the user already
likes adds a learned ``weight``: the uplift over that rate among the users who like it. Scoring uses only
the stored weights, so unlike latent-factor scoring it never needs a user-movie cross join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelvotes.learning.holdout import split_latest_holdout
from reelvotes.operators.joins import lookup_join
from reelvotes.operators.ranking import top_k_per_group
from reelvotes.operators.votes import USER_MOVIE_KEY, count_by, drop_null_ids
from reelvotes.recommend.neighbours import best_offers, liked_together, neighbour_offers
from reelvotes.recommend.unseen import first_unseen_overall
from reelvotes.schemas import MIN_LIKED_RATING
from reelvotes.workspace import save_all_parquet

# Weights are quantized to multiples of a power of two, so sums are exact in any order and ties are deterministic.
_WEIGHT_STEPS = 2**30


def hide_latest_likes(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one training row per user and movie, and the held-out latest like of each user with at least five."""
    max_aggs = [
        expr("max(rating) AS rating"),
        expr("max(timestamp_val) AS timestamp_val"),
    ]
    return split_latest_holdout(
        drop_null_ids(ratings).groupBy(USER_MOVIE_KEY).agg(*max_aggs),
        eligible=f"rating >= {MIN_LIKED_RATING}",
    )


@dataclass(frozen=True)
class LikeModelConfig:
    """Hyperparameters controlling the model's sparsity and regularization.

    ``shrinkage`` reduces the weights of movies with few likes. A user's likes are correlated, so
    each one's contribution is scaled by ``evidence_share``.
    """

    min_users: int = 5
    weights_per_movie: int = 10
    shrinkage: int = 20
    evidence_share: float = 0.5


@dataclass(frozen=True)
class LikeModel:
    """A ``base_rate`` per movie, and a ``weight`` for each of its top neighbours (``similar_movie_id``)."""

    base_rates: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls, likes: DataFrame, config: LikeModelConfig = LikeModelConfig()
    ) -> "LikeModel":
        """Fit the model on materialized, deduplicated likes."""
        total_users = max(likes.select("user_id").distinct().count(), 1)
        like_counts = count_by(likes, "movie_id", name="likers")
        uplift = f"(num_users - likers * (similar_likers / {total_users})) / (likers + {config.shrinkage})"
        weights = (
            liked_together(likes, config.min_users)
            .selectExpr(
                "movie_id",
                "similar_movie_id",
                f"rint({uplift} * {_WEIGHT_STEPS}) / {_WEIGHT_STEPS} AS weight",
            )
            .filter("weight > 0")
        )
        order_by = ["-weight", "similar_movie_id"]
        top_weights = top_k_per_group(
            weights, ["movie_id"], order_by, config.weights_per_movie
        )
        return cls(
            like_counts.selectExpr("movie_id", f"likers / {total_users} AS base_rate"),
            top_weights.drop("rank"),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one."""
        save_all_parquet(vars(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LikeModel":
        """Load a saved model from ``path``."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("base_rates", "weights")
            )
        )

    def most_liked(
        self, likes: DataFrame, ratings: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return the popularity baseline: the top ``k`` unseen movies by base rate for each user in ``likes``."""
        users = likes.select("user_id").distinct()
        return first_unseen_overall(
            users, self.base_rates, ratings, ["-base_rate", "movie_id"], k
        )

    def recommend(
        self,
        likes: DataFrame,
        ratings: DataFrame,
        most_liked: DataFrame,
        k: int = 10,
        evidence_share: float = LikeModelConfig.evidence_share,
    ) -> DataFrame:
        """Return the top ``k`` unseen movies by score for each user in ``likes``.

        Weights are positive, so a movie that receives none can reach the top ``k`` only on its base rate, and is
        then already in the user's :meth:`most_liked`. The result is therefore the same as scoring all movies.
        """
        neighbours = lookup_join(
            self.weights,
            self.base_rates.toDF("similar_movie_id", "base_rate"),
            "similar_movie_id",
        )
        fallbacks = most_liked.selectExpr(
            "user_id",
            "array(movie_id) AS movie_id",
            "array(0D) AS weight",
            "array(base_rate) AS base_rate",
        )
        candidates = neighbour_offers(likes, neighbours).unionByName(fallbacks)
        return best_offers(
            candidates, ratings, f"max(base_rate) + {evidence_share}D * sum(weight)", k
        )
