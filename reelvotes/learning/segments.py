"""Audience segmentation based on the genre distribution of each user's rated movies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from reelvotes.operators.joins import lookup_join
from reelvotes.operators.votes import count_by, distinct_interactions
from reelvotes.workspace import materialize


def user_genre_shares(
    ratings: DataFrame, genre_sets: DataFrame, genres: list[str]
) -> DataFrame:
    """Return each user's ``num_movies`` (rated movies with a genre) and ``mix`` (genre shares in ``genres`` order)."""
    genre_flags = genre_sets.select(
        "movie_id",
        *(
            array_contains("genre_set", genre).alias(f"is_{index}")
            for index, genre in enumerate(genres)
        ),
    )
    counts = ", ".join(f"count_if(is_{index})" for index in range(len(genres)))
    return (
        lookup_join(distinct_interactions(ratings), genre_flags, "movie_id")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS num_movies"),
            expr(f"cast(array({counts}) AS array<double>) AS counts"),
        )
        .selectExpr("*", "aggregate(counts, 0D, (a, b) -> a + b) AS total")
        .selectExpr("user_id", "num_movies", "transform(counts, n -> n / total) AS mix")
    )


def assign_segments(
    genre_shares: DataFrame, num_segments: int = 8, max_iter: int = 10, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to materialized genre shares. Identical vectors are fitted as one weighted point."""
    if genre_shares.isEmpty():
        return genre_shares.withColumn("segment", lit(0))
    features = array_to_vector(col("mix"))
    points = materialize(count_by(genre_shares, "mix", name="users")).withColumn(
        "features", features
    )
    k_means = KMeans(
        k=num_segments,
        maxIter=max_iter,
        seed=seed,
        weightCol="users",
        predictionCol="segment",
    )
    return (
        k_means.fit(points)
        .transform(genre_shares.withColumn("features", features))
        .drop("features")
    )


def segment_profiles(segmented: DataFrame, genres: list[str]) -> DataFrame:
    """Return ``num_users`` and ``mean_share`` for each segment and genre."""
    shares = segmented.select(
        "segment", explode(map_from_arrays(lit(genres), "mix")).alias("genre", "share")
    )
    return shares.groupBy("segment", "genre").agg(
        expr("count(*) AS num_users"), expr("avg(share) AS mean_share")
    )
