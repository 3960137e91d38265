"""Deterministic user-level samples, which contain either all of a user's ratings or none.

A bucket expression is a column that assigns each row a 1-based bucket using only its
``user_id``. :func:`modulo_bucket` produces the same samples in any engine. With
:func:`reelvotes.sources.layouts.stored_bucket`, the samples match the files of a bucketed table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline

from reelvotes.operators.ranking import top_k
from reelvotes.operators.votes import count_by
from reelvotes.schemas import MAX_RATING


def modulo_bucket(num_buckets: int) -> Column:
    """Return an expression that buckets users by id modulo ``num_buckets``. A null id gives a null bucket."""
    return expr(f"int(pmod(user_id, {num_buckets})) + 1")


def sampled_users(sample: DataFrame) -> DataFrame:
    """Return each sampled user's rating count along with the total sample size."""
    per_user = count_by(sample, "user_id", name="num_ratings")
    return per_user.withColumn(
        "sample_size", per_user.selectExpr("sum(num_ratings)").scalar()
    )


def sample_means(
    ratings: DataFrame, bucket_expr: Column, buckets: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compute the unrounded mean rating per bucket in a single scan. Empty buckets have a null mean."""
    means = [
        expr(
            f"struct({bucket} AS bucket, avg(if(bucket = {bucket}, rating, NULL)) AS avg_rating_sample)"
        )
        for bucket in buckets
    ]
    return (
        ratings.withColumn("bucket", bucket_expr)
        .agg(array(*means).alias("means"))
        .select(inline("means"))
    )


def top_five_star_movies(
    ratings: DataFrame, bucket_expr: Column, bucket: int = 1, k: int = 10
) -> DataFrame:
    """Return the ``k`` movies with the most five-star votes within one bucket."""
    sample = ratings.filter(f"rating = {MAX_RATING}").filter(bucket_expr == bucket)
    return top_k(
        count_by(sample, "movie_id", name="num_5star_ratings"),
        ["-num_5star_ratings", "movie_id"],
        k,
    )
