"""Bucketed edge tables for iterative jobs, so that each iteration shuffles only the other side of the join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from reelvotes.operators.votes import USER_MOVIE_KEY, count_by
from reelvotes.session import run_concurrently, get_shuffle_partitions
from reelvotes.workspace import materialize, save_bucketed

# Hot keys are salted into partitions sized so that about this many fill an average bucket.
PARTITIONS_PER_BUCKET = 4


class BucketedEdges:
    """Materialized edges, unique on (``user_id``, ``movie_id``), saved as one bucketed table per join key.

    Each table is bucketed on its key and a salt. Only keys detected as hot get multiple salts. There are
    at most :data:`PARTITIONS_PER_BUCKET` hot keys per bucket, so they are safe to broadcast.
    """

    def __init__(self, edges: DataFrame) -> None:
        spark = edges.sparkSession
        num_buckets = get_shuffle_partitions(spark)
        rows_per_salt = edges.count() // (PARTITIONS_PER_BUCKET * num_buckets) + 1

        def bucket_by_key(key: str) -> tuple[DataFrame, DataFrame]:
            sizes = count_by(edges, key, name="size").filter(f"size > {rows_per_salt}")
            hot_keys = broadcast(
                materialize(
                    sizes.selectExpr(
                        key, f"int(ceil(size / {rows_per_salt})) AS num_salts"
                    )
                )
            )
            salted = edges.join(hot_keys, key, "left").selectExpr(
                *edges.columns,
                f"pmod(hash({', '.join(USER_MOVIE_KEY)}), nvl(num_salts, 1)) AS salt",
            )
            return save_bucketed(salted, [key, "salt"], num_buckets), hot_keys

        self._sides = dict(
            zip(USER_MOVIE_KEY, run_concurrently(spark, bucket_by_key, USER_MOVIE_KEY))
        )

    def join(self, lookup: DataFrame, key: str) -> DataFrame:
        """Inner join the edges to ``lookup`` on ``user_id`` or ``movie_id``, dropping unmatched edges."""
        bucketed, hot_keys = self._sides[key]
        replicated = lookup.join(hot_keys, key, "left").selectExpr(
            *lookup.columns, "explode(sequence(0, nvl(num_salts, 1) - 1)) AS salt"
        )
        return bucketed.join(replicated, [key, "salt"]).drop("salt")

    def totals(self, joined: DataFrame, key: str, *aggregates: Column) -> DataFrame:
        """Aggregate ``joined`` edges by ``key``, for ``aggregates`` that are wider than their input rows.

        A task sees few edges per non-hot key, so partial aggregation would only increase the shuffle size.
        Those edges are shuffled unaggregated, and only hot keys are pre-aggregated.
        """
        _, hot_keys = self._sides[key]
        non_hot_totals = (
            joined.join(hot_keys, key, "left_anti")
            .repartition(key)
            .groupBy(key)
            .agg(*aggregates)
        )
        return non_hot_totals.union(
            joined.join(hot_keys, key, "left_semi").groupBy(key).agg(*aggregates)
        )
