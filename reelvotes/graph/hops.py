"""Shortest-path distance from each user to the nearest target user, where one hop is a shared liked movie."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelvotes.operators.edges import BucketedEdges
from reelvotes.recommend.targets import distinct_targets
from reelvotes.workspace import new_temp_path, save_parquet


def similarity_hops(likes: DataFrame, target_users: DataFrame) -> DataFrame:
    """Return each reachable user's minimum ``hops`` to a target, and the lowest ``target_id`` at that distance.

    ``likes`` must be materialized and deduplicated. A multi-source breadth-first search runs from all
    targets until it finds no new users. Each iteration writes only its frontier. The graph is undirected,
    so any revisited user is in one of the last two frontiers.
    """
    spark = likes.sparkSession
    edges = BucketedEdges(likes)
    frontiers_dir = new_temp_path(spark, "frontiers")
    min_target_id = expr("min(target_id) AS target_id")
    targets = distinct_targets(target_users).selectExpr(
        "bigint(user_id) AS user_id", "bigint(user_id) AS target_id"
    )
    previous = frontier = save_parquet(targets, f"{frontiers_dir}/hops=0")
    for hops in count(1):
        if frontier.isEmpty():
            break
        movies = edges.join(frontier, "user_id").groupBy("movie_id").agg(min_target_id)
        reached = edges.join(movies, "movie_id").groupBy("user_id").agg(min_target_id)
        unvisited = reached.join(previous.union(frontier), "user_id", "left_anti")
        previous = frontier
        frontier = save_parquet(unvisited, f"{frontiers_dir}/hops={hops}")
    frontiers = spark.read.schema("user_id bigint, target_id bigint, hops int").parquet(
        frontiers_dir
    )
    return frontiers.select("user_id", "hops", "target_id")
