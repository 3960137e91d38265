"""Build a cleaned snapshot of the three tables that can be joined without dropping or duplicating votes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    when,
)

from reelvotes.functions.codes import has_valid_rating, normalized_title
from reelvotes.operators.joins import lookup_join, union_all
from reelvotes.operators.ranking import first_per_group, sort_columns
from reelvotes.operators.votes import count_by
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import materialize, save_parquet, save_all_parquet

# Users with more votes than this are skewed keys, too large to process in a single task.
MAX_VOTES_PER_TASK = 100_000


def clean_movie_ids(movies: DataFrame) -> DataFrame:
    """Map each catalogued ``movie_id`` to its canonical ``clean_movie_id``: the lowest id with the same title.

    Matching ignores case and spacing. An id with several titles uses the minimum; one with none maps to itself.
    """
    min_title = F.min(nullif(normalized_title(), lit(""))).alias("key")
    keys = movies.filter("movie_id IS NOT NULL").groupBy("movie_id").agg(min_title)
    min_ids = (
        keys.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(expr("min(movie_id) AS lowest"))
    )
    return lookup_join(keys, min_ids, "key", how="left").selectExpr(
        "movie_id", "nvl(lowest, movie_id) AS clean_movie_id"
    )


def assign_vote_status(
    ratings: DataFrame, movie_id_map: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add ``clean_movie_id`` and ``status`` to every rating. The status is ``kept`` or the first rejection reason.

    Valid votes are deduplicated per user and canonical movie by latest timestamp, highest rating, then lowest id.
    ``profiles`` must have one row per user.
    """
    rejection_reason = (
        when(expr("user_id IS NULL OR movie_id IS NULL"), "missing_id")
        .when(~has_valid_rating().eqNullSafe(True), "bad_rating")
        .when(col("clean_movie_id").isNull(), "unknown_movie")
        .when(col("has_profile").isNull(), "unknown_user")
    )
    known_users = profiles.selectExpr("user_id", "true AS has_profile")
    dedup_key = ["user_id", "clean_movie_id"]
    order_by = ["-timestamp_val", "-rating", "movie_id"]

    def classify_unskewed(votes: DataFrame) -> DataFrame:
        """Validate and rank votes, reusing one shuffle by user for both the join and the window."""
        window = Window.partitionBy(*dedup_key).orderBy(
            col("fault").isNotNull(), *sort_columns(order_by)
        )
        validated = votes.join(known_users, "user_id", "left").withColumn(
            "fault", rejection_reason
        )
        return validated.withColumn("won", when(row_number().over(window) == 1, "kept"))

    def classify_skewed(votes: DataFrame) -> DataFrame:
        """Validate and rank votes. A user's rows span tasks, so a materialized row id must distinguish duplicates."""
        joined = lookup_join(votes, known_users, "user_id", how="left")
        indexed = materialize(
            joined.withColumns(
                {"fault": rejection_reason, "row_id": monotonically_increasing_id()}
            )
        )
        deduplicated = first_per_group(
            indexed.filter("fault IS NULL"), dedup_key, [*order_by, "row_id"]
        )
        return indexed.join(
            deduplicated.selectExpr("row_id", "'kept' AS won"), "row_id", "left"
        )

    skewed_users = materialize(
        count_by(ratings, "user_id", name="size").filter(f"size > {MAX_VOTES_PER_TASK}")
    )
    flagged = lookup_join(ratings, skewed_users, "user_id", how="left")
    is_unskewed = expr("user_id IS NOT NULL AND size IS NULL")
    classified = union_all(
        classify(
            lookup_join(flagged.filter(condition), movie_id_map, "movie_id", how="left")
        )
        for classify, condition in (
            (classify_unskewed, is_unskewed),
            (classify_skewed, ~is_unskewed),
        )
    )
    return classified.selectExpr(
        *ratings.columns,
        "clean_movie_id",
        "coalesce(fault, won, 'superseded') AS status",
    )


def build_clean_snapshot(data: Dataset, output_dir: str) -> DataFrame:
    """Write deduplicated movies, users and ratings, and return the result of :func:`assign_vote_status`.

    The output is a valid data directory for any query. It also contains ``movie_id_map`` and a ``quarantine``
    table of all rejected votes. Rerunning overwrites every output.
    """
    movie_id_map = save_parquet(
        clean_movie_ids(data.movies), f"{output_dir}/movie_id_map"
    )
    mapped_movies = lookup_join(data.movies, movie_id_map, "movie_id")
    catalogue = first_per_group(
        mapped_movies, ["clean_movie_id"], ["movie_id", "title", "genres"]
    )
    dimensions = {
        "movies.parquet": catalogue.selectExpr(
            "clean_movie_id AS movie_id", "title", "genres"
        ),
        "users.parquet": first_per_group(
            data.users.filter("user_id IS NOT NULL"), ["user_id"], data.users.columns
        ),
    }
    profiles = save_all_parquet(dimensions, output_dir)["users.parquet"]
    with data.sized_tasks():
        classified = materialize(
            assign_vote_status(data.ratings, movie_id_map, profiles)
        )
    clean_votes = classified.filter("status = 'kept'").withColumn(
        "movie_id", col("clean_movie_id")
    )
    outputs = {
        "ratings.parquet": clean_votes.select(data.ratings.columns),
        "quarantine": classified.filter("status != 'kept'"),
    }
    output_count = sum(
        table.count() for table in save_all_parquet(outputs, output_dir).values()
    )
    input_count = data.ratings.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{output_count} votes were stored or quarantined, but {input_count} came in"
        )
    return classified
