"""Tests that larger inputs increase the task count rather than the partition size."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reelvotes import session
from reelvotes.queries import all_queries, get_reference_sql
from reelvotes.sources import files
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import create_temp_database
from tests.compare import assert_matches_sql

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SIZED_QUERIES = [
    "audience_dashboard_cube",
    "preferred_genre",
    "cluster_batch_run",
    "recommend_by_genre",
    "recommend_by_cooccurrence",
    "genres_by_gender",
    "genres_by_age",
    "data_quality_audit",
]


@pytest.fixture
def task_sizes(spark, monkeypatch):
    """Record the advisory partition size in effect at each DataFrame write during a test."""
    sizes, original_write = [], DataFrame.write.fget
    write_spy = property(
        lambda df: sizes.append(spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None))
        or original_write(df)
    )
    monkeypatch.setattr(DataFrame, "write", write_spy)
    return sizes


def test_partition_size_stays_bounded_when_input_quadruples(
    spark, tmp_path, monkeypatch
):
    def get_max_partition_rows(num_rows):
        ratings_df = spark.range(num_rows).selectExpr(
            "xxhash64(id) AS user_id", "id AS movie_id"
        )
        ratings_df.write.parquet(f"{tmp_path}/{num_rows}/ratings.parquet")
        data = Dataset(spark, f"{tmp_path}/{num_rows}")
        with data.sized_tasks():
            counts_df = (
                data.ratings.distinct()
                .selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
            return max(row["count"] for row in counts_df.collect())

    monkeypatch.setattr(session, "TASK_BYTES", 100_000)
    assert get_max_partition_rows(200_000) < 1.5 * get_max_partition_rows(50_000)


def test_sized_tasks_preserves_smaller_advisory_size_and_higher_partition_count(spark):
    with session.session_settings(
        spark,
        {ADVISORY_PARTITION_SIZE_KEY: "2k", "spark.sql.shuffle.partitions": "5000"},
    ):
        with session.sized_tasks(spark, 1 << 40):
            assert (
                spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
                session.get_shuffle_partitions(spark),
            ) == ("2048", 5000)
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "2k"


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_query_sets_and_restores_advisory_partition_size(
    spark, odd_dir, monkeypatch, task_sizes, name
):
    monkeypatch.setattr(
        session,
        "TASK_BYTES",
        files.size_in_bytes(spark, f"{odd_dir}/ratings.parquet") // 2,
    )
    query = all_queries()[name]
    result_df = query(spark, odd_dir)
    assert any(task_sizes) and spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) is None
    if statement := get_reference_sql(query):
        assert_matches_sql(result_df, odd_dir, statement)
