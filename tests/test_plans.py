"""End-to-end tests for job outputs, reruns and handling of invalid input."""

import pytest
from pyspark.errors import AnalysisException

from reelvotes.plans import ingest, reporting, snapshot, warehouse
from reelvotes.queries import all_queries, get_reference_sql
from reelvotes.sources import catalog
from reelvotes.sources.dataset import Dataset
from reelvotes.workspace import create_temp_database
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def assert_matches_reference_sql(actual_df, data, query_name):
    assert_matches_sql(
        actual_df, data.folder, get_reference_sql(all_queries()[query_name])
    )


def test_batch_run_stops_at_first_failed_step(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.run_batch(
            Dataset(spark, str(tmp_path / "nowhere")),
            str(tmp_path),
            create_temp_database(spark, "batch"),
        )
    assert not list(tmp_path.iterdir())


def test_base_tables_are_queryable_and_drop_preserves_files(spark, data, tmp_path):
    database = create_temp_database(spark, "base")
    for _ in range(2):
        assert_matches_reference_sql(
            ingest.load_base_tables(data, str(tmp_path), database, keep=True),
            data,
            "base_tables_load",
        )
    assert_matches_reference_sql(
        spark.sql(f"SELECT * FROM {database}.movies"), data, "scan_movies"
    )
    assert catalog.preview(spark.table(f"{database}.ratings")).count() == 5

    staged_files = sorted(tmp_path.glob("staged/*/part-*"))
    for _ in range(2):
        catalog.drop_tables(spark, database, ["ratings", "movies", "users"])
    assert catalog.list_tables(spark, database) == []
    assert staged_files and sorted(tmp_path.glob("staged/*/part-*")) == staged_files


def test_run_analyses_writes_all_outputs(data, tmp_path):
    outputs = reporting.run_analyses(data, str(tmp_path))
    assert (
        sorted(outputs) == sorted(path.name for path in tmp_path.iterdir())
        and len(outputs) == 10
    )
    for name, df in outputs.items():
        assert_matches_reference_sql(df, data, name)


def test_report_writes_all_tables(spark, data, tmp_path):
    reporting.run_report_from_raw(data, str(tmp_path))
    rankings = [
        "report_top_popular",
        "report_top_rated",
        "top_genres_by_votes",
        "votes_by_age",
    ]
    for name in [*rankings, "rating_distribution", "gender_summary"]:
        assert_matches_reference_sql(
            spark.read.parquet(str(tmp_path / name)), data, name
        )


def test_report_error_identifies_missing_input(spark, tmp_path):
    paths = dict.fromkeys(["ratings", "movies", "users"], str(tmp_path))
    with pytest.raises(FileNotFoundError, match="movie means"):
        reporting.run_summary_report(
            spark, paths, str(tmp_path / "absent"), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError, match="the users at"):
        reporting.run_summary_report(
            spark,
            paths | {"users": str(tmp_path / "absent")},
            str(tmp_path),
            str(tmp_path),
        )


def test_favorites_view_replaces_existing_view(spark, data):
    spark.range(1).createOrReplaceTempView("user_favorites")
    reporting.create_favorites_view(data.ratings)
    assert_matches_reference_sql(
        spark.sql("SELECT * FROM user_favorites"), data, "user_favorites"
    )


def test_recommendations_overwrite_previous_run(spark, data, small_dir, tmp_path):
    previous_data = Dataset(spark, small_dir)
    assert not reporting.run_recommendations(
        previous_data, previous_data.target_users, str(tmp_path)
    ).isEmpty()
    assert_matches_reference_sql(
        reporting.run_recommendations(data, data.target_users, str(tmp_path)),
        data,
        "recommendation_run",
    )


def test_warehouse_run_writes_all_stages_and_is_idempotent(spark, data, tmp_path):
    database = create_temp_database(spark, "warehouse")
    for _ in range(2):
        recommendations_df = warehouse.run_warehouse(
            data, str(tmp_path), data.target_users, database
        )
    assert_matches_reference_sql(recommendations_df, data, "warehouse_run")
    assert_matches_reference_sql(
        spark.table(f"{database}.ratings_bucketed"), data, "scan_ratings"
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "table_counts")), data, "base_tables_load"
    )
    assert len(list(tmp_path.glob("analyses/*/_SUCCESS"))) == 10


def test_clean_snapshot_overwrites_previous_run_and_has_referential_integrity(
    spark, data, small_dir, tmp_path
):
    snapshot.build_clean_snapshot(Dataset(spark, small_dir), str(tmp_path))
    status_df = snapshot.build_clean_snapshot(data, str(tmp_path))
    clean_data = Dataset(spark, str(tmp_path))
    joined_df = clean_data.ratings.join(clean_data.movies, "movie_id").join(
        clean_data.users, "user_id"
    )
    valid_df = status_df.filter("status = 'kept'").select(
        "user_id", "clean_movie_id", "rating", "timestamp_val"
    )
    assert_same_rows(joined_df.select(data.ratings.columns), collect_rows(valid_df))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        collect_rows(status_df.filter("status != 'kept'")),
    )
    clean_ids_df = (
        spark.read.parquet(str(tmp_path / "movie_id_map"))
        .select("clean_movie_id")
        .distinct()
    )
    assert_same_rows(clean_data.movies.select("movie_id"), collect_rows(clean_ids_df))
