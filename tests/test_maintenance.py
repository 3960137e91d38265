"""Tests that table maintenance is idempotent and recovers from failures and restarts."""

from datetime import datetime

import pytest

from reelvotes.plans import maintenance
from reelvotes.queries import maintenance as queries
from reelvotes.schemas import NEW_RATINGS_SCHEMA, RATINGS_SCHEMA
from reelvotes.session import session_settings
from reelvotes.sources.dataset import Dataset
from reelvotes.sources.keyed_table import KeyedTable
from reelvotes.workspace import create_temp_database
from tests.compare import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
    count_unshuffled_bucket_scans,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), compact_after=3)


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_keyed_table_matches_reference_dict_across_compactions(spark, table, tmp_path):
    commits = [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "gone"},
        {1: "back", 3: "gone"},
        {},
        {4: "d"},
        {4: "gone"},
    ]
    snapshots = [{}]
    for version, changes in enumerate(commits):
        rows = [(key, value, value == "gone") for key, value in changes.items()]
        table.commit(version, spark.createDataFrame(rows, f"{SCHEMA}, deleted boolean"))
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value != "gone"
            }
        )
    for version, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=version), snapshot.items())
    assert_same_rows(
        table.read(matching=spark.createDataFrame([(1,), (4,)], "key int")),
        [(1, "back")],
    )
    assert_same_rows(table.read_versioned(), [(1, "back", 3), (2, None, 1)])
    assert (
        len({path.split("/")[-2] for path in table.read().inputFiles()})
        <= 3
        < len(commits)
    )
    with pytest.raises(ValueError, match="older"):
        table.commit(3, table.read())


def test_failed_commit_preserves_previous_version(spark, table):
    table.commit(0, spark.createDataFrame([(1, "kept")], SCHEMA))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('stop'), 'lost') AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.commit(1, failing_df)
    assert table.last_version() == 0 and collect_rows(table.read()) == [(1, "kept")]


def test_merge_ratings_is_idempotent(data, tmp_path):
    def run_merge():
        table = maintenance.open_or_create_current_ratings(data.ratings, str(tmp_path))
        return maintenance.merge_ratings(table, data.new_ratings)

    first_run_rows = collect_rows(run_merge())
    rerun_df = run_merge()
    assert {row[-1] for row in first_run_rows} == {"inserted", "updated", "unchanged"}
    assert_same_rows(rerun_df, [(*row[:-1], "unchanged") for row in first_run_rows])


def test_merge_catalogue_is_idempotent(data, tmp_path):
    catalogue = maintenance.open_or_create_catalogue(data.movies, str(tmp_path))
    first_run_rows = collect_rows(
        maintenance.merge_catalogue(catalogue, data.lines("movies"))
    )
    rerun_df = maintenance.merge_catalogue(catalogue, data.lines("movies"))
    assert {row[-1] for row in first_run_rows} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert_same_rows(
        rerun_df,
        [
            (*row[:-1], "kept" if row[-1] == "kept" else "unchanged")
            for row in first_run_rows
        ],
    )


def test_movie_stats_recover_from_failure_between_commits(data, tmp_path, monkeypatch):
    stats = maintenance.RunningMovieStats.start(data.ratings, str(tmp_path))
    original_commit, attempts = KeyedTable.commit, []

    def fail_second_totals_commit(table, version, changes):
        if table.path == stats.totals.path:
            attempts.append(version)
            if len(attempts) == 2:
                raise InterruptedError
        original_commit(table, version, changes)

    monkeypatch.setattr(KeyedTable, "commit", fail_second_totals_commit)
    with pytest.raises(InterruptedError):
        stats.apply_weeks(data.new_ratings)
    restarted_stats = maintenance.RunningMovieStats.start(data.ratings, str(tmp_path))
    restarted_stats.apply_weeks(data.new_ratings)
    restarted_stats.apply_weeks(data.new_ratings)
    assert len(attempts) == 4 and attempts[0] < attempts[1] == attempts[2] < attempts[3]
    assert_matches_sql(
        restarted_stats.figures(), data.folder, queries.MOVIE_STATS_INCREMENTAL_SQL
    )


@pytest.mark.parametrize(
    "first", ["< TIMESTAMP_NTZ '2003-12-25'", ">= TIMESTAMP_NTZ '2003-12-25'"]
)
def test_movie_stats_apply_ratings_missing_from_previous_run(data, tmp_path, first):
    stats = maintenance.RunningMovieStats.start(data.ratings, str(tmp_path))
    stats.apply_weeks(data.new_ratings.filter(f"arrived_at {first}"))
    stats_df = maintenance.update_movie_stats(data, str(tmp_path))
    assert_matches_sql(stats_df, data.folder, queries.MOVIE_STATS_INCREMENTAL_SQL)


def test_movie_stats_count_all_ratings_when_tied_timestamps_span_batches(
    spark, tmp_path
):
    arrived_at = datetime(2004, 1, 1)
    ratings_df = spark.createDataFrame(
        [(1, arrived_at, 2, 7, 3, 10), (2, arrived_at, 3, 7, 1, 10)], NEW_RATINGS_SCHEMA
    )
    stats = maintenance.RunningMovieStats.start(
        spark.createDataFrame([(1, 7, 5, 0)], RATINGS_SCHEMA), str(tmp_path)
    )
    for batch_df in (
        ratings_df.filter("arrival_id = 1"),
        ratings_df.filter("arrival_id = 2"),
        ratings_df,
    ):
        stats.apply_weeks(batch_df)
    assert collect_rows(stats.figures()) == [(7, 3, 3.0, 1, 5.0)]


def test_upsert_does_not_shuffle_target_table(data, tmp_path, written):
    table = maintenance.open_or_create_current_ratings(data.ratings, str(tmp_path))
    with session_settings(
        data.spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "7"}
    ):
        reopened_table = maintenance.open_or_create_current_ratings(
            data.ratings, table.path
        )
        merged_df = maintenance.merge_ratings(reopened_table, data.new_ratings)
        assert count_unshuffled_bucket_scans(physical_plan(written[-1])) == 1
        assert "Exchange" not in physical_plan(merged_df)
    assert_matches_sql(merged_df, data.folder, queries.CURRENT_RATINGS_UPSERT_SQL)


def test_compaction_skips_large_older_run(spark, table):
    table.commit(
        0, spark.range(50_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for version in range(1, 5):
        table.commit(
            version,
            spark.range(1).selectExpr(
                f"{version} AS key", "'' AS value", "true AS deleted"
            ),
        )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "run=0_0",
        "run=1_3",
        "run=4_4",
    }
    assert table.read().count() == 50_000 - 4
