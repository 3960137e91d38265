"""Tests for intermediate table locations and cleanup scoped to the current run."""

from types import SimpleNamespace

import pytest

from reelvotes import workspace
from reelvotes.session import session_settings, get_shuffle_partitions


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "_runs", {})
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return tmp_path


def make_fake_session(master, **conf):
    context = SimpleNamespace(
        master=master, defaultParallelism=8, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_configured_shuffle_partitions_are_not_capped_by_core_count():
    assert (
        get_shuffle_partitions(
            make_fake_session("yarn", **{"spark.sql.shuffle.partitions": "5000"})
        )
        == 5000
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        workspace.shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    assert workspace.shared_folder(make_fake_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session("yarn"))


def test_checkpointer_retains_only_latest_iteration(spark, shared):
    checkpointer = workspace.IterationCheckpointer()
    df = spark.range(1)
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3 and len(list(shared.glob("*/pass_*"))) == 1


def test_clear_workspace_removes_only_current_run_artifacts(spark, shared):
    (shared / "someone-elses").mkdir()
    workspace.materialize(spark.range(1))
    database = workspace.create_temp_database(spark, "test")
    workspace.clear_workspace(spark)
    assert [path.name for path in shared.iterdir()] == ["someone-elses"]
    assert not spark.catalog.databaseExists(database)


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "9", "some.key": "set"}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf
