import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reelvotes import build_session
from reelvotes.workspace import clear_workspace
from tests import odd_site
from tests.compare import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_workspace(session)


@pytest.fixture(scope="session", autouse=True)
def guard_every_stored_step():
    """Assert that no DataFrame written during the tests uses a cross join or row-at-a-time Python UDF."""
    original_write = DataFrame.write.fget

    def checked_write(df):
        assert_scalable(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(checked_write))
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during a test."""
    captured = []
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: captured.append(df) or original_write(df)),
    )
    return captured


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_site.write_tables(tmp_path_factory.mktemp("odd"), **odd_site.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_site.write_tables(tmp_path_factory.mktemp("empty"))
