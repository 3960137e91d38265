"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reelvotes.session import run_concurrently
from reelvotes.sources import catalog, files


@dataclass
class _RunResources:
    """Temporary resources created by this process for one Spark application."""

    folder: str
    databases: list[str] = field(default_factory=list)
    table_database: str | None = None


_runs: dict[str, _RunResources] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def _get_run_resources(spark: SparkSession) -> _RunResources:
    new_resources = _RunResources(
        f"{shared_folder(spark)}/{_generate_unique_name('reelvotes')}"
    )
    return _runs.setdefault(spark.sparkContext.applicationId, new_resources)


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's subdirectory of :func:`shared_folder`."""
    return f"{_get_run_resources(spark).folder}/{_generate_unique_name(purpose)}"


def create_temp_database(spark: SparkSession, purpose: str) -> str:
    """Create a database scoped to this run and return its name."""
    database = _generate_unique_name(f"reelvotes_{purpose}")
    catalog.create_database(spark, database, new_temp_path(spark, "database"))
    _get_run_resources(spark).databases.append(database)
    return database


def new_temp_table_name(spark: SparkSession) -> str:
    """Return a unique name for a catalog table scoped to this run."""
    resources = _get_run_resources(spark)
    resources.table_database = resources.table_database or create_temp_database(
        spark, "tables"
    )
    return f"{resources.table_database}.{_generate_unique_name('table')}"


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting ``path``, and return a DataFrame that reads the written files."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_all_parquet(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently with :func:`save_parquet`, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                lambda name: save_parquet(tables[name], f"{folder}/{name}"),
                tables,
            ),
        )
    )


def save_bucketed(
    rows: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    sort_keys: Sequence[str] = (),
    path: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Like :func:`save_parquet`, but write one sorted file per bucket so joins on ``keys`` need not shuffle ``rows``.

    Spark supports bucketing only for catalog tables. Reusing a table ``name`` leaves the earlier files in place.
    """
    spark = rows.sparkSession
    name = name or new_temp_table_name(rows.sparkSession)
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*(sort_keys or keys))
    )
    writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).saveAsTable(
        name,
        "parquet",
        "overwrite",
        path=files.qualify_path(spark, path or new_temp_path(spark, "buckets")),
    )
    return spark.table(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary storage to compute them once and truncate their lineage.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so downstream
    joins broadcast it only when it really is small.
    """
    return save_parquet(rows, new_temp_path(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Materializes each iteration's result, retaining only the latest to bound storage use."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, invalidating the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        folder = new_temp_path(spark, "pass")
        materialized = save_parquet(rows, folder)
        if self._folder:
            _remove_temp_directory(spark, self._folder)
        self._folder = folder
        return materialized


def clear_workspace(spark: SparkSession) -> None:
    """Delete this run's temporary directory and databases, invalidating any DataFrames that read from them."""
    if resources := _runs.pop(spark.sparkContext.applicationId, None):
        for database in resources.databases:
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        _remove_temp_directory(spark, resources.folder)


def _remove_temp_directory(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Use only on uniquely named directories this module created in this run."""
    filesystem, path = files.get_fs_and_path(spark, folder)
    filesystem.delete(path, True)
