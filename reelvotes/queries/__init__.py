"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job
in :mod:`reelvotes.plans` to choose the output path. If a query has a DuckDB SQL equivalent, it is
defined after the query as ``<NAME>_SQL``, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelvotes.queries import (
    analyses,
    audience,
    estimates,
    ingest,
    maintenance,
    recommendations,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    analyses,
    reports,
    audience,
    recommendations,
    maintenance,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of :data:`MODULES`), keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
