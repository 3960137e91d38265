"""Utilities for registering, inspecting and dropping tables in the session catalog."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from reelvotes.sources import files
from reelvotes.sources.lines import decode_sql
from reelvotes.sources.patterns import typed_columns_sql


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def location_clause(spark: SparkSession, path: str) -> str:
    """Return the SQL ``LOCATION`` clause for a database or table at ``path``."""
    return f"LOCATION {quote_sql_string(files.qualify_path(spark, path))}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} {location_clause(spark, location)}"
    )


def register_tables(
    spark: SparkSession, database: str, paths: Mapping[str, str], profile: str
) -> None:
    """Register ``ratings``, ``movies`` or ``users`` over their text directories, if not already registered.

    Each is a typed view over an external text table, ``<name>_text``. The schema is applied on
    read, and registering a table again refreshes it to pick up changes to its files.
    """
    for source, path in paths.items():
        text_table = f"{database}.{source}_text"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {text_table} (value string) USING text {location_clause(spark, path)}"
        )
        spark.catalog.refreshTable(text_table)
        spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {database}.{source} AS
            SELECT {", ".join(typed_columns_sql(source, profile))}
            FROM (SELECT {decode_sql("value", source)} AS line FROM {text_table})""")


def read_registered_lines(spark: SparkSession, database: str, source: str) -> DataFrame:
    """Read the decoded source ``line`` for each row of a table created by :func:`register_tables`."""
    return spark.table(f"{database}.{source}_text").selectExpr(
        f"{decode_sql('value', source)} AS line"
    )


def drop_tables(spark: SparkSession, database: str, sources: Iterable[str]) -> None:
    """Drop the views and tables created by :func:`register_tables`, if they exist. Data files are kept."""
    for source in sources:
        spark.sql(f"DROP VIEW IF EXISTS {database}.{source}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{source}_text")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of the database's tables and views, excluding temporary views."""
    return sorted(
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    )


def file_bucket_id() -> Column:
    """Extract the zero-based bucket ID from a row's file name. Filtering on it prunes files without opening them."""
    return regexp_extract("_metadata.file_name", r"_([0-9]+)\.", 1).try_cast("int")


def get_table_metadata(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, with keys such as ``Location`` and ``Num Buckets``."""
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE FORMATTED {table}").collect()
    }


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows for inspection."""
    return df.limit(num_rows)
