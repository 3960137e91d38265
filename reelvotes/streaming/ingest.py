"""Streaming ingestion of raw rating lines.

Both outputs are Spark file sinks, whose metadata logs make each file visible exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelvotes.functions.calendar import rating_year
from reelvotes.sources.delimited import (
    REQUIRED_FIELDS,
    rejection_reason,
    parse_delimited_lines,
    with_parsed_fields,
)

INGESTED_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, timestamp_val bigint, year_rated int"


def _file_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_checkpoint"
    )


def ingest_ratings(lines: DataFrame, path: str) -> DataStreamWriter:
    """Parse lines and append the valid rows to a table partitioned by ``year_rated``."""
    ratings = parse_delimited_lines(lines, "ratings").withColumn(
        "year_rated", rating_year()
    )
    return _file_sink(ratings, path).partitionBy("year_rated")


def quarantine_ratings(lines: DataFrame, path: str) -> DataStreamWriter:
    """Append the lines that :func:`ingest_ratings` rejects to a quarantine table, with the rejection reason."""
    parsed = with_parsed_fields(lines, "ratings", REQUIRED_FIELDS["ratings"])
    rejected = parsed.select(
        "line", rejection_reason("ratings").alias("reason")
    ).filter("reason IS NOT NULL")
    return _file_sink(rejected, path)


def read_ingested_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings that :func:`ingest_ratings` has written so far."""
    return spark.read.schema(INGESTED_RATINGS_SCHEMA).parquet(path)
