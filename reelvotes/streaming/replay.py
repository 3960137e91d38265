"""Replay archived rows through streaming jobs in batches, for example for a backfill."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelvotes.session import run_concurrently
from reelvotes.sources import files
from reelvotes.sources.lines import write_lines
from reelvotes.streaming.sinks import start_stream
from reelvotes.workspace import new_temp_path

StreamJob = Callable[[DataFrame], DataStreamWriter]

NUM_DELIVERIES = 3


def replay_votes(
    new_ratings: DataFrame, *jobs: StreamJob, num_batches: int = NUM_DELIVERIES
) -> None:
    """Replay votes through the jobs, batched into equal intervals of ``arrived_at``."""
    arrival_sql = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', arrived_at)"
    min_ts, max_ts = new_ratings.selectExpr(
        f"coalesce(min({arrival_sql}), 0)", f"coalesce(max({arrival_sql}), 0)"
    ).first()
    batch_index_sql = (
        f"({arrival_sql} - ({min_ts})) * {num_batches} DIV {max_ts - min_ts + 1}"
    )

    def write_batch(index: int, path: str) -> None:
        new_ratings.filter(f"{batch_index_sql} = {index}").write.parquet(path)

    spark = new_ratings.sparkSession
    _replay(
        spark,
        write_batch,
        num_batches,
        spark.readStream.format("parquet").schema(new_ratings.schema),
        jobs,
    )


def replay_lines(
    rating_lines: DataFrame, *jobs: StreamJob, num_batches: int = NUM_DELIVERIES
) -> None:
    """Replay raw lines through the jobs as hash-partitioned batches of text files. Line order is not preserved."""

    def write_batch(index: int, path: str) -> None:
        write_lines(
            rating_lines.filter(f"pmod(hash(line), {num_batches}) = {index}"),
            path,
            "ratings",
        )

    spark = rating_lines.sparkSession
    _replay(
        spark,
        write_batch,
        num_batches,
        spark.readStream.format("text").schema("line string"),
        jobs,
    )


def _replay(
    spark: SparkSession,
    write_batch: Callable[[int, str], None],
    num_batches: int,
    reader: DataStreamReader,
    jobs: Sequence[StreamJob],
) -> None:
    """Stage all batches, then move each into the source directory in turn and wait for the jobs to process it."""
    replay_dir = new_temp_path(spark, "replay")
    run_concurrently(
        spark,
        lambda index: write_batch(index, f"{replay_dir}/waiting/{index}"),
        range(num_batches),
    )
    files.create_directory(spark, f"{replay_dir}/inbox")
    stream = reader.option("recursiveFileLookup", True).load(f"{replay_dir}/inbox")

    queries = []
    try:
        for job in jobs:
            queries.append(start_stream(spark, job(stream)))
        for index in range(num_batches):
            files.move(
                spark, f"{replay_dir}/waiting/{index}", f"{replay_dir}/inbox/{index}"
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
