"""Command-line interface: list queries, run a query or SQL statement, or run a job that writes to a directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelvotes.operators.counts import row_counts
from reelvotes.plans import (
    erasure,
    ingest,
    layout_build,
    maintenance,
    reporting,
    snapshot,
    text_jobs,
    training,
    tuning,
    warehouse,
)
from reelvotes.queries import all_queries
from reelvotes.recommend.targets import named_users
from reelvotes.session import build_session
from reelvotes.sources import files
from reelvotes.sources.dataset import READERS, Dataset
from reelvotes.workspace import clear_workspace

Job = Callable[[Dataset, argparse.Namespace], DataFrame]


def _output_dir_job(plan: Callable[[Dataset, str], DataFrame]) -> Job:
    return lambda data, given: plan(data, given.output_dir)


def _text_job(
    plan: Callable[[SparkSession, str, str, bool], DataFrame], source: str
) -> Job:
    return lambda data, given: plan(
        data.spark, data.text_path(source), given.output_dir, given.replace
    )


def _ratings_text_job(plan: Callable[[SparkSession, str, str], DataFrame]) -> Job:
    return lambda data, given: plan(
        data.spark, data.text_path("ratings"), given.output_dir
    )


def _resolve_target_users(data: Dataset, given: argparse.Namespace) -> DataFrame:
    """Return the users passed with ``--user``, falling back to the ``target_users`` table and then to user 1."""
    if given.user:
        return named_users(data.spark, given.user)
    has_table = files.exists(data.spark, f"{data.folder}/target_users.parquet")
    return data.target_users if has_table else named_users(data.spark)


def _run_erasure(data: Dataset, given: argparse.Namespace) -> DataFrame:
    tables = layout_build.open_layouts(data, given.output_dir, given.database)
    return erasure.erase_users(
        tables, named_users(data.spark, given.user), given.output_dir
    )


JOBS: dict[str, Job] = {
    "warehouse": lambda data, given: warehouse.run_warehouse(
        data, given.output_dir, _resolve_target_users(data, given), given.database
    ),
    "batch": lambda data, given: ingest.run_batch(
        data, given.output_dir, given.database
    ),
    "base-tables": lambda data, given: ingest.load_base_tables(
        data, given.output_dir, given.database, keep=True
    ),
    "layouts": lambda data, given: layout_build.build_layouts(
        data, given.output_dir, given.database
    ),
    "erase-users": _run_erasure,
    "clean-snapshot": _output_dir_job(snapshot.build_clean_snapshot),
    "quarantine": _output_dir_job(ingest.quarantine_lines),
    "movie-means": _text_job(text_jobs.movie_mean_job, "ratings"),
    "user-activity": _text_job(text_jobs.user_activity_job, "ratings"),
    "genre-count": _text_job(text_jobs.genre_count_job, "movies"),
    "top-movies": _ratings_text_job(text_jobs.top_movies_job),
    "cooccurrence": _ratings_text_job(text_jobs.movie_cooccurrence_job),
    "analyses": lambda data, given: row_counts(
        reporting.run_analyses(data, given.output_dir)
    ),
    "report": _output_dir_job(reporting.run_report_from_raw),
    "recommendations": lambda data, given: reporting.run_recommendations(
        data, _resolve_target_users(data, given), given.output_dir
    ),
    "update-ratings": _output_dir_job(maintenance.update_current_ratings),
    "update-catalogue": _output_dir_job(maintenance.update_catalogue),
    "update-movie-stats": _output_dir_job(maintenance.update_movie_stats),
    "rating-model": _output_dir_job(training.train_rating_model),
    "like-model": _output_dir_job(training.train_like_model),
    "genre-model": _output_dir_job(training.train_genre_model),
    "tune-rating-model": _output_dir_job(tuning.tune_rating_model),
    "tune-like-model": _output_dir_job(tuning.tune_like_model),
    "tune-genre-model": _output_dir_job(tuning.tune_genre_model),
    "segments": _output_dir_job(training.train_segments),
    "hybrid-ranker": _output_dir_job(training.train_hybrid_ranker),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the command-line arguments."""
    parser = argparse.ArgumentParser(prog="reelvotes", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL over the views ratings, movies and users"
    )
    sql_parser.add_argument("statement")
    job_parser = subparsers.add_parser(
        "job", help="run a whole job and keep its outputs in a folder"
    )
    job_parser.add_argument("name", choices=JOBS)

    for subparser in (query_parser, sql_parser, job_parser):
        subparser.add_argument("data_dir")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    for subparser in (sql_parser, job_parser):
        subparser.add_argument(
            "--reader",
            choices=READERS,
            default="split",
            help="how .dat files become typed tables",
        )
    job_parser.add_argument("output_dir")
    job_parser.add_argument(
        "--database", default="reelvotes", help="where a job declares its tables"
    )
    job_parser.add_argument(
        "--replace",
        action="store_true",
        help="let a single text job write over its earlier output",
    )
    job_parser.add_argument(
        "--user",
        type=int,
        action="append",
        help="a user to recommend for or to erase; may be repeated",
    )
    job_parser.set_defaults(output=None)
    args = parser.parse_args(argv)
    if args.command == "job" and args.name == "erase-users" and not args.user:
        parser.error("erase-users needs at least one --user")
    return args


def run(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the requested query, SQL statement or job, and show or write the result."""
    if given.command == "query":
        result = all_queries()[given.name](spark, given.data_dir)
    elif given.command == "sql":
        Dataset(spark, given.data_dir, given.reader).declare_views()
        result = spark.sql(given.statement)
    else:
        result = JOBS[given.name](Dataset(spark, given.data_dir, given.reader), given)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``reelvotes`` command."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelvotes").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        clear_workspace(spark)
