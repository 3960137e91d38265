"""Run one job on a corpus of training text, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelvotes.llm.jobs import JOBS, JobInputs
from reelvotes.llm.queries import VOCABULARY_FILE
from reelvotes.session import build_session
from reelvotes.sources import files
from reelvotes.workspace import clear_workspace


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m reelvotes.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the corpus folder")
        subparser.add_argument("output_dir", help="a new folder for the result")
        if name != "format-chats":
            subparser.add_argument(
                "--documents",
                required=name == "decode",
                help="work on this Parquet table instead",
            )
        if name in ("count-tokens", "encode", "decode"):
            subparser.add_argument(
                "--vocabulary",
                help="a full path or a file in $TOKENIZER_DIR (default: %(default)s)",
            )
        subparser.set_defaults(documents=None, vocabulary=VOCABULARY_FILE)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job named in ``args``. Fail fast if the output directory already exists."""
    if files.exists(spark, args.output_dir):
        raise FileExistsError(f"{args.output_dir} exists already")
    inputs = JobInputs(spark, args.data_dir, args.documents, args.vocabulary)
    JOBS[args.job](inputs).write.parquet(args.output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m reelvotes.llm``."""
    args = parse_arguments(argv)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        clear_workspace(spark)
