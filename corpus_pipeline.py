"""From raw documents to token ids: quality filter, line dedup, near-duplicate removal, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and the benchmark,
and processes the full output of the previous stage. All stages but the last preserve the input schema.
Null text is treated as empty, nulls in other columns pass through, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from reelvotes.llm.bpe import encode_documents
from reelvotes.llm.corpus import read_table, materialize_and_free_shuffle
from reelvotes.llm.decontamination import drop_contaminated, find_leaks
from reelvotes.llm.jaccard_join import drop_near_duplicates
from reelvotes.llm.line_dedup import dedup_lines
from reelvotes.llm.quality_classifier import score_quality
from reelvotes.llm.queries import VOCABULARY_FILE, quality_model
from reelvotes.session import build_session
from reelvotes.sources import files
from reelvotes.workspace import IterationCheckpointer, clear_workspace


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the full row in a struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the corpus's labelled documents."""
    return (
        score_quality(_pack_rows(docs), quality_model(spark, sf_dir))
        .filter("predicted = 1")
        .select("original.*")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents and update ``n_chars``. Documents left empty are kept."""
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    output_row = when(col("n_dropped") > 0, updated_row).otherwise(col("original"))
    return dedup_lines(_pack_rows(docs)).select(output_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, token count and decoded text."""
    encoded = encode_documents(
        docs.select("doc_id", "text"), VOCABULARY_FILE, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "decoded",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is materialized as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(
            stage(spark, docs, sf_dir), checkpointer.advance
        )
    return docs


def _resolve_attempt_dir(spark: SparkSession, folder: str) -> str:
    """Return the completed attempt directory in ``folder``, or the first unused path if none has completed."""
    attempts = (f"{folder}/attempt_{number}" for number in count(1))
    return next(
        path
        for path in attempts
        if files.exists(spark, f"{path}/_SUCCESS") or not files.exists(spark, path)
    )


def _write_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)
    return rows.sparkSession.read.parquet(path)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint every stage and return its ``path`` and input and output row counts.

    An interrupted run resumes after its last completed stage. Partial output is neither read nor
    deleted. Completed stages are never rerun, so use a new ``output_dir`` when the corpus has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    report = []
    rows_in = docs.count()
    for name, stage in STAGES:
        path = _resolve_attempt_dir(spark, f"{output_dir}/{name}")
        if files.exists(spark, path):
            docs = spark.read.parquet(path)
        else:
            docs = materialize_and_free_shuffle(
                stage(spark, docs, sf_dir), partial(_write_checkpoint, path=path)
            )
        rows_out = docs.count()
        report.append((name, rows_in, rows_out, path))
        rows_in = rows_out
    return spark.createDataFrame(
        report, "stage string, rows_in long, rows_out long, path string"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a corpus directory, or resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where each stage's result is kept")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run_with_checkpoints(spark, args.data_dir, args.output_dir).show(truncate=False)
    finally:
        clear_workspace(spark)


if __name__ == "__main__":
    main()
