"""Jobs that run each operator on a corpus directory. Unlike the queries, these return the actual texts and ids."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8

from reelvotes.llm import (
    bpe,
    chat,
    decontamination,
    jaccard_join,
    line_dedup,
    pii,
    quality_rules,
    token_counts,
)
from reelvotes.llm.corpus import read_table
from reelvotes.llm.pii_examples import generate_synthetic_examples
from reelvotes.llm.quality_classifier import fit_quality_model, score_quality
from reelvotes.llm.queries import VOCABULARY_FILE
from reelvotes.llm.suffix_dedup import remove_repeats


@dataclass(frozen=True)
class JobInputs:
    """Inputs for a corpus job. ``documents_path`` overrides the documents table, e.g. with an earlier job's output."""

    spark: SparkSession
    data_dir: str
    documents_path: str | None = None
    vocabulary_file: str = VOCABULARY_FILE

    def table(self, name: str) -> DataFrame:
        """Read a table from the corpus directory."""
        return read_table(self.spark, self.data_dir, name)

    @property
    def documents(self) -> DataFrame:
        """The job's input documents."""
        return (
            self.spark.read.parquet(self.documents_path)
            if self.documents_path
            else self.table("documents")
        )


def _recompute_n_chars(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", length("text").cast("long"))


def redact(inputs: JobInputs) -> DataFrame:
    """Replace PII with a placeholder and list the redacted spans."""
    detector = pii.fit_detector(generate_synthetic_examples(inputs.spark))
    return _recompute_n_chars(pii.redact(pii.detect_pii(inputs.documents, detector)))


def cut_repeats(inputs: JobInputs) -> DataFrame:
    """Remove every duplicated 400-byte substring. Partial UTF-8 characters left behind become U+FFFD."""
    text = make_valid_utf8(col("kept").cast("string"))
    return _recompute_n_chars(
        remove_repeats(inputs.documents).withColumn("text", text).drop("kept")
    )


def drop_near_duplicates(inputs: JobInputs) -> DataFrame:
    """Keep one document per group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(inputs.documents)


def format_chats(inputs: JobInputs) -> DataFrame:
    """Render the conversations as training text with a loss mask."""
    return chat.format_conversations(
        chat.events_from_turns(inputs.table("conversations"))
    )


def dedup_lines(inputs: JobInputs) -> DataFrame:
    """Deduplicate lines that appear in five or more documents, keeping each in only one document."""
    return _recompute_n_chars(line_dedup.dedup_lines(inputs.documents))


def count_tokens(inputs: JobInputs) -> DataFrame:
    """Add each document's token count."""
    return token_counts.count_tokens(inputs.documents, inputs.vocabulary_file)


def decontaminate(inputs: JobInputs) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(inputs.documents, inputs.table("benchmark"))
    return decontamination.drop_contaminated(inputs.documents, leaks)


def encode(inputs: JobInputs) -> DataFrame:
    """Replace each text with its token ids."""
    return bpe.encode_documents(inputs.documents, inputs.vocabulary_file).drop("text")


def decode(inputs: JobInputs) -> DataFrame:
    """Decode each document's token ids back into text."""
    decoded = bpe.decode_documents(inputs.documents, inputs.vocabulary_file)
    return _recompute_n_chars(
        decoded.withColumn("text", col("decoded")).drop("decoded", "token_ids")
    )


def filter_by_rules(inputs: JobInputs) -> DataFrame:
    """Drop the documents that fail a quality rule or come from a rejected source."""
    return quality_rules.drop_rejected(
        inputs.documents, quality_rules.apply_quality_rules(inputs.documents)
    )


def filter_by_score(inputs: JobInputs) -> DataFrame:
    """Fit a quality classifier on all corpus labels, add its score, and drop the documents it rejects."""
    model = fit_quality_model(inputs.table("documents"), inputs.table("labels"))
    return (
        score_quality(inputs.documents, model).filter("predicted = 1").drop("predicted")
    )


JOBS: dict[str, Callable[[JobInputs], DataFrame]] = {
    "redact": redact,
    "cut-repeats": cut_repeats,
    "drop-near-duplicates": drop_near_duplicates,
    "format-chats": format_chats,
    "dedup-lines": dedup_lines,
    "count-tokens": count_tokens,
    "decontaminate": decontaminate,
    "encode": encode,
    "decode": decode,
    "filter-by-rules": filter_by_rules,
    "filter-by-score": filter_by_score,
}
