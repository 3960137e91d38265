"""Queries that run each operator on a corpus directory. Every query takes ``(spark, data_dir)``.

The results are audit tables with counts and digests instead of the rewritten text. Queries that can be expressed
in DuckDB SQL are followed by a reference query named ``<NAME>_SQL``, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from reelvotes.llm.bpe import encode_documents
from reelvotes.llm.corpus import read_table
from reelvotes.llm.decontamination import find_leaks, flag_contaminated
from reelvotes.llm.jaccard_join import JaccardJoin
from reelvotes.llm.line_dedup import dedup_lines
from reelvotes.llm.pii import detect_pii, fit_detector
from reelvotes.llm.pii_examples import generate_synthetic_examples
from reelvotes.llm.quality_classifier import (
    Discriminant,
    fit_quality_model,
    score_quality,
)
from reelvotes.llm.quality_rules import apply_quality_rules
from reelvotes.llm.suffix_dedup import remove_repeats
from reelvotes.llm.token_counts import count_tokens

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Selects the 25% of documents held out from training the quality model.
HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the confirmed spans."""

    def format_spans(spans_col: str) -> str:
        return f"concat_ws(',', transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    detections = detect_pii(
        read_table(spark, data_dir, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    return detections.withColumn(
        "confirmed", expr("filter(spans, span -> span.confirmed)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(confirmed, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans('confirmed')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 400-byte substring that occurs more than once."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return (
        JaccardJoin(read_table(spark, data_dir, "documents")).groups().drop("text_hash")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document when deduplicating lines shared by five or more documents."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH parts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM parts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), VOCABULARY_FILE
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), VOCABULARY_FILE, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using ``source`` as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_cols = [
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    ]
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *metric_cols, "base_failed", "kept", *reason_cols)


def quality_model(spark: SparkSession, data_dir: str) -> Discriminant:
    """Fit the quality model on a corpus directory, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return fit_quality_model(
        read_table(spark, data_dir, "documents").filter(f"NOT ({HELD_OUT})"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")
