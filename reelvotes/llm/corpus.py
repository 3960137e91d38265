"""Table schemas for a text corpus, and helpers shared by its operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

from reelvotes.operators.joins import union_all
from reelvotes.session import session_settings
from reelvotes.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Composite key that identifies a document even if its id is null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]
BITMAP_WORDS = 1 << 21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` from ``<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def row_key() -> list[Column]:
    """Return the column expressions for a document's :data:`ROW_KEY`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the :data:`ROW_KEY` and ``text`` of each document."""
    return documents.select(*row_key(), text_or_empty().alias("text"))


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` and those whose ``doc_id`` definitely is not.

    A bitmap of the hashed ids, at most :data:`BITMAP_WORDS` words long, is broadcast to avoid shuffling documents.
    """
    word = f"pmod(xxhash64(bigint(doc_id)), {BITMAP_WORDS})"
    bit = "shiftleft(1L, hash(bigint(doc_id)) & 63)"
    bitmap = ids.groupBy(expr(f"{word} AS word")).agg(expr(f"bit_or({bit}) AS bits"))
    join_args = broadcast(bitmap.alias("bitmap")), expr(
        f"{word} = bitmap.word AND {bit} & bitmap.bits != 0"
    )
    return documents.join(*join_args, "left_semi"), documents.join(
        *join_args, "left_anti"
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to materialized ``findings``, which must have at most one row per :data:`ROW_KEY`.

    ``how`` is ``left``, ``inner`` or ``left_anti``. Findings grow with the corpus and are never broadcast, but
    documents are prefiltered with :func:`split_by_ids`, so only candidate matches are shuffled.
    """
    finding_columns = [name for name in findings.columns if name not in ROW_KEY]
    candidates, unmatched = split_by_ids(
        documents.drop(*finding_columns).alias("document"), findings
    )
    join_condition = expr(
        "document.doc_id <=> finding.doc_id AND xxhash64(nvl(document.text, '')) = finding.text_hash"
    )
    joined = candidates.join(
        findings.alias("finding").hint("merge"), join_condition, how
    )
    joined = joined.select("document.*", *finding_columns)
    return joined if how == "inner" else union_all([joined, unmatched])


def materialize_and_free_shuffle(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, which may be as large as the corpus."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write(df)
