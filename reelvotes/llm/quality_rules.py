"""Quality rules for single documents and for the hosts that they come from. Built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelvotes.llm.corpus import (
    ROW_KEY,
    join_findings,
    row_key,
    materialize_and_free_shuffle,
    text_or_empty,
)
from reelvotes.llm.expressions import WORD_PATTERN, bind_once
from reelvotes.operators.joins import lookup_join

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

BASE_RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}


def _filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The ``entries`` that share their ``key`` with another. The key must be what they sort by first."""

    def among(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (key(entry) == key(get(ordered, at - 1))) | (
                key(entry) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return bind_once(sort_array(entries), among)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more among ``words``.

    Windows whose hashes differ are different, so only the few that share a hash are spelt out and compared.
    """

    def window(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(WINDOW_WORDS)]

    def spelt_out(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    def covered(found: Column) -> Column:
        fresh = transform(
            found,
            lambda start, at: least(start - get(found, at - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(fresh, lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        # Half a hash and the window's start make one number, and numbers sort far faster than structs.
        tags = transform(
            hashes, lambda value, start: shiftleft(value, 32).bitwiseOR(start)
        )
        suspects = _filter_duplicates(tags, lambda tag: shiftright(tag, 32))
        starts = transform(suspects, lambda tag: tag.bitwiseAND(2**31 - 1).cast("int"))
        repeated = _filter_duplicates(
            transform(starts, spelt_out), lambda entry: entry["phrase"]
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(
            bind_once(sort_array(repeated["start"]), covered)
        )

    every_start = sequence(lit(0), size(words) - WINDOW_WORDS)
    every_hash = transform(every_start, lambda start: xxhash64(*window(start)))
    return when(size(words) <= WINDOW_WORDS, 0).otherwise(bind_once(every_hash, count))


def compute_document_metrics(documents: DataFrame, host: Column) -> DataFrame:
    """Each document's key, ``host``, the counts that :data:`RULES` test, and its ``failed_rules``."""
    parts = documents.select(
        *row_key(),
        host.cast("string").alias("host"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
    }
    measured = parts.select(
        *ROW_KEY,
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    failed = array_compact(
        array(*(when(expr(test), name) for name, test in RULES.items()))
    )
    return measured.withColumns(
        {"base_failed": expr(" OR ".join(BASE_RULES.values())), "failed_rules": failed}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of the hosts' true failure rates, from their ``n_docs`` and ``n_failed``.

    This is the moment estimate of Kleinman (JASA 1973). The less the hosts differ beyond chance, the more
    documents the prior is worth: at least one, and at most as many as the average host has.
    """
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = hosts.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    chance = mean * (1 - mean)
    excess = squared_rates - n_docs * mean**2 - chance * (n_hosts - 1)
    greatest_excess = chance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    strength = n_docs / n_hosts
    if excess > 0:
        strength = min(strength, max(greatest_excess / excess - 1, 1))
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(measured: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Each host's documents, failures, failure rate after shrinking, and whether that rate rejects it."""
    counts = [
        expr("count(*) AS n_docs"),
        expr("count_if(size(failed_rules) > 0) AS n_failed"),
    ]
    hosts = materialize_and_free_shuffle(
        measured.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def apply_quality_rules(
    documents: DataFrame, host: str | Column = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """One verdict per document: :func:`measure_documents`, its host's verdict, and ``kept``.

    A document is kept if it fails no rule and its host is not rejected. A host with few documents is
    pulled towards the rate of all hosts, so one bad page does not condemn it. ``host`` may be an
    expression such as ``try_parse_url(url, 'HOST')``; a document without one answers only for itself.
    A null or empty text has no words and is too short. Neither the text nor other columns are returned.
    """
    measured = materialize_and_free_shuffle(
        compute_document_metrics(
            documents, col(host) if isinstance(host, str) else host
        )
    )
    verdicts = evaluate_hosts(measured, max_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    judged = lookup_join(measured, verdicts, "host", how="left").fillna(
        {"host_rejected": False}
    )
    return judged.withColumn(
        "kept", expr("size(failed_rules) = 0 AND NOT host_rejected")
    )


def drop_rejected(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that the ``verdicts`` of :func:`apply_quality_rules` keep, unchanged.

    Rows with the same id and text are one document, which goes if any of its hosts is rejected.
    """
    return join_findings(
        documents,
        materialize_and_free_shuffle(
            verdicts.filter("NOT kept").select(*ROW_KEY).distinct()
        ),
        "left_anti",
    )
