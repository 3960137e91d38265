"""Tests for quality metrics against a pure Python reference, and for host-level filtering."""

import random
import re
from collections import Counter

import pytest

from reelvotes.llm import queries
from reelvotes.llm.quality_rules import apply_quality_rules, fit_beta_prior
from tests.compare import assert_same_rows, fetch_sql_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    phrase = generate_text(0, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n \nx\n \nx \n<#>",
        generate_text(3, 40_000) * 2,
    ]
    texts += [f"{phrase} {generate_text(1, n_words)} {phrase}" for n_words in (39, 40)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(4, 60))) for _ in range(60)]
    rows = [*enumerate(texts), (None, phrase), (1, phrase), (1, phrase)]
    result_df = apply_quality_rules(create_documents_df(spark, rows), host="key")
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        [brute_force_quality_metrics(*row) for row in rows],
    )


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, medium_dir):
    result_df = queries.quality_verdicts(spark, medium_dir)
    rows = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        [brute_force_quality_metrics(*row) for row in rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    passed_by_doc_id = dict(collect_rows(result_df.select("doc_id", "kept")))
    high_quality_passed = [
        passed_by_doc_id[doc_id]
        for (doc_id,) in fetch_sql_rows(
            medium_dir, "SELECT doc_id FROM labels WHERE quality = 1"
        )
    ]
    assert sum(high_quality_passed) > 0.95 * len(high_quality_passed)


def test_drops_all_pages_of_low_quality_host_unless_sample_is_small(spark):
    page_counts = {f"fine{n}": (40, 2) for n in range(30)} | {
        "spam": (5, 45),
        "small": (1, 2),
        None: (1, 50),
    }
    rows = [
        (1, text, host)
        for host, (n_passed, n_failed) in page_counts.items()
        for text in [generate_text(0, 20)] * n_passed + ["buy"] * n_failed
    ]
    result_df = apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    expected = [
        (host, n_passed)
        for host, (n_passed, _) in page_counts.items()
        if host != "spam"
    ]
    assert_same_rows(result_df.filter("kept").groupBy("host").count(), expected)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(0)
    doc_counts = [rng.randint(1, 200) for _ in range(3000)]
    host_stats = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_stats, "n_docs long, n_failed long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)
