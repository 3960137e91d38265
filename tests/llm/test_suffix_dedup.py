"""Tests for induced suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelvotes.llm import queries
from reelvotes.llm.induced_sort import Level, SpillStorage
from reelvotes.llm.suffix_dedup import remove_repeats
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=6), st.integers(1, 9)),
    min_size=1,
    max_size=12,
)


def brute_force_suffix_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], retained_bytes


def assert_dedup_matches_brute_force(spark, rows, window, **options):
    result_df = remove_repeats(create_documents_df(spark, rows), window, **options)
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept"),
        brute_force_suffix_dedup(rows, window),
    )


@settings(max_examples=250, deadline=None, derandomize=True)
@given(
    runs=REPETITIVE_SEQUENCES,
    copies=st.integers(1, 3),
    max_lcp=st.sampled_from([1, 5, 255, 400]),
    block_size=st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, copies, max_lcp, block_size):
    text = [
        symbol for phrase, n_repeats in runs for symbol in phrase * n_repeats
    ] * copies + [0]
    expected_suffixes = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
        for a, b in zip(expected_suffixes, expected_suffixes[1:])
    ]
    suffixes, lcp = Level(
        np.array(text, np.uint16), 5, SpillStorage(block=block_size)
    ).sort(max_lcp)
    assert suffixes.tolist() == expected_suffixes
    assert lcp.tolist() == [0, *expected_lcp]


def test_shard_sort_peak_memory_is_below_input_size():
    text = np.append(
        np.frombuffer(generate_text(0, 80_000).encode() * 2, np.uint8).astype(
            np.uint16
        ),
        np.uint16(0),
    )
    tracemalloc.start()
    suffixes, lcp = Level(text, 256, SpillStorage(block=2048)).sort(400)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < text.nbytes
    assert np.array_equal(np.sort(suffixes), np.arange(len(text)))
    assert (lcp == 400).sum() == len(text) // 2 - 399


def test_dedup_handles_edge_cases_and_window_boundaries(spark):
    exact_window_text = generate_text(1, 99).replace("é", "e")[:400]
    short_text = generate_text(2, 99).replace("é", "e")[:399]
    long_text = generate_text(3, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(4, 90)),
        (20, generate_text(4, 90)),
        (21, generate_text(5, 90)),
        (21, generate_text(5, 90)),
    ]
    rows += [
        (22, f"({exact_window_text})[{short_text}]"),
        (22, f"<{short_text}>{exact_window_text}"),
        (23, "ab" * 200),
        (24, "cd" * 201),
    ]
    # The first pair would match only across a row boundary; in the second, the duplicate ends inside a code point.
    rows += [
        (25, long_text[:250]),
        (26, long_text[250:500]),
        (27, generate_text(6, 90) + "é"),
        (28, generate_text(6, 90) + "è"),
    ]
    rows += [(29, long_text), (30, apply_random_edits(long_text[1000:], 200, seed=0))]
    assert_dedup_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("window", [9, 60])
def test_splitting_hot_anchors_does_not_miss_duplicates(spark, window):
    rng = random.Random(window)
    passage = generate_text(0, 25)

    def generate_noise():
        return "".join(rng.choices("abcd", k=rng.randrange(80)))

    rows = [
        (
            n,
            generate_noise()
            + passage[rng.randrange(20) : rng.randrange(40, 150)]
            + generate_noise(),
        )
        for n in range(300)
    ]
    assert_dedup_matches_brute_force(
        spark, rows, window, shard_bytes=20_000, max_variants=4
    )


def test_query_matches_brute_force_on_sample_corpus(spark, medium_dir):
    rows = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, brute_force_suffix_dedup(rows, 400)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_dir), expected)
