"""Tests for benchmark leak detection against a full dynamic programming edit distance reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reelvotes.llm import queries
from reelvotes.llm.decontamination import (
    closest_passage,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.compare import assert_same_rows, fetch_sql_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def edit_distance(item, words, anywhere):
    row = [0 if anywhere else j for j in range(len(words) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row) if anywhere else row[-1]


@settings(max_examples=300, derandomize=True)
@given(
    item=st.lists(st.integers(0, 3), min_size=1, max_size=12),
    words=st.lists(st.integers(0, 3), max_size=30),
)
def test_closest_passage_has_minimum_edit_distance(item, words):
    distance, start, end = closest_passage(item, words)
    assert (
        distance
        == edit_distance(item, words, anywhere=True)
        == edit_distance(item, words[start:end], anywhere=False)
    )


def test_detects_leaks_only_within_edit_distance_threshold(spark):
    rng = random.Random(0)
    items = [generate_text(seed, rng.randint(10, 70)) for seed in range(60)]
    rows, expected = [], set()
    for doc_id in range(600):
        item = items[doc_id % 60].split()
        max_distance = len(item) // 5
        edited = apply_random_edits(
            " ".join(item), max_distance + 3 * (doc_id >= 480), doc_id
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, doc_id % 7)} {edited} {generate_text(2000 + doc_id, doc_id % 5)}",
            )
        )
        if (
            distance := edit_distance(item, rows[-1][1].split(), anywhere=True)
        ) <= max_distance:
            expected.add((doc_id, doc_id % 60, distance))
    leaks = find_leaks(
        create_documents_df(spark, rows),
        spark.createDataFrame(enumerate(items), ITEMS_SCHEMA),
        block_bytes=8000,
    )
    actual = set(collect_rows(leaks.select("doc_id", "item_id", "distance")))
    assert (
        actual <= expected
        and len(actual) >= 0.98 * len(expected)
        and len(expected) < len(rows)
    )


def test_handles_edge_cases_reformatted_text_and_single_line_leaks(spark):
    question = generate_text(1, 15)
    answer = f"{generate_text(2, 14)} straße"
    cjk_text = "漢字だけで書かれた問題文です"
    items = [
        (1, f"{question}\n{answer}"),
        (1, f"{question}\n{answer}"),
        (None, cjk_text),
        (2, None),
        (3, "one"),
        (4, ""),
    ]
    contaminated = [
        (20, f"{question}\n{answer}".upper().replace(" ", "!! — ")),
        (None, f"{generate_text(3, 50_000)} “{answer}”"),
        (21, f"前置き{cjk_text}。"),
        (22, question),
        (22, question),
    ]
    # Must not be flagged: an item split across two adjacent documents, and clean text sharing a contaminated row's ID.
    question_parts = question.split(" ", 8)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, " ".join(question_parts[:8])),
        (31, question_parts[8]),
        (22, generate_text(4, 40)),
    ]
    documents = create_documents_df(spark, contaminated + clean).coalesce(1)
    leaks = find_leaks(documents, spark.createDataFrame(items, ITEMS_SCHEMA))
    expected = [(doc_id, True, 1, 0) for doc_id, _ in contaminated] + [
        (doc_id, False, 0, None) for doc_id, _ in clean
    ]
    assert_same_rows(flag_contaminated(documents, leaks), expected)
    decontaminated = drop_contaminated(documents, leaks)
    assert decontaminated.columns == documents.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), clean)


def test_detects_partial_leak_of_long_item(spark):
    item = generate_text(0, 20_000)
    documents = create_documents_df(
        spark,
        [
            (1, apply_random_edits(item[5000:8000], 40, seed=0)),
            (2, generate_text(1, 500)),
        ],
    )
    leaks = find_leaks(documents, spark.createDataFrame([(9, item)], ITEMS_SCHEMA))
    assert set(collect_rows(leaks.select("doc_id", "item_id"))) == {(1, 9)}


def test_query_flags_all_verbatim_leaks_with_few_extra_matches(spark, medium_dir):
    verbatim = fetch_sql_rows(
        medium_dir,
        "SELECT doc_id FROM documents d, benchmark b WHERE contains(lower(d.text), lower(b.text))",
    )
    flagged = set(
        collect_rows(
            queries.benchmark_leaks(spark, medium_dir)
            .filter("contaminated")
            .select("doc_id")
        )
    )
    assert (
        verbatim
        and set(verbatim) <= flagged
        and len(flagged) <= 1.2 * len(set(verbatim))
    )
