"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from reelvotes.llm import queries, shingle_counts, shingle_sets
from reelvotes.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    scan_posting_list,
)
from tests.compare import assert_same_rows, fetch_sql_rows, physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def build_shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_jaccard_join(rows, width=5, percent=80):
    """Return the shingle sets, the index pairs of similar rows, and each row's (ID, set size, component ID)."""
    sets = [build_shingles(text, width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in edges:
        for member in (merged := groups[a] | groups[b]):
            groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return (
        sets,
        edges,
        [
            (doc_id, len(shingles), min_id)
            for (doc_id, _), shingles, min_id in zip(rows, sets, min_ids)
        ],
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 60)])
def test_finds_all_similar_pairs_with_small_cells_and_tiles(spark, width, percent):
    rng, texts = random.Random(0), []
    for cluster_id in range(8):
        variants = [
            f"{generate_text(cluster_id, rng.randint(20, 150))} {generate_text(99, 15)}"
        ]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng.choice(variants[-4:]), rng.randrange(4), rng.random()
                )
            )
        texts += variants
    texts += [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9)))
        for _ in range(80)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    sets, edges, groups = brute_force_jaccard_join(rows, width, percent)

    join = JaccardJoin(
        create_documents_df(spark, rows),
        width,
        percent,
        list_entries=3,
        tile_weight=300,
        max_crowd=3,
    )
    assert_same_rows(join.groups().drop("text_hash"), groups)
    canonical_ids = [sets.index(shingles) for shingles in sets]
    unique_edges = [
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_same_rows(
        join.pairs(),
        [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in unique_edges
        ],
    )
    assert_same_rows(
        join.membership(),
        [(i, canonical_ids[i], sum(i in edge for edge in edges)) for i, _ in rows],
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, "ONE\n"),
        (31, "école"),
        (32, "ÉCOLE"),
        (None, "one"),
        (None, "nobody else"),
    ]
    # 100, 80 and 63 shingles: the first two match exactly at the threshold and the last two fall just below it.
    rows += [
        (40, " ".join(words)),
        (41, "\t".join(words[:84])),
        (42, " ".join(words[:67])),
    ]
    rows += [
        (50, long_text),
        (50, long_text),
        (50, generate_text(3, 50_000)),
        (-7, apply_random_edits(long_text, 100, seed=0)),
    ]
    assert_same_rows(
        JaccardJoin(create_documents_df(spark, rows)).groups().drop("text_hash"),
        brute_force_jaccard_join(rows)[2],
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d, e = (generate_text(seed, 100) for seed in range(5))
    expected = [
        (1, a, "x"),
        (None, b, "x"),
        (9, c, "x"),
        (9, d, "x"),
        (4, "", "x"),
        (4, "", "x"),
        (5, None, None),
    ]
    duplicates = [
        (1, a, "y"),
        *[(1, a, "x")] * 40,
        *[(2, f"{a} more", "x")] * 2,
        (None, b, "x"),
        (None, c, "x"),
    ]
    tied = [(7, e, "x"), (7, f"{e}\n", "x"), (7, f"{e} more", "x")]
    documents = spark.createDataFrame(
        duplicates + tied + expected, "doc_id long, text string, row string"
    ).coalesce(3)
    deduplicated = (
        drop_near_duplicates(documents.selectExpr("*", "map(1, 2) AS among"))
        .drop("among")
        .collect()
    )
    assert Counter(tuple(row) for row in deduplicated if row.doc_id != 7) == Counter(
        expected
    )
    assert [tuple(row) in tied for row in deduplicated if row.doc_id == 7] == [True]


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark):
    original = generate_text(0, 150)
    join = JaccardJoin(
        create_documents_df(
            spark,
            [
                (n, apply_random_edits(original, 2 * (n != 900), seed=n))
                for n in range(1500)
            ],
        )
    )
    assert join.groups().filter("component_id = 0").count() == 1500
    assert join._candidates.count() < 100


def test_large_cluster_without_original_generates_few_candidate_pairs(spark):
    rows = [
        (n, apply_random_edits(generate_text(0, 64), 1, seed=n)) for n in range(700)
    ]
    join = JaccardJoin(create_documents_df(spark, rows))
    assert_same_rows(join.groups().drop("text_hash"), brute_force_jaccard_join(rows)[2])
    assert join._candidates.count() < 100


def test_posting_list_scan_skips_rest_of_block_after_positional_filter_fails():
    # The third entry is deliberately out of order: it would pass the filter if it were scanned.
    postings = [
        (False, 90, 90, 1),
        (False, 90, 84, 2),
        (False, 90, 90, 3),
        (False, 100, 89, 4),
        (False, 126, 126, 5),
    ]
    assert list(scan_posting_list([*postings, (True, 100, 100, 9)], 80)) == [
        (1, 9),
        (4, 9),
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, medium_dir):
    rows = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium_dir),
        brute_force_jaccard_join(rows)[2],
    )


def test_counts_shingles_across_blocks_without_explode(spark, monkeypatch, written):
    monkeypatch.setattr(shingle_counts, "BLOCK_SHINGLES", 150)
    rows = [
        (n, apply_random_edits(generate_text(n % 25, 90), 1, seed=n)) for n in range(40)
    ]
    documents = create_documents_df(spark, rows)
    sets = shingle_sets.distinct_sets(shingle_sets.profile_documents(documents, 5, 80))
    ranked = shingle_sets.ranked_sets(documents, sets, 5, 80)
    assert not any("Generate" in physical_plan(df) for df in written)

    unique_sets = {build_shingles(text, 5) for _, text in rows}
    frequencies = Counter(shingle for shingles in unique_sets for shingle in shingles)
    sizes = [
        (len(shingles), sum(frequencies[shingle] > 1 for shingle in shingles))
        for shingles in unique_sets
    ]
    expected = [
        (size, n_shared) for size, n_shared in sizes if 100 * n_shared >= 80 * size
    ]
    assert 0 < len(expected) < len(unique_sets)
    assert_same_rows(ranked.selectExpr("size", "size(shared)"), expected)
