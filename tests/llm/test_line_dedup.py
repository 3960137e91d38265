"""Tests for line deduplication against a plain Python reference, and for the lifecycle of its sorted runs."""

from collections import defaultdict

import pytest

from reelvotes.llm import queries
from reelvotes.llm.line_dedup import LineRuns, dedup_lines, hash_lines
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
)

COMMON = "the same line of exactly forty points .."
RARE = generate_text(1, 12)
ACCENTED = "É" * 40


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


@pytest.mark.parametrize("num_batches", [1, 5])
def test_edge_cases_match_brute_force_regardless_of_batch_count(spark, num_batches):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, COMMON),
        (-5, f"\t{COMMON.upper()}\r\nown"),
        (2**63 - 1, f"{COMMON}\n{COMMON}"),
    ]
    rows += [
        (n, f"{generate_text(n, 9)}\n{COMMON}\n{COMMON[1:]}\n{'é' * 39}\n{ACCENTED}\n")
        for n in range(10, 16)
    ]
    rows += [
        (20, ACCENTED.lower()),
        (21, f"\xa0{COMMON}"),
        (22, "\n".join([COMMON, "x"] * 5000)),
    ]
    # RARE appears in enough rows but in only four distinct documents, one of which has two different texts.
    rows += [
        (30, RARE),
        (30, RARE),
        (30, f"{COMMON}\n{RARE}"),
        (31, RARE),
        (32, RARE),
        (33, f"{RARE}\n{RARE}"),
    ]
    result = dedup_lines(create_documents_df(spark, rows), num_batches=num_batches)
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped", "line"),
        brute_force_line_dedup(rows),
    )


def test_runs_are_compacted_by_level_and_survive_a_restart(spark, tmp_path):
    def add_batch(runs, batch_id):
        runs.add_batch(
            batch_id,
            hash_lines(
                create_documents_df(
                    spark, [(batch_id, f"{COMMON}\n{generate_text(batch_id, 12)}")]
                )
            ),
        )

    runs = LineRuns(spark, str(tmp_path), num_buckets=2, fanout=2)
    for batch_id in range(3):
        add_batch(runs, batch_id)
    assert runs.runs() == [range(0, 2), range(2, 3)]

    (tmp_path / "run_3_4").mkdir()
    (tmp_path / "run_3_4" / "part-00000.parquet").write_text(
        "left by a job that was stopped"
    )
    reopened = LineRuns(spark, str(tmp_path), num_buckets=2, fanout=2)
    for batch_id in range(2, 5):
        add_batch(reopened, batch_id)
    assert reopened.runs() == [range(0, 4), range(4, 5)]
    assert collect_rows(reopened.common_lines(2).select("n_docs", "keeper")) == [(5, 0)]


def test_merging_batch_does_not_shuffle_existing_runs(spark, tmp_path, monkeypatch):
    runs = LineRuns(spark, str(tmp_path), num_buckets=4)
    plans = []
    lines = hash_lines(create_documents_df(spark, [(1, COMMON)]))
    runs.add_batch(0, lines)
    monkeypatch.setattr(
        runs, "_write", lambda run, entries: plans.append(physical_plan(entries))
    )
    runs.add_batch(1, lines)
    nodes = plans[0].splitlines()
    (scan_idx,) = [i for i, node in enumerate(nodes) if "run_0_1" in node]
    assert any("SortMergeJoin" in node and "LeftAnti" in node for node in nodes)
    assert "Bucketed: true" in nodes[scan_idx] and not any(
        "Exchange" in node for node in nodes[scan_idx - 2 : scan_idx]
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, medium_dir),
        medium_dir,
        queries.DEDUPLICATED_LINES_SQL,
    )
