"""Tests for each corpus pipeline stage and for all queries on empty tables. The test documents are synthetic."""

import inspect
import os

import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

import corpus_pipeline
from reelvotes.llm import queries
from reelvotes.llm.corpus import SCHEMAS, read_table, materialize_and_free_shuffle
from tests.compare import fetch_sql_rows, collect_rows
from tests.llm.samples import CLASHING_COLUMNS, EDGE_CASE_TEXTS, split_words

QUERIES = [
    function
    for function in vars(queries).values()
    if inspect.isfunction(function) and function.__module__ == queries.__name__
    if function is not queries.quality_model
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    high_quality_rows = fetch_sql_rows(
        medium_dir,
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 ORDER BY doc_id",
    )
    words = [word for (text,) in high_quality_rows for word in split_words(text)[20:80]]
    clean_texts = [" ".join(words[start : start + 3000 : 20]) for start in range(12)]
    ((benchmark_text,),) = fetch_sql_rows(
        medium_dir, "SELECT text FROM benchmark ORDER BY item_id LIMIT 1"
    )
    texts = {n: f"{clean_texts[n]}\n{clean_texts[11][:80]}" for n in range(5)}
    texts |= {
        5: clean_texts[5],
        6: f"{clean_texts[5]} more",
        7: clean_texts[5],
        8: f"{clean_texts[8]} {benchmark_text}",
        9: clean_texts[9].replace(" ", "$$$ "),
    }
    documents_df = spark.createDataFrame(
        [(n, text, None, None, len(text)) for n, text in texts.items()],
        SCHEMAS["documents"],
    )

    expected_ids = {
        "quality_classifier": range(9),
        "jaccard_join": [*range(6), 8],
        "decontamination": range(6),
    }
    texts |= {n: clean_texts[n] for n in range(4)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize_and_free_shuffle(
            stage(spark, documents_df, medium_dir)
        )
        assert documents_df.dtypes == read_table(spark, medium_dir, "documents").dtypes
        assert sorted(collect_rows(documents_df.select("doc_id"))) == [
            (n,) for n in expected_ids.get(name, range(9))
        ]
    assert sorted(collect_rows(documents_df.select("doc_id", "text", "n_chars"))) == [
        (n, texts[n], len(texts[n])) for n in range(6)
    ]

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    encoded_df = corpus_pipeline.encode_tokens(spark, documents_df, medium_dir).select(
        "doc_id", "token_ids"
    )
    assert dict(collect_rows(encoded_df)) == {
        n: tokenizer.encode(texts[n], add_special_tokens=False).ids for n in range(6)
    }


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, small_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    extra_columns = [
        f"'extra' AS {column}"
        for column in (*CLASHING_COLUMNS, "original", "row", "predicted", "n_dropped")
    ]
    documents_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    ).selectExpr("*", *extra_columns)
    result_df = stage(spark, documents_df, small_dir)
    if name == "bpe_encoding":
        assert result_df.count() == len(rows)
    else:
        output_rows = collect_rows(result_df)
        assert result_df.dtypes == documents_df.dtypes and set(output_rows) <= set(
            collect_rows(documents_df)
        )
        if name != "quality_classifier":
            assert set(output_rows) == set(collect_rows(documents_df))
            assert len(output_rows) == (
                len(set(rows)) if name == "jaccard_join" else len(rows)
            )


def test_failed_run_resumes_from_last_checkpoint(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_filter_stages(**predicates):
        stages = [
            (
                name,
                lambda spark, docs, sf_dir, predicate=predicate: docs.filter(predicate),
            )
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return collect_rows(
            corpus_pipeline.run_with_checkpoints(spark, small_dir, str(tmp_path))
        )

    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_filter_stages(
            long="n_chars > 500", even="assert_true(doc_id IS NULL, 'stopped') IS NULL"
        )
    orphan_file = tmp_path / "even" / "attempt_1" / "part-00000.parquet"
    orphan_file.write_text("left by a job that was stopped")

    count_exprs = "count(*), count(*) FILTER (n_chars > 500), count(*) FILTER (n_chars > 500 AND doc_id % 2 = 0)"
    ((n_all, n_long, n_even),) = fetch_sql_rows(
        small_dir, f"SELECT {count_exprs} FROM documents"
    )
    assert run_filter_stages(long="false", even="doc_id % 2 = 0") == [
        ("long", n_all, n_long, f"{tmp_path}/long/attempt_1"),
        ("even", n_long, n_even, f"{tmp_path}/even/attempt_2"),
    ]
    assert n_even > 0 and orphan_file.exists()
