"""Tests for the CLI jobs. The corpus is synthetic, including its email address and conversation."""

import os

import pytest
from tokenizers import Tokenizer

from reelvotes.llm import cli
from reelvotes.llm.corpus import SCHEMAS
from tests.compare import assert_same_rows
from tests.llm.samples import generate_text

PASSAGE = generate_text(100, 90)
ITEM = generate_text(101, 20)
FOOTER = generate_text(102, 10)
TEXTS = {
    **{n: f"{generate_text(n, 60 + n)}\n{FOOTER}" for n in range(5)},
    5: f"{PASSAGE}1",
    6: f"{PASSAGE}2",
    7: f"{generate_text(7, 50)} {ITEM}",
    8: f"{generate_text(8, 70)} someone@example.com",
    9: "$$$ !!! " * 30,
    10: "### $$$ !!! " * 20,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "en", "site", len(text)) for doc_id, text in TEXTS.items()
        ],
        "labels": [(doc_id, int(doc_id < 9), 0) for doc_id in TEXTS],
        "benchmark": [(0, ITEM)],
        "conversations": [(1, 0, "assistant", "hi")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def job(spark, corpus_dir, tmp_path):
    def run_job(name, *options):
        cli.run(
            spark,
            cli.parse_arguments([name, corpus_dir, f"{tmp_path}/{name}", *options]),
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    return run_job


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        ("redact", {8: f"{generate_text(8, 70)} [REDACTED]"}),
        ("cut-repeats", {5: "1", 6: "2"}),
        ("dedup-lines", {n: generate_text(n, 60 + n) for n in range(4)}),
        ("drop-near-duplicates", {6: None}),
        ("decontaminate", {7: None}),
        ("filter-by-rules", {9: None, 10: None}),
        ("filter-by-score", {9: None, 10: None}),
    ],
)
def test_job_modifies_or_drops_only_targeted_documents(job, name, changes):
    expected = [
        (doc_id, text, "site", len(text))
        for doc_id, text in (TEXTS | changes).items()
        if text is not None
    ]
    assert_same_rows(job(name).select("doc_id", "text", "source", "n_chars"), expected)


def test_job_output_can_be_used_as_next_job_input(job, tmp_path):
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    job("count-tokens", "--vocabulary", vocab_path)
    job("encode", "--vocabulary", vocab_path, "--documents", f"{tmp_path}/count-tokens")
    decoded = job(
        "decode", "--vocabulary", vocab_path, "--documents", f"{tmp_path}/encode"
    )
    tokenizer = Tokenizer.from_file(vocab_path)
    expected = [
        (doc_id, text, len(tokenizer.encode(text, add_special_tokens=False)))
        for doc_id, text in TEXTS.items()
    ]
    assert_same_rows(decoded.select("doc_id", "text", "n_tokens"), expected)


def test_existing_output_is_not_overwritten(job):
    formatted = job("format-chats")
    with pytest.raises(FileExistsError):
        job("format-chats")
    assert_same_rows(
        formatted.select("conv_id", "formatted"),
        [(1, "<|im_start|>assistant\nhi<|im_end|>\n")],
    )
