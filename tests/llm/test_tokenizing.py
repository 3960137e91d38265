"""Tests that token counts, encoding and decoding match the tokenizers and sentencepiece libraries."""

import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelvotes.llm import bpe, queries
from reelvotes.llm.piece_model import SPACE_MARKER, SentencePieceModel
from reelvotes.llm.token_counts import count_merges, count_tokens, make_token_counter
from reelvotes.llm.vocabulary import Vocabulary, read_definition, share_vocabulary
from tests.compare import assert_same_rows, fetch_sql_rows, physical_plan, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "'",
        "'s",
        "t",
        "<|",
        "endoftext",
        "|>",
        "\u0301",
        "Σ",
        "\x1c",
        "\xa0",
        "the",
    ]
)
TEXTS = st.lists(
    EDGE_CASE_FRAGMENTS
    | st.text(max_size=4)
    | st.text(st.characters(max_codepoint=255), max_size=6),
    max_size=60,
)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file_name(request):
    return request.param


@pytest.fixture(scope="module")
def vocabulary(file_name):
    return Vocabulary(Path(os.environ["TOKENIZER_DIR"], file_name).read_text())


@pytest.fixture(scope="module")
def piece_model():
    return SentencePieceModel(read_definition(PIECE_MODEL_FILE))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(fragments=TEXTS, mean_chunk_bytes=st.sampled_from([1, 8, 30]))
def test_chunked_encoding_matches_library(vocabulary, fragments, mean_chunk_bytes):
    text = "".join(fragments) * 3
    expected = encode_with_library(vocabulary.library, text)
    ((chunks,),) = bpe.split_into_chunks(pa.array([text]), mean_chunk_bytes)
    assert bpe.make_chunk_encoder(vocabulary, {})(chunks) == pack_token_ids(expected)
    assert make_token_counter(vocabulary)(text) == len(expected)


def test_encoding_matches_library_for_all_latin1_pairs(vocabulary):
    text = " ".join(
        chr(first) + chr(second) for first in range(256) for second in range(256)
    )
    assert bpe.make_word_encoder(vocabulary)(text) == pack_token_ids(
        encode_with_library(vocabulary.library, text)
    )


@pytest.mark.parametrize("edge", ["first", "last"])
def test_join_chunks_expands_window_until_boundary_tokens_match(vocabulary, edge):
    encode = bpe.make_word_encoder(vocabulary)
    chunks = [generate_text(seed, 9) for seed in range(4)]
    encoded_chunks = [bpe.encode_chunk(chunk, encode) for chunk in chunks]
    # Deliberately corrupt the boundary token IDs of two chunks.
    encoded_chunks[1:3] = [
        chunk._replace(**{edge: pack_token_ids([7])}) for chunk in encoded_chunks[1:3]
    ]
    assert bpe.join_chunks(chunks, encoded_chunks, encode) == encode("".join(chunks))


def test_repeated_passage_is_cached_at_any_offset_within_size_limit(spark):
    passage = generate_text(0, 600)
    documents_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, n * 7)} {passage} {generate_text(n + 50, 9)}")
            for n in range(1, 6)
        ],
    )
    definition = share_vocabulary(spark, queries.VOCABULARY_FILE)
    chunk_cache = bpe.encode_frequent_chunks(documents_df, definition, 128, 1 << 20)
    assert all(chunk in passage for chunk in chunk_cache) and sum(
        map(len, chunk_cache)
    ) > 0.8 * len(passage)
    assert (
        0
        < sum(
            len(chunk.encode())
            for chunk in bpe.encode_frequent_chunks(documents_df, definition, 128, 1000)
        )
        <= 1000
    )


def test_edge_cases_are_counted_encoded_and_decoded_without_shuffle(
    spark, file_name, vocabulary
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 60_000)),
        (3, generate_text(2, 300)),
        (3, generate_text(2, 300)),
    ]
    counts_df = count_tokens(create_documents_df(spark, rows), file_name)
    result_df = bpe.decode_documents(
        bpe.encode_documents(counts_df, file_name, mean_chunk_bytes=64), file_name
    )
    assert "Exchange" not in physical_plan(result_df)
    actual = collect_rows(
        result_df.select("doc_id", "text", "n_tokens", "token_ids", "decoded", "key")
    )
    expected = [
        (doc_id, text, encode_with_library(vocabulary.library, text))
        for doc_id, text in rows
    ]
    assert actual == [
        (
            doc_id,
            text,
            len(ids),
            ids,
            vocabulary.library.decode(ids, skip_special_tokens=False),
            "extra",
        )
        for doc_id, text, ids in expected
    ]


def test_equal_rank_merges_apply_leftmost_first():
    merges = {(1, 2): (0, 9), (2, 3): (0, 8), (9, 3): (1, 10)}
    assert count_merges([1, 2, 3], merges) == 2


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    fragments=TEXTS,
    separator=st.sampled_from(["", " " * 19, SPACE_MARKER, "<s>", "<0x41>"]),
)
def test_token_count_matches_sentencepiece_on_arbitrary_text(
    piece_model, fragments, separator
):
    text = separator.join(fragments)
    assert make_token_counter(piece_model)(text) == len(
        piece_model.library.encode(text)
    )


def test_token_count_matches_sentencepiece_on_edge_cases_and_sample_corpus(
    spark, medium_dir, piece_model
):
    space_runs = "x".join(" " * length for length in range(70))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, space_runs),
        *fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents"),
    ]
    counts_df = count_tokens(create_documents_df(spark, rows), PIECE_MODEL_FILE).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(piece_model.library.encode(text or "")))
            for doc_id, text in rows
        ],
    )


def test_decoding_skips_null_and_unknown_ids(spark, file_name, vocabulary):
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([500, None, -1, 99_999, 600],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode_documents(encoded_df, file_name).select("decoded")
    assert collect_rows(decoded_df) == [
        ("",),
        ("",),
        (vocabulary.library.decode([500, 600]),),
    ]


def test_invalid_utf8_is_tokenized_as_replacement_character(
    spark, file_name, vocabulary
):
    counts_df = count_tokens(spark.sql("SELECT string(X'61FF62') AS text"), file_name)
    ids = encode_with_library(vocabulary.library, "a\N{REPLACEMENT CHARACTER}b")
    assert collect_rows(
        bpe.encode_documents(counts_df, file_name).select("n_tokens", "token_ids")
    ) == [(len(ids), ids)]


def test_rejects_vocabulary_without_word_pre_tokenizer(vocabulary):
    definition = json.loads(vocabulary.library.to_str()) | {"pre_tokenizer": None}
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(json.dumps(definition))


def test_queries_match_library_on_sample_corpus(spark, medium_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected_counts, expected_digests = [], []
    for doc_id, text in fetch_sql_rows(
        medium_dir, "SELECT doc_id, text FROM documents"
    ):
        ids = encode_with_library(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_digests.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(pack_token_ids(ids)).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
            )
        )
    assert_same_rows(queries.token_counts(spark, medium_dir), expected_counts)
    assert_same_rows(queries.bpe_round_trip(spark, medium_dir), expected_digests)
