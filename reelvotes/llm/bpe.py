"""BPE encoding and decoding, with encoded chunks reused across documents.

Content-defined chunking with a rolling hash splits a repeated passage into the same chunks regardless of offset.
Chunk boundaries can fall inside words, so the text around each boundary is re-encoded to get the correct tokens.
"""

from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from hashlib import sha256
from itertools import accumulate, chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, length
from xxhash import xxh3_64_intdigest

from reelvotes.llm.batches import (
    list_array,
    counts_to_offsets,
    rolling_hashes,
    iter_text_batches,
)
from reelvotes.llm.corpus import materialize_and_free_shuffle, text_or_empty
from reelvotes.llm.vocabulary import BoundedCache, Vocabulary, share_vocabulary
from reelvotes.schemas import parse_column_types

HASH_WINDOW_BYTES = 16
# Limits of the per-task cache for chunks that are not broadcast: number of entries and chunk length.
CHUNK_CACHE_SIZE = 1 << 15
MAX_CACHED_CHARS = 4096
DECODE_BATCH_SIZE = 128

# Tokens on one side of a word boundary never depend on the text on the other side.
WORD_END = regex.compile(r"(?<=\S)\s")
WORD_END_FROM_RIGHT = regex.compile(WORD_END.pattern, regex.REVERSE)

# Maps a text to its token ids, packed as 32-bit integers.
Encode = Callable[[str], bytes]


class EncodedChunk(NamedTuple):
    """Token ids of a chunk's complete words, split into the first word, middle words and last word.

    The first word ends ``head`` code points after the chunk's start; the last starts ``tail`` before its end.
    """

    head: int
    first: bytes
    middle: bytes
    last: bytes
    tail: int


def make_word_encoder(vocabulary: Vocabulary) -> Encode:
    """Build an exact encoder that caches recently seen words."""
    tokenize = vocabulary.library.model.tokenize

    def encode_piece(piece: str | int) -> bytes:
        return array(
            "I",
            (
                [piece]
                if isinstance(piece, int)
                else [token.id for token in tokenize(piece)]
            ),
        ).tobytes()

    get_piece_ids = BoundedCache(encode_piece).__getitem__
    get_word_ids = BoundedCache(
        lambda word: b"".join(map(get_piece_ids, vocabulary.pieces(word)))
    ).__getitem__
    return lambda text: b"".join(map(get_word_ids, vocabulary.words(text)))


def split_into_chunks(
    column: pa.Array, mean_chunk_bytes: int
) -> Iterator[list[list[bytes]]]:
    """Yield the chunks of each text, one batch of texts at a time. Code points are never split."""
    for texts in iter_text_batches(column):
        cuts = np.flatnonzero(
            rolling_hashes(texts.data, HASH_WINDOW_BYTES)[:-1]
            <= ((1 << 64) - 1) // mean_chunk_bytes
        )
        cuts = cuts + HASH_WINDOW_BYTES
        bounds = np.union1d(cuts[texts.data[cuts] & 0xC0 != 0x80], texts.offsets)
        data = texts.data.tobytes()
        chunks = [data[start:end] for start, end in pairwise(bounds.tolist())]
        yield [
            chunks[start:end]
            for start, end in pairwise(np.searchsorted(bounds, texts.offsets).tolist())
        ]


def encode_chunk(chunk: str, encode: Encode) -> EncodedChunk | None:
    """Encode a chunk in isolation.

    Return None if it has fewer than two complete words, since :func:`join_chunks` would re-encode all of it.
    """
    word_ends = [match.start() for match in islice(WORD_END.finditer(chunk), 3)]
    if len(word_ends) < 3:
        return None
    last_end, last_start = (
        match.start() for match in islice(WORD_END_FROM_RIGHT.finditer(chunk), 2)
    )
    parts = (
        encode(chunk[start:end])
        for start, end in pairwise([word_ends[0], word_ends[1], last_start, last_end])
    )
    return EncodedChunk(word_ends[1], *parts, len(chunk) - last_start)


def join_chunks(
    chunks: list[str], encoded_chunks: Iterable[EncodedChunk | None], encode: Encode
) -> bytes:
    """Return the token ids of the concatenated ``chunks``.

    The text from one chunk's last complete word through the next chunk's first is re-encoded. This range is
    extended over neighboring chunks until the result starts and ends with the precomputed ids of those words.
    """
    text = "".join(chunks)
    # One entry per accepted chunk: (start offset of its last word, ids of that word, ids it adds before that word).
    accepted = [(0, b"", b"")]

    def encode_boundary(end: int) -> bytes:
        while not (boundary_ids := encode(text[accepted[-1][0] : end])).startswith(
            accepted[-1][1]
        ):
            accepted.pop()
        return boundary_ids

    for (start, end), chunk in zip(
        pairwise(accumulate(map(len, chunks), initial=0)), encoded_chunks
    ):
        if chunk and (boundary_ids := encode_boundary(start + chunk.head)).endswith(
            chunk.first
        ):
            accepted.append((end - chunk.tail, chunk.last, boundary_ids + chunk.middle))
    trailing_ids = encode_boundary(len(text))
    return b"".join(ids for _, _, ids in accepted) + trailing_ids


def _decode_utf8(chunk: bytes) -> str:
    return chunk.decode(errors="replace")


def encode_frequent_chunks(
    documents: DataFrame,
    vocab_broadcast: Broadcast[str],
    mean_chunk_bytes: int,
    max_bytes: int,
) -> dict[str, tuple]:
    """Count all chunks in the corpus and encode the most frequent ones, up to ``max_bytes`` of text.

    Chunks are counted by digest. A task shuffles a chunk's text only on its second occurrence in that task;
    a frequent chunk will occur twice in at least one task.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = BoundedCache(lambda digest: count(1))
        for chunked in (
            chunked
            for batch in batches
            for chunked in split_into_chunks(batch["text"], mean_chunk_bytes)
        ):
            chunks = list(chain.from_iterable(chunked))
            digests = [xxh3_64_intdigest(chunk) >> 1 for chunk in chunks]
            repeats = [
                chunk if next(counters[digest]) == 2 else None
                for digest, chunk in zip(digests, chunks)
            ]
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.int64()),
                    "chunk": pa.array(repeats, pa.binary()),
                }
            )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_word_encoder(Vocabulary(vocab_broadcast.value))
        for batch in batches:
            encoded = (
                (chunk, encode_chunk(chunk, encode))
                for chunk in map(_decode_utf8, batch["chunk"].to_pylist())
            )
            if rows := [
                {"chunk": chunk, **parts._asdict()} for chunk, parts in encoded if parts
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    chunks = documents.select(text_or_empty().alias("text")).mapInArrow(
        hash_chunks, "digest long, chunk binary"
    )
    # There are at most a few thousand ranks, so their sizes can be collected to the driver to choose a cutoff.
    rank = expr("int(4 * log2(count(*))) * 64 + digest % 64 AS rank")
    repeated = materialize_and_free_shuffle(
        chunks.groupBy("digest").agg(rank, F.max("chunk").alias("chunk")).dropna()
    )
    sizes = sorted(
        repeated.groupBy("rank").agg(F.sum(length("chunk"))).collect(), reverse=True
    )
    n_ranks = bisect_right(list(accumulate(size for _, size in sizes)), max_bytes)
    if not n_ranks:
        return {}
    # Give each task a few megabytes of text to amortize the cost of loading the vocabulary.
    selected = repeated.filter(col("rank") >= sizes[n_ranks - 1]["rank"]).repartition(
        1 + max_bytes // (2 << 20)
    )
    schema = (
        "chunk string, head long, first binary, middle binary, last binary, tail long"
    )
    return {
        chunk: tuple(parts)
        for chunk, *parts in selected.mapInArrow(encode_batches, schema).collect()
    }


def make_chunk_encoder(
    vocabulary: Vocabulary, shared_chunks: Mapping[str, tuple]
) -> Callable[[list[bytes]], bytes]:
    """Build a function that maps a text's chunks to token ids, reusing broadcast and locally cached encodings."""
    encode = make_word_encoder(vocabulary)
    chunk_cache = BoundedCache(
        lambda chunk: encode_chunk(chunk, encode), CHUNK_CACHE_SIZE
    )

    def get_or_encode(chunk: str) -> EncodedChunk | None:
        if chunk in shared_chunks:
            return EncodedChunk(*shared_chunks[chunk])
        return (
            chunk_cache[chunk]
            if len(chunk) <= MAX_CACHED_CHARS
            else encode_chunk(chunk, encode)
        )

    def encode_text(raw_chunks: list[bytes]) -> bytes:
        chunks = list(map(_decode_utf8, raw_chunks))
        return join_chunks(chunks, map(get_or_encode, chunks), encode)

    return encode_text


def make_batch_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes token id lists. If the vocabulary has no decoder, tokens are space-joined."""
    tokenizer = vocabulary.library
    # The last entry is a null sentinel for all unknown ids.
    id_to_token = pa.array(
        map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 2))
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        tokens = id_to_token.take(
            np.minimum(
                id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32),
                len(id_to_token) - 1,
            )
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                counts_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        if tokenizer.decoder is None:
            return pc.binary_join(list_array(offsets, tokens), " ")
        joined_tokens = pc.binary_join(list_array(offsets, tokens), "")
        return pa.array(
            [tokenizer.decoder.decode([joined]) for joined in joined_tokens.to_pylist()]
        )

    return decode


def encode_documents(
    documents: DataFrame,
    vocabulary_file: str,
    tokenizer_dir: str | None = None,
    round_trip: bool = False,
    mean_chunk_bytes: int = 512,
    max_shared_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` encoding of the full text without added special tokens.

    With ``round_trip``, the same pass also adds ``ids_sha256``, computed over the ids as little-endian 32-bit
    integers, and ``decoded`` as in :func:`decode_documents`. Null or empty text produces no ids, and invalid UTF-8
    bytes are treated as U+FFFD.

    The most frequent chunks in the corpus, up to ``max_shared_bytes`` in total, are encoded once and broadcast.
    All other chunks are encoded and cached per task, so no document is shuffled.
    Neither size parameter affects the resulting ids.
    """
    spark = documents.sparkSession
    vocab_broadcast = share_vocabulary(spark, vocabulary_file, tokenizer_dir)
    chunks_broadcast = spark.sparkContext.broadcast(
        encode_frequent_chunks(
            documents, vocab_broadcast, mean_chunk_bytes, max_shared_bytes
        )
    )
    schema = "token_ids array<int>" + ", ids_sha256 string, decoded string" * round_trip
    column_names = list(parse_column_types(schema))

    @arrow_udf(schema)
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(vocab_broadcast.value)
        encode_text = make_chunk_encoder(vocabulary, chunks_broadcast.value)
        decode = make_batch_decoder(vocabulary)
        for chunked in (
            chunked
            for texts in batches
            for chunked in split_into_chunks(texts, mean_chunk_bytes)
        ):
            ids = [np.frombuffer(encode_text(chunks), np.int32) for chunks in chunked]
            columns = [
                list_array(counts_to_offsets(list(map(len, ids))), np.concatenate(ids))
            ]
            if round_trip:
                columns += [
                    pa.array(
                        [
                            sha256(token_ids.astype("<u4")).hexdigest()
                            for token_ids in ids
                        ]
                    ),
                    decode(columns[0]),
                ]
            yield pa.StructArray.from_arrays(columns, column_names)

    results = documents.withColumn("token_ids", encode_udf(text_or_empty()))
    return results.withColumns({name: col("token_ids")[name] for name in column_names})


def decode_documents(
    documents: DataFrame, vocabulary_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``decoded``, matching the ``tokenizers`` decoding of ``token_ids`` with special tokens kept.

    Null lists decode to an empty string, and null or unknown ids are skipped.
    """
    vocab_broadcast = share_vocabulary(
        documents.sparkSession, vocabulary_file, tokenizer_dir
    )

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = make_batch_decoder(Vocabulary(vocab_broadcast.value))
        for id_lists in batches:
            for start in range(0, len(id_lists), DECODE_BATCH_SIZE):
                yield decode(id_lists.slice(start, DECODE_BATCH_SIZE))

    return documents.withColumn("decoded", decode_udf("token_ids"))
