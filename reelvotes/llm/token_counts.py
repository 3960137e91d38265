"""Count BPE tokens without materializing them."""

from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from reelvotes.llm.corpus import valid_utf8_text
from reelvotes.llm.piece_model import SentencePieceModel
from reelvotes.llm.vocabulary import (
    BoundedCache,
    Vocabulary,
    read_definition,
    share_vocabulary,
)


def count_merges(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[float, int]]
) -> int:
    """Count the merges BPE applies to ``symbols``, in O(n log n) time.

    A heap yields the lowest-ranked adjacent pair, leftmost first, and a linked list tracks its neighbours.
    Pairs invalidated by an earlier merge stay in the heap and are skipped when popped (lazy deletion).
    """
    heap = [
        (merge[0], index, merge)
        for index, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # The sentinel node makes the list circular and never merges.
    nodes: list[int | None] = [*symbols, None]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(nodes)))
    n_merges = 0
    while heap:
        _, left, merge = heappop(heap)
        right = next_links[left]
        if merges.get((nodes[left], nodes[right])) is not merge:
            continue
        n_merges += 1
        nodes[left], nodes[right] = merge[1], None
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if new_merge := merges.get((nodes[prev_index], merge[1])):
            heappush(heap, (new_merge[0], prev_index, new_merge))
        if new_merge := merges.get((merge[1], nodes[next_index])):
            heappush(heap, (new_merge[0], left, new_merge))
    return n_merges


def make_token_counter(
    vocabulary: Vocabulary | SentencePieceModel,
) -> Callable[[str], int]:
    """Return a function that counts a text's tokens as symbols minus merges, caching recent words and pieces."""

    def count_piece_tokens(piece: str | int) -> int:
        if isinstance(piece, int):
            return 1
        symbols = vocabulary.symbols(piece)
        return len(symbols) - count_merges(symbols, vocabulary.merges)

    count_piece_cached = BoundedCache(count_piece_tokens).__getitem__
    count_word_cached = BoundedCache(
        lambda word: sum(map(count_piece_cached, vocabulary.pieces(word)))
    ).__getitem__
    return lambda text: sum(map(count_word_cached, vocabulary.words(text)))


def _broadcast_piece_model(
    spark: SparkSession, name: str, folder: str | None
) -> Broadcast[bytes]:
    """Broadcast a SentencePiece model, raising if BPE merging miscounts its own tokens (e.g. a unigram model)."""
    definition = read_definition(name, folder)
    model = SentencePieceModel(definition)
    count = make_token_counter(model)
    if any(count(token) != len(model.library.encode(token)) for token in model.ids):
        raise ValueError(f"{name} is not a plain BPE model")
    return spark.sparkContext.broadcast(definition)


def count_tokens(
    documents: DataFrame, vocabulary_file: str, folder: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of ids the tokenizer produces for the whole text without adding special tokens.

    Counts match ``sentencepiece`` for a ``.model`` file, where a special token's string is treated as ordinary text,
    and ``tokenizers`` otherwise, where it counts as one token. A null or empty text has no tokens. Needs no shuffle.
    """
    is_sentencepiece = vocabulary_file.endswith(".model")
    broadcast_fn, model_cls = (
        (_broadcast_piece_model, SentencePieceModel)
        if is_sentencepiece
        else (share_vocabulary, Vocabulary)
    )
    definition = broadcast_fn(documents.sparkSession, vocabulary_file, folder)

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_token_counter(model_cls(definition.value))
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    return documents.withColumn("n_tokens", n_tokens(valid_utf8_text()))
