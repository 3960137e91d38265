"""Detect benchmark contamination: exact or near-duplicate copies of benchmark items in documents.

Texts are compared as sequences of lowercase words, without punctuation. The random-walk embedding of Chakraborty,
Goldenberg and Koucky (STOC 2016) maps a window of words to a longer sequence, such that a small edit distance
gives a small Hamming distance. Each LSH table samples a few positions of its own walk, and a window that
collides with an item in any table is verified by exact edit distance, so there are no false positives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from reelvotes.llm.batches import (
    ODD_MULTIPLIER,
    WordBatch,
    byte_lookup_table,
    expand_runs,
    counts_to_offsets,
    mix64,
    iter_text_batches,
)
from reelvotes.llm.corpus import (
    ROW_KEY,
    join_findings,
    keyed_texts,
    materialize_and_free_shuffle,
    valid_utf8_text,
)
from reelvotes.operators.joins import union_all

LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, first_word long, end_word long, distance long"

SAMPLED_POSITIONS = 3
# Item lines with at least this many words are also indexed separately, as they are too long to match by chance.
MIN_LINE_WORDS = 13
# Longer items are split into equal parts. If the full item is within the edit ratio, so is at least one part.
MAX_PART_WORDS = 100
PAIR_FILTER_BITS = 23
WALK_BATCH_SIZE = 1 << 15


def iter_normalized_words(column: pa.Array) -> Iterator[tuple[int, WordBatch]]:
    """Yield each batch's first row index and normalized words. In scripts without spaces, each character is a word."""
    is_separator = byte_lookup_table(
        bytes(byte for byte in range(128) if not chr(byte).isalnum())
    )
    for batch in iter_text_batches(column, 1 << 20):
        texts = pc.utf8_lower(column.slice(batch.first_row, len(batch)))
        texts = pc.replace_substring_regex(
            texts,
            r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]",
            r" \1 ",
        )
        # Case-fold the German sharp s: it uppercases to "SS", which lowercasing does not reverse.
        (normalized,) = iter_text_batches(
            pc.replace_substring(texts, "ß", "ss"), 1 << 62
        )
        yield batch.first_row, normalized.words(is_separator)


def closest_passage(item: Sequence[int], words: Sequence[int]) -> tuple[int, int, int]:
    """Return the minimum edit distance from ``item`` to any span of ``words``, and that span's start and end."""

    def find_best_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
        """Run Myers' bit-parallel search (JACM 1999), which tracks distance deltas with one bit per pattern word."""
        word_masks: dict[int, int] = {}
        for i, word in enumerate(pattern):
            word_masks[word] = word_masks.get(word, 0) | 1 << i
        full_mask = (1 << len(pattern)) - 1
        last_bit = len(pattern) - 1
        v_pos = full_mask
        v_neg = 0
        distance = len(pattern)
        best = (distance, 0)
        for end, word in enumerate(text, 1):
            equal = word_masks.get(word, 0) | v_neg
            diag_zero = ((equal & v_pos) + v_pos ^ v_pos) | equal
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = diag_zero & v_pos
            distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
            v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
            v_neg = h_pos << 1 & diag_zero & full_mask
            best = min(best, (distance, end))
        return best

    distance, end = find_best_end(item, words)
    return distance, end - find_best_end(item[::-1], words[:end][::-1])[1], end


@dataclass(frozen=True)
class Embedding:
    """Independent random walks over windows of ``length`` words, one per LSH table, and the steps sampled from each."""

    length: int
    coins: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(cls, length: int, n_tables: int) -> "Embedding":
        """Generate random walks, seeded by the arguments. A walk takes two steps per word on average."""
        rng = np.random.default_rng([length, n_tables])
        coins = (
            rng.integers(1 << 64, size=(2 * length, n_tables, 1), dtype=np.uint64) | 1
        )
        return cls(
            length, coins, rng.integers(2 * length, size=(n_tables, SAMPLED_POSITIONS))
        )

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute LSH keys, with one row per table and one column per window start in ``starts``.

        Each step emits the current word, and a random bit derived from the step and that word decides whether to
        advance. After an edit, two walks therefore diverge until they reach the same word, then stay aligned.
        """
        tables = np.arange(len(self.sampled_steps), dtype=np.uint64)
        keys = np.repeat(mix64(tables)[:, None], len(starts), axis=1)
        positions = np.tile(starts, (len(tables), 1))
        last_positions = np.minimum(starts + self.length, len(words)) - 1
        for step, coins in enumerate(self.coins):
            current = words.take(positions)
            is_sampled = (self.sampled_steps == step).any(axis=1)
            keys[is_sampled] = keys[is_sampled] * ODD_MULTIPLIER + current[is_sampled]
            positions += (current * coins).view(np.int64) < 0
            np.minimum(positions, last_positions, out=positions)
        return keys


def tables_for_recall(length: int, n_edits: int, recall: float) -> int:
    """Estimate by simulation how many tables are needed to reach ``recall`` on windows with ``n_edits`` random edits."""
    n_trials, n_walks = 64, 256
    rng = np.random.default_rng([length, n_edits])
    originals = rng.integers(
        1 << 64, size=(n_trials, length + n_edits), dtype=np.uint64
    )
    edited_copies = []
    for words in originals.tolist():
        for position, edit_type in zip(
            rng.integers(length, size=n_edits), rng.integers(3, size=n_edits)
        ):
            n_removed, n_added = ((1, 1), (0, 1), (1, 0))[edit_type]
            words[position : position + n_removed] = rng.integers(
                1 << 63, size=n_added
            ).tolist()
        edited_copies.append(words[:length])
    windows = np.concatenate(
        [originals[:, :length], np.array(edited_copies, np.uint64)]
    )
    keys = Embedding.draw(length, n_walks).keys(
        windows.ravel(), np.arange(len(windows)) * length
    )
    miss_rates = 1 - ((keys[:, :n_trials] == keys[:, n_trials:]).sum(axis=0) + 1) / (
        n_walks + 1
    )
    n_tables = 1
    while np.mean(miss_rates**n_tables) > 1 - recall:
        n_tables += 1
    return n_tables


def _window_length(n_words: int) -> int:
    """Round an item's length down by at most 20%, so that items of similar length share a window size."""
    return n_words >> (dropped_bits := max(n_words.bit_length() - 3, 0)) << dropped_bits


def _pair_slots(words: np.ndarray) -> np.ndarray:
    return ((words[:-1] * ODD_MULTIPLIER + words[1:]) >> (64 - PAIR_FILTER_BITS)).view(
        np.int64
    )


class ItemIndex:
    """LSH index over a block of benchmark items, each given as an array of word hashes."""

    def __init__(
        self, items: Sequence[np.ndarray], max_edit_share: float, recall: float
    ) -> None:
        self._words = np.concatenate(items)
        self._offsets = counts_to_offsets([len(item) for item in items])
        self._max_edits = (np.diff(self._offsets) * max_edit_share + 1e-9).astype(int)
        # Maps each hashed word bigram to a bitmask of the window sizes whose items contain it.
        self._pairs = np.zeros(1 << PAIR_FILTER_BITS, np.uint8)
        self._sizes = []
        lengths = np.array([_window_length(len(item)) for item in items])
        for length in np.unique(lengths).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_edits = int(self._max_edits[item_indices].max())
            embedding = Embedding.draw(
                length, tables_for_recall(length, n_edits, recall)
            )
            keys = embedding.keys(self._words, self._offsets[item_indices]).ravel()
            order = np.argsort(keys)
            bit = 1 << len(self._sizes) % 8
            self._pairs[
                _pair_slots(np.concatenate([items[i] for i in item_indices]))
            ] |= bit
            self._sizes.append(
                (
                    embedding,
                    n_edits,
                    bit,
                    keys[order],
                    item_indices[order % len(item_indices)],
                )
            )

    def search(self, words: WordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, first word, end word, edit distance) for each item's best match per text."""
        for (text, item), starts in self._candidates(words).items():
            text_words = words.hashes[words.offsets[text] : words.offsets[text + 1]]
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            max_edits = self._max_edits[item]
            starts = np.sort(list(starts)) - words.offsets[text]
            passages = []
            for cluster in np.split(
                starts, np.flatnonzero(np.diff(starts) > len(pattern)) + 1
            ):
                context_start = max(cluster[0] - len(pattern), 0)
                context = text_words[
                    context_start : cluster[-1] + 2 * len(pattern)
                ].tolist()
                if (
                    sum(map(set(context).__contains__, pattern))
                    >= len(pattern) - max_edits
                ):
                    distance, start, end = closest_passage(pattern, context)
                    passages.append(
                        (distance, context_start + start, context_start + end)
                    )
            distance, start, end = min(passages, default=(len(pattern), 0, 0))
            if distance <= max_edits:
                yield text, item, start, end, distance

    def _candidates(self, words: WordBatch) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the start offsets of the windows that collide with the item."""
        candidates: dict[tuple[int, int], set[int]] = {}
        pair_masks = self._pairs.take(_pair_slots(words.hashes))
        for embedding, n_edits, bit, keys, items in (
            self._sizes if len(words.hashes) else ()
        ):
            # An edit breaks at most two bigrams, so skip windows that share too few bigrams with the items.
            prefix_counts = np.cumsum(
                np.pad(pair_masks & bit > 0, (1, embedding.length - 1)), dtype=np.int32
            )
            pair_counts = (
                prefix_counts[embedding.length - 1 :]
                - prefix_counts[: len(words.hashes)]
            )
            eligible_starts = np.flatnonzero(
                pair_counts >= embedding.length - 1 - 2 * n_edits
            )
            batch_size = max(WALK_BATCH_SIZE // len(embedding.sampled_steps), 1)
            for starts in (
                eligible_starts[i : i + batch_size]
                for i in range(0, len(eligible_starts), batch_size)
            ):
                query_keys = embedding.keys(words.hashes, starts).ravel()
                low = np.searchsorted(keys, query_keys)
                hits = np.flatnonzero(keys.take(low, mode="clip") == query_keys)
                hit, bucket_offset = expand_runs(
                    np.searchsorted(keys, query_keys[hits], "right") - low[hits]
                )
                start = starts[hits[hit] % len(starts)]
                item = items[low[hits[hit]] + bucket_offset]
                start, item = np.divmod(
                    np.unique(start * len(self._offsets) + item), len(self._offsets)
                )
                text = np.searchsorted(words.offsets, start, "right") - 1
                for text_item, position in zip(
                    zip(text.tolist(), item.tolist()), start.tolist()
                ):
                    candidates.setdefault(text_item, set()).add(position)
        return candidates


def _item_blocks(
    benchmark: DataFrame, min_words: int, block_bytes: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield the item ids and word hashes of the passages to index, in benchmark blocks of about ``block_bytes``."""
    items = materialize_and_free_shuffle(
        benchmark.select(
            col("item_id").cast("long"), valid_utf8_text().alias("text")
        ).distinct()
    )
    n_blocks = math.ceil(
        (items.selectExpr("sum(octet_length(text) + 8)").first()[0] or 0) / block_bytes
    )
    for block in range(n_blocks):
        passages = []
        for item_id, text in items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).collect():
            passages.append((item_id, text, min_words))
            if "\n" in text:
                passages += [
                    (item_id, line, max(min_words, MIN_LINE_WORDS))
                    for line in text.split("\n")
                ]
        ids, hashes = [], []
        for first_row, words in iter_normalized_words(
            pa.array([text for _, text, _ in passages], pa.string())
        ):
            for (item_id, _, min_length), (start, end) in zip(
                passages[first_row:], pairwise(words.offsets)
            ):
                if end - start >= min_length:
                    parts = np.array_split(
                        words.hashes[start:end],
                        math.ceil((end - start) / MAX_PART_WORDS),
                    )
                    ids += [item_id] * len(parts)
                    hashes += parts
        if ids:
            yield ids, hashes


def _search_block(texts: DataFrame, item_ids: pa.Array, index: ItemIndex) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, words in iter_normalized_words(batch["text"]):
                if matches := list(index.search(words)):
                    text, item, first_word, end_word, distance = np.array(matches).T
                    keys = {
                        name: batch[name].take(first_row + text) for name in ROW_KEY
                    }
                    passage = {
                        "first_word": first_word,
                        "end_word": end_word,
                        "distance": distance,
                    }
                    yield pa.record_batch(
                        keys | {"item_id": item_ids.take(item)} | passage
                    )

    return materialize_and_free_shuffle(texts.mapInArrow(search, LEAK_SCHEMA))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    min_words: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return passages of ``documents`` that match a benchmark item (``item_id``, ``text``), as :data:`LEAK_SCHEMA`.

    A passage is compared with the item, each of its long lines, and each part of a long item. It matches if the
    word-level edit distance is at most ``max_edit_share`` of that target's length. Exact copies are always found,
    and copies at the threshold are found with probability at least ``recall``. Null items, items with fewer than
    ``min_words`` words, and null or empty texts never match.

    The benchmark is indexed in blocks of about ``block_bytes``, each of which costs one scan of the documents.
    No document is shuffled.
    """
    if not (0 <= max_edit_share < 0.5 and 0 < recall < 1 and min_words > 0):
        raise ValueError(
            "max_edit_share must be under 0.5, recall between 0 and 1, and min_words positive"
        )
    texts = keyed_texts(documents).withColumn("text", valid_utf8_text())
    block_leaks = [
        _search_block(
            texts, pa.array(ids, pa.int64()), ItemIndex(items, max_edit_share, recall)
        )
        for ids, items in _item_blocks(benchmark, min_words, block_bytes)
    ]
    return (
        union_all(block_leaks)
        if block_leaks
        else documents.sparkSession.createDataFrame([], LEAK_SCHEMA)
    )


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, leaked item count and minimum edit distance (or null)."""
    summary = leaks.groupBy(*ROW_KEY).agg(
        expr("count(DISTINCT struct(item_id)) AS n_items"),
        expr("min(distance) AS min_distance"),
    )
    keys = keyed_texts(documents).select(*ROW_KEY).alias("document")
    join_condition = expr(
        "document.doc_id <=> leak.doc_id AND document.text_hash = leak.text_hash"
    )
    return keys.join(summary.alias("leak"), join_condition, "left").selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "min_distance",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that appear in ``leaks`` and return the rest unchanged."""
    return join_findings(documents, leaks.select(*ROW_KEY).distinct(), "left_anti")
