"""Vectorized processing of Arrow text batches as flat NumPy arrays, avoiding Python loops over bytes or words."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that marks the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: index 0 and every index where any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every ``width``-byte window by combining hashes of power-of-two spans."""
    n_windows = max(len(data) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    covered = 0
    span_hashes = mix64(np.arange(1, 257, dtype=np.uint64)).take(data)
    for span in (1 << bit for bit in range(width.bit_length())):
        weight = np.uint64(pow(int(ODD_MULTIPLIER), span, 1 << 64))
        if width & span:
            hashes = hashes * weight + span_hashes[covered : covered + n_windows]
            covered += span
        if covered < width:
            span_hashes = span_hashes[:-span] * weight + span_hashes[span:]
    return hashes


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class WordBatch:
    """Word hashes and lengths for a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter, non-empty text yields one."""
        n_words = np.diff(self.offsets)
        counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        text_idx, position = expand_runs(counts)
        starts = self.offsets[text_idx] + position
        text_lengths = n_words[text_idx]
        hashes = np.zeros(len(starts), np.uint64)
        for step in range(width):
            hashes = hashes * ODD_MULTIPLIER + self.hashes.take(
                starts + step, mode="clip"
            ) * (step < text_lengths)
        hashes = mix64(hashes).view(np.int64)
        sorted_hashes = [
            np.sort(hashes[start:end])
            for start, end in pairwise(counts_to_offsets(counts).tolist())
        ]
        return [
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            for values in sorted_hashes
        ]


@dataclass(frozen=True)
class TextBatch:
    """The concatenated bytes of consecutive batch rows starting at ``first_row``, with each row's byte offset."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, is_separator: np.ndarray) -> WordBatch:
        """Split each text into words on separator bytes and compute a 64-bit hash of each word."""
        in_word = ~is_separator.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

        # Read each word in eight-byte chunks; the shift discards bytes past the end of the word.
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_runs(n_chunks)
        remaining = lengths[word_idx] - 8 * chunk_idx
        chunks = uint64_view[starts[word_idx] + 8 * chunk_idx] << (
            8 * np.maximum(8 - remaining, 0)
        ).astype(np.uint64)
        chunk_hashes = mix64(chunks + remaining.astype(np.uint64) * ODD_MULTIPLIER)
        return WordBatch(
            np.add.reduceat(chunk_hashes, counts_to_offsets(n_chunks)[:-1]),
            lengths,
            np.searchsorted(starts, self.offsets),
        )


def iter_text_batches(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Split a string or binary column with no nulls into batches of about ``max_bytes``, on row boundaries."""
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    for start, end in pairwise(
        [*run_starts(offsets[:-1] // max_bytes).tolist(), len(column)]
    ):
        yield TextBatch(
            start,
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
