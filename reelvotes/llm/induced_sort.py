"""External-memory suffix array construction (SA-IS) for one shard. All arrays that scale with the shard spill to disk.

Implements Nong, Zhang and Chan (DCC 2009), and induces the longest common prefix (LCP) array as in Bingmann, Fischer
and Osipov (ALENEX 2013). A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise.
An *LMS* suffix (a seed) is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, a forward
scan through a priority queue sorts the L-type suffixes and a backward scan sorts the S-type ones. The LMS suffixes
are sorted by recursing on a reduced text of at most half the length.
"""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from reelvotes.llm.batches import run_starts

EMPTY = -1


@dataclass(frozen=True)
class SpillStorage:
    """Per-task spill storage. Arrays over ``block`` elements are memory-mapped in ``folder`` and processed in blocks."""

    folder: str | None = None
    block: int = 1 << 16

    def zeros(self, size: int, dtype: np.dtype = np.int64) -> np.ndarray:
        """Allocate a zeroed array. Any backing file is unnamed, so it is freed with the array, even if the task is killed."""
        if size <= self.block:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> Iterator[slice]:
        """Yield consecutive block-sized slices covering ``size`` elements."""
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, cap: int | np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of distinct suffixes by direct comparison, up to ``cap``."""
    cap = np.broadcast_to(cap, left.shape)
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(cap > 0)
    width = 4
    while len(active):
        offsets = lcp[active] + np.arange(width)[:, None]
        equal = text.take(left[active] + offsets, mode="clip") == text.take(
            right[active] + offsets, mode="clip"
        )
        matched = np.logical_and.accumulate(equal).sum(axis=0)
        lcp[active] += matched
        active = active[(matched == width) & (lcp[active] < cap[active])]
        width = min(2 * width, 64)
    return np.minimum(lcp, cap)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` in each non-empty range, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


class SuffixQueue:
    """A disk-backed priority queue of (suffix, LCP with the previous suffix) for one induction scan.

    A suffix's priority is its bucket: twice its first symbol, plus one if it is S-type, reversed in the backward
    scan. Equal priorities pop in FIFO order. Each bucket owns a contiguous range of the ``suffixes`` and ``lcp``
    arrays, so popped entries stay in place as the sorted output. Odd buckets are prefilled and the scan induces
    the even ones. A ``cap`` of 0 disables LCP computation.
    """

    def __init__(
        self,
        level: "Level",
        suffixes: np.ndarray,
        lcp: np.ndarray,
        cap: int,
        backward: bool,
    ) -> None:
        self._level = level
        self._cap = cap
        self._backward = backward
        self._suffixes, self._common = (
            (suffixes[::-1], lcp[::-1]) if backward else (suffixes, lcp)
        )
        self._bounds, self._tails, self._last_source = (
            level.scratch.zeros(len(level.bounds)) for _ in range(3)
        )
        for block in level.scratch.blocks(len(level.bounds)):
            bounds = (
                len(suffixes) - level.bounds[::-1][block]
                if backward
                else level.bounds[block]
            )
            self._bounds[block] = self._tails[block] = bounds
        # For each length, the last slot seen with an LCP of at most that length. Later range minima need only this.
        self._last_within = np.full(cap + 1, -1)

    def push(self, suffixes: np.ndarray, lcp: np.ndarray) -> None:
        """Enqueue suffixes with known LCP values."""
        buckets, order = self._by_bucket(
            self._buckets(suffixes), np.arange(len(suffixes))
        )
        slots = self._claim(buckets, run_starts(buckets))
        self._suffixes[slots], self._common[slots] = suffixes[order], lcp[order]

    def sweep(self) -> None:
        """Drain the queue block by block, pushing each suffix's text predecessor if it belongs in an even bucket."""
        size, head = len(self._suffixes), 0
        # The smaller a block is relative to the array, the fewer suffixes it induces into itself.
        step = min(max(size // 32, 1024), self._level.scratch.block)
        while head < size:
            bucket, end_bucket = (
                np.searchsorted(self._bounds, [head, head + step], "right") - 1
            )
            if bucket == end_bucket:
                end = (
                    head + step if bucket % 2 else min(head + step, self._tails[bucket])
                )
            else:
                end = self._bounds[end_bucket]
                self._induce_within(head, end, end_bucket)
            if self._cap:
                self._mend_seams(head, end, bucket, end_bucket)
            self._induce_beyond(head, end, end_bucket)
            head = end

    def _buckets(self, suffixes: np.ndarray) -> np.ndarray:
        buckets = self._level.buckets.take(suffixes).astype(np.int64)
        return len(self._bounds) - 2 - buckets if self._backward else buckets

    def _by_bucket(
        self, buckets: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = self._level.scratch.block.bit_length()
        packed = np.sort(buckets << bits | indices)
        return packed >> bits, packed & (1 << bits) - 1

    def _claim(self, buckets: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
        """Reserve the next free slots of sorted ``buckets``, whose runs start at ``run_offsets``."""
        counts = np.diff(run_offsets, append=len(buckets))
        tails = self._tails[buckets[run_offsets]]
        self._tails[buckets[run_offsets]] = tails + counts
        return np.repeat(tails - run_offsets, counts) + np.arange(len(buckets))

    def _read_common(self, slots: np.ndarray) -> None:
        previous = self._suffixes[slots - 1]
        suffixes = self._suffixes[slots]
        self._common[slots] = _common_prefix_lengths(
            self._level.text, previous, suffixes, self._cap
        )

    def _induce_beyond(self, head: int, end: int, end_bucket: int) -> None:
        """Push the suffixes that a block induces into slots past its end.

        The LCP of two consecutive suffixes in a bucket is one more than the LCP of the two that induced them,
        which is the minimum of the LCP values popped between those two.
        """
        popped = head + np.flatnonzero(self._suffixes[head:end] != EMPTY)
        predecessors = self._suffixes[popped] - 1
        buckets = self._buckets(predecessors)
        sources = np.flatnonzero(
            (predecessors >= 0) & (buckets & 1 == 0) & (buckets >= end_bucket)
        )
        buckets, sources = self._by_bucket(buckets[sources], sources)
        run_offsets = run_starts(buckets)
        slots = self._claim(buckets, run_offsets)
        self._suffixes[slots] = predecessors[sources]
        if not self._cap or not len(popped):
            return
        popped_lcp = self._common[popped]
        if len(sources):
            range_starts = np.roll(sources, 1) + 1
            run_buckets = buckets[run_offsets]
            range_starts[run_offsets] = 0
            lcp = (
                np.minimum(
                    _range_minima(popped_lcp, range_starts, sources + 1), self._cap - 1
                )
                + 1
            )
            carried_lcp = (
                np.searchsorted(
                    self._last_within, self._last_source[run_buckets], "right"
                )
                + 1
            )
            lcp[run_offsets] = np.minimum(lcp[run_offsets], carried_lcp) * (
                slots[run_offsets] > self._bounds[run_buckets]
            )
            self._common[slots] = lcp
            self._last_source[run_buckets] = popped[
                sources[np.roll(run_offsets, -1) - 1]
            ]
        reverse_cummin = np.minimum.accumulate(popped_lcp[::-1])[::-1]
        last = np.searchsorted(
            reverse_cummin, np.arange(self._cap + 1, dtype=popped_lcp.dtype), "right"
        )
        self._last_within = np.where(last > 0, popped[last - 1], self._last_within)

    def _induce_within(self, head: int, end: int, end_bucket: int) -> None:
        """Fill the slots a block induces within itself, directly or transitively, ordering them by pointer doubling."""
        slots = head + np.flatnonzero(self._suffixes[head:end] != EMPTY)
        rounds = [(self._suffixes[slots], slots, np.arange(len(slots)))]
        offset = 0
        while len(frontier := rounds[-1][0]):
            buckets = self._buckets(frontier - 1)
            sources = np.flatnonzero(
                (frontier > 0) & (buckets & 1 == 0) & (buckets < end_bucket)
            )
            rounds.append(
                (frontier[sources] - 1, self._tails[buckets[sources]], offset + sources)
            )
            offset += len(frontier)
        suffixes, rank, parent = map(np.concatenate, zip(*rounds))
        tied = induced = np.arange(len(slots), len(suffixes))
        while len(tied):
            tied = tied[np.lexsort((rank[parent[tied]], rank[tied]))]
            old_starts = run_starts(rank[tied])
            new_starts = run_starts(rank[tied], rank[parent[tied]])
            sizes = np.diff(new_starts, append=len(tied))
            rank[tied] += np.repeat(new_starts, sizes) - np.repeat(
                old_starts, np.diff(old_starts, append=len(tied))
            )
            parent[tied] = parent[parent[tied]]
            tied = tied[np.repeat(sizes > 1, sizes)]
        suffixes, slots = suffixes[induced], rank[induced]
        self._suffixes[slots] = suffixes
        if self._cap:
            self._common[slots] = 0
            self._read_common(slots[slots > self._bounds[self._buckets(suffixes)]])

    def _mend_seams(self, head: int, end: int, bucket: int, end_bucket: int) -> None:
        """Compute the LCP at the boundary of each symbol's even and odd buckets directly, since it cannot be induced."""
        bounds = self._bounds[bucket & ~1 : end_bucket + 3]
        starts = bounds[:-2:2]
        boundaries = bounds[1:-1:2]
        ends = bounds[2::2]
        boundaries = boundaries[
            (starts < boundaries)
            & (boundaries < ends)
            & (head <= boundaries)
            & (boundaries < end)
        ]
        self._read_common(boundaries[self._suffixes[boundaries] != EMPTY])


class Level:
    """One SA-IS recursion level: a text over an alphabet of ``n_symbols`` that ends in a unique 0 sentinel."""

    def __init__(self, text: np.ndarray, n_symbols: int, storage: SpillStorage) -> None:
        self.text, self.scratch = text, storage
        self._index_type = np.int32 if len(text) < 1 << 31 else np.int64
        self.buckets = storage.zeros(len(text), np.min_scalar_type(2 * n_symbols))
        self.buckets[-1] = 1
        for block in reversed(list(storage.blocks(len(text) - 1))):
            symbols = text[block].astype(np.int64)
            next_symbols = text[block.start + 1 : block.stop + 1]
            changes = np.flatnonzero(symbols != next_symbols)
            is_s_type = np.append(
                symbols[changes] < next_symbols[changes],
                self.buckets[block.stop] % 2 == 1,
            )
            self.buckets[block] = 2 * symbols + np.repeat(
                is_s_type, np.diff(changes, prepend=-1, append=len(symbols) - 1)
            )

        self.bounds = storage.zeros(2 * n_symbols + 1)
        lms = storage.zeros(len(text) // 2 + 1, self._index_type)
        n_lms = 0
        self._seed_numbers = storage.zeros(len(lms), self._index_type)
        for block in storage.blocks(len(text)):
            np.add.at(self.bounds[1:], self.buckets[block].astype(np.int64), 1)
            block_lms = self._seeds_among(np.arange(block.start, block.stop))
            lms[n_lms : n_lms + len(block_lms)] = block_lms
            self._seed_numbers[block_lms >> 1] = np.arange(
                n_lms, n_lms := n_lms + len(block_lms)
            )
        np.cumsum(self.bounds, out=self.bounds)
        self._seeds = lms[:n_lms]

    def sort(self, cap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the LCP array, with LCP values limited to ``cap``."""
        return self._induce(self._sorted_seeds(cap), cap)

    def _seeds_among(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes.compress(
            self.buckets.take(suffixes) & 1 > self.buckets.take(suffixes - 1) & 1
        )

    def _induce(
        self, lms_blocks: Iterable[tuple[np.ndarray, np.ndarray]], cap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        suffixes = self.scratch.zeros(len(self.text), self._index_type)
        lcp = self.scratch.zeros(len(self.text) + 1, np.min_scalar_type(cap))
        suffixes.fill(EMPTY)
        forward_queue = SuffixQueue(self, suffixes, lcp, cap, backward=False)
        for lms_block in lms_blocks:
            forward_queue.push(*lms_block)
        forward_queue.sweep()
        for block in self.scratch.blocks(len(suffixes)):
            np.putmask(suffixes[block], self.buckets.take(suffixes[block]) & 1, EMPTY)
        suffixes[0] = len(suffixes) - 1
        SuffixQueue(self, suffixes, lcp, cap, backward=True).sweep()
        return suffixes, lcp[:-1]

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks, induced from unsorted LMS suffixes."""
        unsorted_lms = (
            self._seeds[block] for block in self.scratch.blocks(len(self._seeds))
        )
        suffixes, _ = self._induce(
            ((lms, np.zeros_like(lms)) for lms in unsorted_lms), cap=0
        )
        ranks = self.scratch.zeros(len(self._seeds), self._index_type)
        rank = 0
        previous = suffixes[0]
        for block in self.scratch.blocks(len(suffixes) - 1):
            if len(lms := self._seeds_among(suffixes[1:][block])):
                lms_indices = self._seed_numbers[lms >> 1]
                lengths = self._seeds[lms_indices + 1] - lms + 1
                differs = (
                    _common_prefix_lengths(
                        self.buckets, np.append(previous, lms[:-1]), lms, lengths
                    )
                    < lengths
                )
                ranks[lms_indices] = rank + np.cumsum(differs)
                rank = rank + int(differs.sum())
                previous = lms[-1]
        return ranks, rank + 1

    def _sorted_seeds(self, cap: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of sorted LMS suffixes with their LCPs: the matching LMS substrings plus a prefix of the next."""
        ranks, n_ranks = self._name_stretches()
        if n_ranks < len(ranks):
            order, reduced_lcp = Level(ranks, n_ranks, self.scratch).sort(
                (cap + 1) // 2
            )
        else:
            order = self.scratch.zeros(len(ranks), self._index_type)
            reduced_lcp = self.scratch.zeros(len(ranks), np.uint8)
            for block in self.scratch.blocks(len(ranks)):
                order[ranks[block]] = np.arange(block.start, block.stop)
        yield self._seeds[-1:], np.zeros(1, np.int64)
        for block in self.scratch.blocks(len(order) - 1):
            lms = self._seeds[order[1:][block]]
            previous = self._seeds[order[block]]
            base_lcp = np.minimum(
                self._seeds[order[1:][block] + reduced_lcp[1:][block]] - lms, cap
            )
            yield lms, base_lcp + _common_prefix_lengths(
                self.text, previous + base_lcp, lms + base_lcp, cap - base_lcp
            )
