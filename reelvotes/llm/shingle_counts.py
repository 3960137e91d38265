"""Count the sets containing each shingle, using packed arrays instead of one row per (set, shingle) pair.

Sets are stored in *blocks*. Each block pre-aggregates its shingle counts and hash-partitions them into *parts*.
Each part sums the counts and sends every block the totals for its shingles that occur more than once. A shingle
contributes one entry per block regardless of how many sets contain it, so frequent shingles do not cause skew.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelvotes.llm.batches import list_array, run_starts
from reelvotes.operators.joins import union_all

# Approximate number of shingles per block or part, and therefore in a task's memory at one time.
BLOCK_SHINGLES = 1 << 18
COUNTS_SCHEMA = "block long, shingles array<long>, counts array<long>"

# Takes a block's sets and three parallel arrays with one entry per shingle: set index, hash and frequency.
SummaryFn = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive rows with the same ``key``."""
    chunks = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch[key].to_numpy()).tolist(), len(batch)]
        )
    )
    for _, run in groupby(chunks, key=lambda chunk: chunk[key][0].as_py()):
        yield pa.Table.from_batches(list(run))


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _owners(table: pa.Table) -> np.ndarray:
    return np.repeat(
        np.arange(len(table)), pc.list_value_length(table["shingles"]).to_numpy()
    )


def _pack_counts(
    starts: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> dict[str, pa.ListArray]:
    offsets = np.append(starts, len(shingles))
    return {
        "shingles": list_array(offsets, shingles),
        "counts": list_array(offsets, counts),
    }


def _partition_counts(
    batches: Iterator[pa.RecordBatch], n_parts: int
) -> Iterator[pa.RecordBatch]:
    for sets in _runs(batches, "block"):
        shingles, counts = np.unique(
            _flatten_column(sets, "shingles"), return_counts=True
        )
        part_ids = shingles % n_parts
        order = np.argsort(part_ids.astype(np.min_scalar_type(n_parts)), kind="stable")
        starts = run_starts(part_ids[order])
        keys = {
            "part": part_ids[order[starts]],
            "block": np.full(len(starts), sets["block"][0].as_py()),
        }
        yield pa.record_batch(
            keys | _pack_counts(starts, shingles[order], counts[order])
        )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partial_counts in _runs(batches, "part"):
        shingles = _flatten_column(partial_counts, "shingles")
        _, inverse = np.unique(shingles, return_inverse=True)
        totals = np.bincount(inverse, _flatten_column(partial_counts, "counts")).astype(
            np.int64
        )[inverse]
        row_indices, shingles, totals = (
            column[totals > 1] for column in (_owners(partial_counts), shingles, totals)
        )
        starts = run_starts(row_indices)
        yield pa.record_batch(
            {"block": partial_counts["block"].to_numpy()[row_indices[starts]]}
            | _pack_counts(starts, shingles, totals)
        )


def _summarise_blocks(
    batches: Iterator[pa.RecordBatch], summarise: SummaryFn
) -> Iterator[pa.RecordBatch]:
    for rows in _runs(batches, "block"):
        sets = rows.filter(rows["counts"].is_null())
        global_counts = rows.filter(rows["counts"].is_valid())
        shingles = _flatten_column(sets, "shingles")
        indices = (
            pc.index_in(shingles, pa.array(_flatten_column(global_counts, "shingles")))
            .fill_null(-1)
            .to_numpy()
        )
        frequencies = np.append(_flatten_column(global_counts, "counts"), 1)[indices]
        set_metadata = sets.drop_columns(["block", "shingles", "counts"])
        yield from summarise(
            set_metadata, _owners(sets), shingles, frequencies
        ).to_batches()


def summarise_frequencies(
    sets: DataFrame, summarise: SummaryFn, schema: str
) -> DataFrame:
    """Apply ``summarise`` to each ``block`` of materialized ``sets`` with its ``shingles``' global frequencies."""
    n_parts = (sets.selectExpr("sum(n_listed)").first()[0] or 0) // BLOCK_SHINGLES + 1
    partition_fn = partial(_partition_counts, n_parts=n_parts)
    partial_counts = sets.select("block", "shingles").mapInArrow(
        partition_fn, f"part long, {COUNTS_SCHEMA}"
    )
    global_counts = (
        partial_counts.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_sum_counts, COUNTS_SCHEMA)
    )
    blocks = (
        union_all([sets.drop("n_listed"), global_counts])
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return blocks.mapInArrow(partial(_summarise_blocks, summarise=summarise), schema)
