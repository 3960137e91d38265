"""Build the distinct word-shingle sets that are near-duplicate candidates, with shingles ordered rarest first."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_128_hexdigest

from reelvotes.llm import shingle_counts
from reelvotes.llm.batches import (
    byte_lookup_table,
    list_array,
    counts_to_offsets,
    mix64,
    iter_text_batches,
)
from reelvotes.llm.corpus import (
    ROW_KEY,
    join_findings,
    keyed_texts,
    materialize_and_free_shuffle,
    text_or_empty,
)
from reelvotes.llm.expressions import ASCII_WHITESPACE
from reelvotes.workspace import IterationCheckpointer

SIGNATURES_PER_SET = 4


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, share: float, block_size: int
) -> Iterator[pa.RecordBatch]:
    is_space = byte_lookup_table(ASCII_WHITESPACE.encode())
    max_hash = min(int(share * 2**64) - 2**63, 2**63 - 1)
    first_block = TaskContext.get().partitionId() << 32
    running_offset = 0
    for batch in batches:
        for texts in iter_text_batches(pc.ascii_lower(batch["text"])):
            sets = texts.words(is_space).shingles(width)
            sampled = [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in sets
            ]
            columns = {
                name: batch[name].slice(texts.first_row, len(texts))
                for name in batch.schema.names
                if name != "text"
            }
            offsets = counts_to_offsets([len(shingles) for shingles in sampled])
            yield pa.record_batch(
                columns
                | {
                    "size": [len(shingles) for shingles in sets],
                    "digest": list(map(xxh3_128_hexdigest, sets)),
                }
                | {
                    "block": first_block
                    + (running_offset + offsets[:-1]) // block_size,
                    "n_listed": np.diff(offsets),
                }
                | {"shingles": list_array(offsets, np.concatenate(sampled))}
            )
            running_offset += offsets[-1] + len(texts)


def _with_shingles(df: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with the ``size`` and ``digest`` of its shingle set and a sample of its ``shingles``.

    The sample holds the ``n_listed`` shingles in the lowest ``share`` of the hash range. Adjacent rows are grouped
    under a ``block`` id.
    """
    added_fields = (
        "size long, digest string, block long, n_listed long, shingles array<long>"
    )
    shingle_fn = partial(
        _shingle_batches,
        width=width,
        share=share,
        block_size=shingle_counts.BLOCK_SHINGLES,
    )
    return df.mapInArrow(
        shingle_fn, f"{df.drop('text').schema.toDDL()}, {added_fields}"
    )


def _count_exclusive_shingles(
    sets: pa.Table, owners: np.ndarray, shingles: np.ndarray, frequencies: np.ndarray
) -> pa.Table:
    return sets.append_column(
        "n_private",
        pa.array(np.bincount(owners[frequencies == 1], minlength=len(sets))),
    )


def _signatures(
    shingles: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    def min_hash(seed: np.uint64) -> np.ndarray:
        return np.minimum.reduceat(mix64(shingles.view(np.uint64) ^ seed), offsets[:-1])

    seeds = mix64(np.arange(2 * SIGNATURES_PER_SET, dtype=np.uint64)).reshape(-1, 2)
    bands = [
        mix64(min_hash(seed_a))
        + min_hash(seed_b)
        + (np.log2(sizes) + band / SIGNATURES_PER_SET).astype(np.uint64)
        for band, (seed_a, seed_b) in enumerate(seeds)
    ]
    return list_array(
        np.arange(len(offsets)) * SIGNATURES_PER_SET,
        np.column_stack(bands).ravel().view(np.int64),
    )


def _rank_shared_shingles(
    sets: pa.Table,
    owners: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
) -> pa.Table:
    n_shared = np.bincount(owners[frequencies > 1], minlength=len(sets))
    is_candidate = 100 * n_shared >= percent * sets["size"].to_numpy()
    shared_indices = np.flatnonzero((frequencies > 1) & is_candidate[owners])
    # The sort is stable, so shingles with equal frequency stay in hash order.
    order = shared_indices[
        np.lexsort((frequencies[shared_indices], owners[shared_indices]))
    ]
    shingles = shingles[order]
    frequencies = frequencies[order]
    sizes = sets["size"].to_numpy()[is_candidate]
    offsets = counts_to_offsets(n_shared[is_candidate])
    min_overlap = -(-2 * percent * sizes // (100 + percent))
    last_prefix_index = offsets[1:] - min_overlap
    return pa.table(
        {
            "set_id": sets["set_id"].to_numpy()[is_candidate],
            "size": sizes,
            "signatures": _signatures(shingles, offsets, sizes),
            "shared": list_array(offsets, shingles),
            "crowd": np.where(
                last_prefix_index >= offsets[:-1],
                frequencies[np.maximum(last_prefix_index, 0)],
                0,
            ),
        }
    )


def profile_documents(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's key, shingle set ``size`` and ``digest``, and an ``alone`` flag if it cannot match.

    A set has no near-duplicate if over ``100 - percent`` percent of its shingles occur nowhere else. Counting a single
    hash range across all documents proves this for most of a corpus, at a third of the cost of counting every shingle.
    """
    checkpointer = IterationCheckpointer()
    shingled = materialize_and_free_shuffle(
        _with_shingles(keyed_texts(documents), width, 1.6 * (100 - percent) / 100),
        checkpointer.advance,
    )
    schema = "doc_id long, text_hash long, size long, digest string, n_private long"
    profiles = shingle_counts.summarise_frequencies(
        shingled, _count_exclusive_shingles, schema
    )
    no_match_expr = f"100 * n_private > {100 - percent} * size OR size = 0 AS alone"
    return materialize_and_free_shuffle(
        profiles.selectExpr(*ROW_KEY, "size", "digest", no_match_expr),
        checkpointer.advance,
    )


def distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate sets, returning ``set_id``, ``digest``, ``size``, ``copies``, ``alone`` and the first document key."""
    grouped = profiles.groupBy("digest", "size").agg(
        expr("count(*) AS copies"),
        expr("max(alone) AS alone"),
        expr("min(struct(doc_id IS NULL, doc_id, text_hash)) AS first"),
    )
    set_id_expr = "monotonically_increasing_id() AS set_id"
    return materialize_and_free_shuffle(
        grouped.selectExpr(
            set_id_expr,
            "digest",
            "size",
            "copies",
            "alone",
            "first.doc_id",
            "first.text_hash",
        )
    )


def ranked_sets(
    documents: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ``set_id`` and ``size`` of each candidate set, and the shingles ``shared`` with other sets.

    Shingles follow one global order, rarest first. Very similar sets are likely to match on at least one of their
    LSH ``signatures``, each built from two MinHash values and a size bucket. ``crowd`` is the frequency of the last
    shingle in the prefix-filter prefix for a match of equal size: the number of candidates no filter can prune.
    """
    candidates = sets.filter("NOT alone").select(*ROW_KEY, "set_id")
    texts = join_findings(
        documents.select("doc_id", "text"), candidates, "inner"
    ).select("set_id", text_or_empty().alias("text"))
    checkpointer = IterationCheckpointer()
    shingled = materialize_and_free_shuffle(
        _with_shingles(texts, width).drop("digest"), checkpointer.advance
    )
    schema = (
        "set_id long, size long, signatures array<long>, shared array<long>, crowd long"
    )
    ranked = shingle_counts.summarise_frequencies(
        shingled, partial(_rank_shared_shingles, percent=percent), schema
    )
    # Duplicate corpus rows (same id and text) produce the same set more than once.
    return materialize_and_free_shuffle(
        ranked.dropDuplicates(["set_id"]), checkpointer.advance
    )
