"""Exact substring deduplication: remove every repeated passage from a corpus using sharded suffix arrays.

There is no global suffix array, so identical windows must land in the same shard. A window's *anchor* is its
minimizer, the smallest hash of the n-grams inside it. Identical windows share an anchor, as do most adjacent ones,
so each text is split into *segments* (runs of windows with the same anchor) that are partitioned by anchor.
Identical segments are shuffled once, with a count, and anchors with nothing left to compare are dropped. A skewed
anchor, with too many distinct segments for one task, is split again with longer n-grams to spread it across tasks.
"""

import math
import os
import tempfile
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    first,
    length,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from reelvotes.llm.batches import (
    SLICE_BYTES,
    TextBatch,
    expand_runs,
    rolling_hashes,
    run_starts,
    iter_text_batches,
)
from reelvotes.llm.corpus import (
    ROW_KEY,
    join_findings,
    keyed_texts,
    materialize_and_free_shuffle,
    text_or_empty,
)
from reelvotes.llm.expressions import slices_outside_spans, merge_spans
from reelvotes.llm.induced_sort import Level, SpillStorage
from reelvotes.operators.joins import lookup_join, union_all
from reelvotes.workspace import IterationCheckpointer

# N-gram lengths as fractions of the window, for the first pass and for later passes over skewed anchors.
ANCHOR_SHARES = (0.32, 0.88, 1.0)
SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
# In a shard's text, 0 is the end sentinel, 1 separates segments, and byte values start at 2.
SEPARATOR, FIRST_BYTE = 1, 2


def _anchor_runs(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each segment.

    A run in which the anchor's n-gram recurs may contain duplicate windows of its own. It is split in two so that
    its anchor occurs more than once and is not filtered out.
    """
    positions, anchors = [], []
    for offset in range(0, len(data) - window + 1, SLICE_BYTES):
        hashes = rolling_hashes(data[offset : offset + SLICE_BYTES + window - 1], gram)
        minima, covered = hashes, 1
        while step := min(covered, window - gram + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        changes = run_starts(minima)
        expiring = np.flatnonzero(hashes[: len(minima) - 1] == minima[:-1])
        starts = np.union1d(
            changes,
            expiring[run_starts(np.searchsorted(changes, expiring, "right"))] + 1,
        )
        positions.append(offset + starts)
        anchors.append(minima[starts])
    return np.concatenate(positions), np.concatenate(anchors).view(np.int64)


def _split_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in (
        (batch, texts)
        for batch in batches
        for texts in iter_text_batches(batch["data"])
    ):
        if len(texts.data) < window:
            continue
        anchor_starts, anchors = _anchor_runs(texts.data, window, gram)
        start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
        boundaries = np.unique(
            np.concatenate([anchor_starts, texts.offsets, start_limits])
        )
        # Periodic text keeps the same anchor indefinitely, so split long runs further.
        run_indices, chunk_indices = expand_runs(-(-np.diff(boundaries) // window))
        starts = boundaries[run_indices] + chunk_indices * window
        ends = np.minimum(starts + window, boundaries[run_indices + 1]) + window - 1
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        starts, ends, rows = (
            column[starts < start_limits[rows]] for column in (starts, ends, rows)
        )

        data = memoryview(texts.data)
        digests = [
            xxh3_64_intdigest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        source_columns = {
            name: batch[name].take(texts.first_row + rows)
            for name in (*ROW_KEY, "origin", "copies")
        }
        shift = source_columns["origin"].to_numpy() - texts.offsets[rows]
        yield pa.record_batch(
            source_columns
            | {"start": starts + shift, "end": ends + shift}
            | {"anchor": anchors[np.searchsorted(anchor_starts, starts, "right") - 1]}
            | {"digest": np.array(digests, np.uint64).view(np.int64)}
        )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's segments covered by windows that occur more than once in the shard."""
    storage = SpillStorage(os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
    with tempfile.TemporaryFile(dir=storage.folder) as spill_file:
        size, schema = 1, None
        for batch in batches:
            size += sum(
                len(texts.data) + len(texts)
                for texts in iter_text_batches(batch["data"])
            )
            schema = batch.schema
            spill_file.write(batch.serialize())
        if schema is None:
            return

        def read_spilled_batches() -> Iterator[tuple[pa.RecordBatch, TextBatch, slice]]:
            spill_file.seek(0)
            end = 0
            for message in pa.ipc.MessageReader.open_stream(
                pa.PythonFile(spill_file, "r")
            ):
                spilled_batch = pa.ipc.read_record_batch(message, schema)
                for texts in iter_text_batches(spilled_batch["data"]):
                    yield spilled_batch, texts, slice(
                        end, end := end + len(texts.data) + len(texts)
                    )

        text = storage.zeros(size, np.uint16)
        for _, texts, text_slice in read_spilled_batches():
            text[text_slice] = np.insert(
                texts.data.astype(np.uint16) + FIRST_BYTE, texts.offsets[1:], SEPARATOR
            )
        suffix_array, lcp = Level(text, FIRST_BYTE + 256, storage).sort(window)
        is_repeated = storage.zeros(size, bool)
        for block in storage.blocks(size):
            matches = block.start + np.flatnonzero(lcp[block] == window)
            is_repeated[suffix_array[matches]] = is_repeated[
                suffix_array[matches - 1]
            ] = True

        for batch, texts, text_slice in read_spilled_batches():
            offsets, starts = texts.offsets + np.arange(len(texts) + 1), np.flatnonzero(
                is_repeated[text_slice]
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            starts, rows = (
                column[starts + window < offsets[rows + 1]] for column in (starts, rows)
            )
            run_offsets = run_starts(starts - np.arange(len(starts)))
            source_rows = batch.drop_columns("data").take(
                texts.first_row + rows[run_offsets]
            )
            start = (
                starts[run_offsets]
                - offsets[rows[run_offsets]]
                + source_rows["origin"].to_numpy()
            )
            end = start + np.diff(run_offsets, append=len(starts)) + window - 1
            yield pa.record_batch(
                {name: source_rows[name] for name in ROW_KEY}
                | {"start": start, "end": end}
            )


def _segments_with_repeated_anchors(
    fragments: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the position, anchor and digest of each segment of ``fragments`` whose anchor occurs more than once."""
    schema = "doc_id long, text_hash long, origin long, copies long, start long, end long, anchor long, digest long"
    checkpointer = IterationCheckpointer()
    segments = materialize_and_free_shuffle(
        fragments.mapInArrow(
            partial(_split_segments, window=window, gram=gram), schema
        ),
        checkpointer.advance,
    )
    repeated_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return materialize_and_free_shuffle(
        lookup_join(segments, repeated_anchors, "anchor", how="left_semi"),
        checkpointer.advance,
    )


def _extract_segment_bytes(fragments: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract each segment's bytes from the fragment that contains it, returning the segments as new fragments."""
    segments_by_fragment = segments.groupBy(*ROW_KEY, "origin").agg(
        collect_list(struct("start", "end", "copies", "anchor", "n_variants")).alias(
            "wanted"
        )
    )
    join_condition = expr(
        "p.doc_id <=> w.doc_id AND p.text_hash = w.text_hash AND p.origin = w.origin"
    )
    joined = fragments.alias("p").join(segments_by_fragment.alias("w"), join_condition)
    exploded = joined.selectExpr(
        "w.doc_id", "w.text_hash", "w.origin", "data", "inline(wanted)"
    )
    data_expr = "substring(data, start - origin + 1, end - start) AS data"
    return exploded.selectExpr(
        *ROW_KEY, "start AS origin", "copies", data_expr, "anchor", "n_variants"
    )


def repeated_spans(
    documents: DataFrame, window: int, shard_bytes: int, max_variants: int
) -> DataFrame:
    """Return possibly overlapping byte spans (:data:`SPAN_SCHEMA`) that cover exactly the repeated windows."""
    fragments = keyed_texts(documents).selectExpr(
        *ROW_KEY, "0L AS origin", "1L AS copies", "binary(text) AS data"
    )
    spans = []
    for gram in sorted({math.ceil(window * fraction) for fraction in ANCHOR_SHARES}):
        segments = _segments_with_repeated_anchors(fragments, window, gram)
        location_aggs = [
            first(name).alias(name) for name in (*ROW_KEY, "origin", "start", "end")
        ]
        variants = materialize_and_free_shuffle(
            segments.groupBy("anchor", "digest").agg(
                F.sum("copies").alias("copies"), *location_aggs
            )
        )
        duplicates = variants.filter("copies > 1").select("anchor", "digest")
        spans.append(
            lookup_join(
                segments, duplicates, "anchor", "digest", how="left_semi"
            ).select(*ROW_KEY, "start", "end")
        )

        anchor_stats = variants.groupBy("anchor").agg(
            expr("count(*) AS n_variants"), expr("min(copies) AS fewest")
        )
        to_compare = lookup_join(
            variants, anchor_stats.filter("n_variants > 1 AND fewest = 1"), "anchor"
        )
        candidates = materialize_and_free_shuffle(
            _extract_segment_bytes(fragments, to_compare)
        )
        is_skewed = (col("n_variants") > max_variants) & lit(gram < window)
        bytes_by_skew = dict(
            candidates.groupBy(is_skewed).agg(F.sum(length("data"))).collect()
        )
        if False in bytes_by_skew:
            shards = candidates.filter(~is_skewed).repartition(
                math.ceil(bytes_by_skew[False] / shard_bytes), "anchor"
            )
            spans.append(
                materialize_and_free_shuffle(
                    shards.mapInArrow(
                        partial(_search_shard, window=window), SPAN_SCHEMA
                    )
                )
            )
        if True not in bytes_by_skew:
            break
        fragments = candidates.filter(is_skewed).select(fragments.columns)
    return union_all(spans)


def remove_repeats(
    documents: DataFrame,
    window: int = 400,
    shard_bytes: int = 4 << 20,
    max_variants: int = 1000,
) -> DataFrame:
    """Add ``removed_spans`` (``start``, ``end``: maximal runs of UTF-8 bytes) and ``kept``, the bytes outside them.

    A byte is removed if it lies in a substring of ``window`` bytes that also starts elsewhere in the input, in another
    row or the same one, overlapping or not. Every occurrence is removed, so a duplicate row of at least ``window``
    bytes is emptied. Matches never cross rows. ``kept`` is binary because a span may end inside a code point.
    A null or empty text yields an empty ``kept`` and no spans.

    Each task sorts about ``shard_bytes``, and an anchor with more than ``max_variants`` distinct segments is split
    again. Neither setting affects the result.
    """
    spans = repeated_spans(documents, window, shard_bytes, max_variants)
    merged = merge_spans(sort_array(collect_set(struct("start", "end"))))
    with_spans = join_findings(
        documents,
        materialize_and_free_shuffle(
            spans.groupBy(*ROW_KEY).agg(merged.alias("removed_spans"))
        ),
    )
    with_spans = with_spans.withColumn(
        "removed_spans", expr("nvl(removed_spans, array())")
    )
    kept_slices = slices_outside_spans(
        text_or_empty().cast("binary"), col("removed_spans")
    )
    return with_spans.withColumn(
        "kept", concat_ws("", kept_slices.cast("array<string>")).cast("binary")
    )
