"""Array expressions that Spark does not provide, composed from built-in functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's cumulative sums, or its inclusive scan under another associative ``combine``.

    Each pass doubles the range that an element covers, so the cost is O(n log n) rather than O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    # Wrapping in ``get`` makes the elements nullable, to match the result type of ``scan_step``.
    return bind_once(
        transform(values, lambda value: get(array(value, lit(None)), 0)), scan
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` (``start``, ``end``), which must be sorted by start."""

    def build_spans(starts: Column, max_ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True))
        )
        new_ends = F.filter(
            max_ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            new_starts,
            new_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def merge(bound_spans: Column) -> Column:
        max_ends = prefix_scan(bound_spans["end"], greatest)
        return bind_once(
            bound_spans["start"],
            lambda starts: bind_once(max_ends, lambda ends: build_spans(starts, ends)),
        )

    return bind_once(spans, merge)


def slices_outside_spans(data: Column, spans: Column, unit_bytes: int = 1) -> Column:
    """Return the slices of binary ``data`` before, between and after sorted, disjoint ``spans``.

    Span offsets are measured in units of ``unit_bytes`` bytes.
    """

    def slice_gaps(bound_data: Column, bound_spans: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return substring(
                bound_data, start * unit_bytes + 1, (end - start) * unit_bytes
            )

        starts = array_prepend(bound_spans["end"].cast("array<int>"), 0)
        ends = array_append(
            bound_spans["start"].cast("array<int>"),
            (length(bound_data) / unit_bytes).cast("int"),
        )
        return zip_with(starts, ends, slice_gap)

    return bind_once(
        data,
        lambda bound_data: bind_once(
            spans, lambda bound_spans: slice_gaps(bound_data, bound_spans)
        ),
    )
