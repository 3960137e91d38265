"""Finding and redacting personal data: boosted trees choose among candidate spans. Built-in functions only."""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    desc,
    encode,
    explode_outer,
    expr,
    get,
    greatest,
    lead,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelvotes.llm.corpus import materialize_and_free_shuffle, valid_utf8_text
from reelvotes.llm.expressions import (
    slices_outside_spans,
    bind_once,
    merge_spans,
    prefix_scan,
)
from reelvotes.llm.pii_candidates import PII_KINDS, candidate_spans


@dataclass(frozen=True)
class PiiDetector:
    """The trees as a SQL sum over ``candidate.features``, and the sum from which each kind is redacted."""

    margin_sql: str
    thresholds: Mapping[str, float]


def _model_to_sql(model: GBTClassificationModel) -> str:
    def node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if split := re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line):
            return f"if(candidate.features[{split[1]}] <= {split[2]}D, {node(lines)}, {node(lines)})"
        return (
            node(lines)
            if line.startswith("Else")
            else f"{line.removeprefix('Predict: ')}D"
        )

    trees = (node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees)
    return " + ".join(
        f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )


def _calibrate_thresholds(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """For each kind, the cut between two margins that costs least. A kind that no cut helps gets none."""
    gains = scored.groupBy("kind", "margin").agg(
        expr(f"sum(if(label = 1, {miss_cost}D, -1)) AS gain")
    )
    falling = Window.partitionBy("kind").orderBy(desc("margin"))
    halfway = (col("margin") + coalesce(lead("margin").over(falling), "margin")) / 2
    cuts = gains.select(
        "kind", F.sum("gain").over(falling).alias("gain"), halfway.alias("threshold")
    ).filter("gain > 0")
    return dict(
        cuts.groupBy("kind")
        .agg(expr("max(struct(gain, threshold)).threshold"))
        .collect()
    )


def fit_detector(
    annotated: DataFrame, num_trees: int = 16, miss_cost: float = 2.0
) -> PiiDetector:
    """Learn from texts whose personal data is listed in ``spans`` (``kind``, ``start``, ``end``).

    A candidate is right if it covers a span of its kind. Three quarters of the texts grow the trees. The
    rest set the thresholds, with a missed span costing ``miss_cost`` times as much as a needless redaction.
    Without candidates to learn from, the detector adds nothing to the confirmed spans.
    """
    is_right = "exists(spans, s -> s.kind = candidate.kind AND candidate.start <= s.start AND s.end <= candidate.end)"
    candidates = annotated.select(
        "text",
        "spans",
        explode_outer(candidate_spans(valid_utf8_text())).alias("candidate"),
    )
    held_out = "pmod(xxhash64(text), 4) = 0 AS held_out"
    labelled = materialize_and_free_shuffle(
        candidates.selectExpr(
            "candidate", f"int({is_right} <=> true) AS label", held_out
        )
    )
    examples = labelled.filter("NOT candidate.confirmed")
    training = examples.filter("NOT held_out").select(
        "label", array_to_vector("candidate.features").alias("features")
    )
    if training.isEmpty():
        return PiiDetector("0D", {})
    booster = GBTClassifier(
        maxIter=num_trees, maxDepth=5, stepSize=0.4, minInstancesPerNode=3, seed=0
    )
    margin = _model_to_sql(booster.fit(training))
    scored = examples.filter("held_out").selectExpr(
        "candidate.kind",
        "label",
        f"transform(array(candidate), candidate -> {margin})[0] AS margin",
    )
    return PiiDetector(margin, _calibrate_thresholds(scored, miss_cost))


def _select_spans(scored: Column, thresholds: Mapping[str, float]) -> Column:
    """The confirmed candidates, and those above their threshold that lie within no other chosen one."""
    kinds = lit(list(PII_KINDS))
    least_margin = map_from_arrays(
        kinds, lit([thresholds.get(kind, float("inf")) for kind in PII_KINDS])
    )

    def sorted_by(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
        return sort_array(
            transform(spans, lambda span: struct(*key(span), span.alias("span")))
        )["span"]

    def outermost(spans: Column) -> Column:
        def not_inside(reach: Column) -> Column:
            return F.filter(
                spans,
                lambda span, at: span["confirmed"]
                | (at == 0)
                | (span["end"] > get(reach, at - 1)),
            )

        return bind_once(prefix_scan(spans["end"], greatest), not_inside)

    chosen = F.filter(
        scored,
        lambda span: span["confirmed"] | (span["margin"] >= least_margin[span["kind"]]),
    )
    widest_first = sorted_by(
        chosen,
        lambda span: (span["start"], -span["end"], ~span["confirmed"], -span["margin"]),
    )
    return sorted_by(
        bind_once(widest_first, outermost),
        lambda span: (span["start"], array_position(kinds, span["kind"])),
    )


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end`` (code points, end exclusive), ``confirmed`` and ``margin``.

    Well-formed e-mail addresses, IPv4 addresses, card numbers that pass Luhn's check and international phone
    numbers are confirmed and always reported. The detector adds the doubtful rest. Spans may overlap, and are
    ordered by start and then as in :data:`KINDS`. A null or empty text has none. Nothing is shuffled.
    """
    place = "candidate.kind, candidate.start, candidate.end, candidate.confirmed"
    scored = expr(
        f"transform(spans, candidate -> struct({place}, {detector.margin_sql}))"
    )
    scored = scored.cast(
        "array<struct<kind: string, start: int, end: int, confirmed: boolean, margin: double>>"
    )
    proposed = documents.withColumn("spans", candidate_spans(valid_utf8_text()))
    return proposed.withColumn("spans", _select_spans(scored, detector.thresholds))


def redact(found: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Rewrite ``text`` with ``placeholder`` for each run of overlapping or touching ``spans``."""
    # Four bytes a code point make every place reachable at once. Decoding eats one leading byte-order mark.
    parts = slices_outside_spans(
        encode(valid_utf8_text(), "UTF-32"), merge_spans(col("spans")), unit_bytes=4
    )
    texts = transform(
        parts, lambda part: decode(concat(lit(b"\0\0\xfe\xff"), part), "UTF-32")
    )
    return found.withColumn(
        "text",
        when(size("spans") > 0, array_join(texts, placeholder)).otherwise(
            valid_utf8_text()
        ),
    )
