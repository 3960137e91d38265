"""Quality classifier using regularised quadratic discriminant analysis (Friedman, JASA 1989) on text statistics."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from reelvotes.llm.batches import (
    TextBatch,
    byte_lookup_table,
    list_array,
    counts_to_offsets,
    iter_text_batches,
)
from reelvotes.llm.corpus import (
    materialize_and_free_shuffle,
    split_by_ids,
    text_or_empty,
)
from reelvotes.llm.expressions import ASCII_WHITESPACE

BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": b"\n",
}
FEATURES = (
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_phrases",
    *BYTE_CLASSES,
)

# Cross-validation grid of (pooled covariance weight, diagonal weight) pairs.
SHRINKAGE_GRID = tuple(product((0.0, 0.2, 0.4, 0.6, 0.8), (0.01, 0.03, 0.1, 0.3)))
NUM_FOLDS = 3


def text_features(texts: TextBatch) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text.

    Counts get a log transform and ratios an arcsine square root transform, bringing them closer to the normal
    distribution the model assumes. Ratio denominators are smoothed with a few extra words or bytes so that a
    single unusual character does not dominate a very short text.
    """

    def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[offsets])

    def count_repeated_ngrams(n: int) -> np.ndarray:
        return np.maximum(
            n_words - n + 1 - [len(distinct) for distinct in words.shingles(n)], 0
        )

    words = texts.words(byte_lookup_table(ASCII_WHITESPACE.encode()))
    n_words = np.diff(words.offsets)
    n_bytes = np.diff(texts.offsets)
    word_counts = [
        sum_per_text(words.lengths <= 3, words.offsets),
        sum_per_text(words.lengths > 20, words.offsets),
    ]
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.offsets[1:-1])
        ]
    )
    ratios = [
        count / (n_words + 5)
        for count in (*word_counts, count_repeated_ngrams(1), count_repeated_ngrams(3))
    ]
    ratios += [
        histograms[:, list(byte_class)].sum(axis=1) / (n_bytes + 30)
        for byte_class in BYTE_CLASSES.values()
    ]
    mean_word_length = (sum_per_text(words.lengths, words.offsets) + 25) / (n_words + 5)
    return np.column_stack(
        [np.log1p(n_words), np.log(mean_word_length), *np.arcsin(np.sqrt(ratios))]
    )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, len(FEATURES))


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


@dataclass(frozen=True)
class Discriminant:
    """QDA parameters for labels 0 and 1: mean, inverse Cholesky factor of the covariance, and log density weight."""

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "Discriminant":
        """Fit the model from the per-label sums of the outer products of (1, features)."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        log_priors = np.log(counts + 1)
        if not counts.all():
            return cls(np.zeros_like(sums), np.zeros_like(products), log_priors)
        means = sums / counts[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        covariances = (1 - pooling) * scatters / counts[
            :, None, None
        ] + pooling * scatters.sum(axis=0) / counts.sum()
        variances = (
            products.sum(axis=0).diagonal() / counts.sum()
            - (sums.sum(axis=0) / counts.sum()) ** 2
        )
        cholesky_factors = np.linalg.cholesky(
            (1 - ridge) * covariances + ridge * np.diag(variances + 1e-4)
        )
        half_log_determinants = np.log(cholesky_factors.diagonal(axis1=1, axis2=2)).sum(
            axis=1
        )
        return cls(
            means, np.linalg.inv(cholesky_factors), log_priors - half_log_determinants
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, from the difference of the two Mahalanobis log densities."""
        whitened = (features - self.means[:, None, :]) @ self.whiteners.transpose(
            0, 2, 1
        )
        log_density_0, log_density_1 = self.log_weights[:, None] - 0.5 * np.square(
            whitened
        ).sum(axis=2)
        return np.exp(-np.logaddexp(0, log_density_0 - log_density_1))


def _fold_moments(examples: DataFrame) -> np.ndarray:
    """Compute the moments for each fold and label by aggregating per-partition partial sums."""
    shape = (NUM_FOLDS, 2, len(FEATURES) + 1, len(FEATURES) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), _lists_to_matrix(batch["features"])]
            )
            for fold, label in np.ndindex(shape[:2]):
                group_rows = rows[
                    (batch["fold"].to_numpy() == fold)
                    & (batch["label"].to_numpy() == label)
                ]
                moments[fold, label] += group_rows.T @ group_rows
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    moments = np.zeros(shape)
    for cell, value in (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        moments.flat[cell] = value
    return moments


def _tune_shrinkage(examples: DataFrame, moments: np.ndarray) -> tuple[float, float]:
    """Select shrinkage parameters from :data:`SHRINKAGE_GRID` by cross-validation.

    Among those within one standard error of the minimum squared error, prefer the strongest pooling. The
    low-quality class has higher variance, so without pooling any out-of-distribution text would be assigned to it.
    """
    train_moments = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)
    ]
    trials = [
        [Discriminant.from_moments(train, *params) for train in train_moments]
        for params in SHRINKAGE_GRID
    ]

    def compute_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, fold in (
            (batch, fold) for batch in batches for fold in range(NUM_FOLDS)
        ):
            validation = batch.filter(batch["fold"].to_numpy() == fold)
            features, labels = (
                _lists_to_matrix(validation["features"]),
                validation["label"].to_numpy(),
            )
            squared_errors = [
                np.square(models[fold].probability(features) - labels).sum()
                for models in trials
            ]
            yield pa.record_batch(
                {"trial": np.arange(len(trials)), "error": squared_errors}
            )

    trial_errors = (
        examples.mapInArrow(compute_errors, "trial long, error double")
        .groupBy("trial")
        .sum("error")
        .collect()
    )
    cv_errors = dict.fromkeys(SHRINKAGE_GRID, 0.0) | {
        SHRINKAGE_GRID[trial]: round(error, 3) for trial, error in trial_errors
    }
    min_error = min(cv_errors.values())
    candidates = (
        params
        for params, error in cv_errors.items()
        if error <= min_error + math.sqrt(min_error + 1)
    )
    return min(candidates, key=lambda params: (-params[0], cv_errors[params]))


def _extract_features(text: Column) -> Column:
    @arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _matrix_to_lists(text_features(texts))
            for batch in batches
            for texts in iter_text_batches(batch)
        )

    return features(text)


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit the model on documents with a ``quality`` of 0 or 1 in ``labels``, using only text features.

    Other labels and null ids are ignored, and duplicate rows count once per occurrence. If either class is
    missing, the model predicts a constant score: (positive rows + 1) / (rows + 2). Unlabelled documents are
    filtered out during the scan, so feature extraction and the shuffle scale with the labels, not the corpus.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    labelled, _ = split_by_ids(documents, valid_labels)
    # Assign duplicate texts to the same fold to prevent leakage between training and validation.
    fold = pmod(xxhash64(text_or_empty()), lit(NUM_FOLDS)).alias("fold")
    featurized = labelled.select(
        "doc_id", fold, _extract_features(text_or_empty()).alias("features")
    )
    examples = materialize_and_free_shuffle(
        featurized.join(valid_labels, "doc_id").drop("doc_id")
    )
    moments = _fold_moments(examples)
    return Discriminant.from_moments(
        moments.sum(axis=0), *_tune_shrinkage(examples, moments)
    )


def score_quality(
    documents: DataFrame, model: Discriminant, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty text is scored as a text with zero words. Requires no shuffle.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.probability(text_features(texts)))
            for batch in batches
            for texts in iter_text_batches(batch)
        )

    scored = documents.withColumn("score", score(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
