"""Tests for the quality classifier: held-out accuracy, agreement with the Gaussian posterior, and edge cases."""

import numpy as np
import pytest

from reelvotes.llm import queries
from reelvotes.llm.corpus import read_table
from reelvotes.llm.quality_classifier import (
    Discriminant,
    fit_quality_model,
    score_quality,
)
from tests.compare import assert_same_rows, fetch_sql_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    predictions = dict(
        collect_rows(
            queries.quality_scores(spark, medium_dir)
            .filter("held_out")
            .select("doc_id", "predicted")
        )
    )
    labels = fetch_sql_rows(medium_dir, "SELECT doc_id, quality FROM labels")
    for label in (0, 1):
        is_correct = [
            predictions[doc_id] == label
            for doc_id, quality in labels
            if quality == label and doc_id in predictions
        ]
        assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = f"if({queries.HELD_OUT}, 1 - quality, quality) AS quality"
    read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        collect_rows(queries.quality_scores(spark, small_dir)),
    )


def test_fit_does_not_read_unlabeled_text(spark):
    text_expr = "if(id < 20, repeat('word ', id), raise_error('no label')) AS text"
    documents_df = spark.range(500).selectExpr("id AS doc_id", text_expr)
    model = fit_quality_model(
        documents_df,
        spark.range(20).selectExpr("id AS doc_id", "int(id >= 10) AS quality"),
    )
    assert model.means[0, 0] < model.means[1, 0]


def test_score_matches_gaussian_posterior_without_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(mean, scale, (size, 3))
        for mean, scale, size in ((0, 2, 50), (1, 0.7, 150))
    ]
    points = rng.normal(size=(20, 3))

    def compute_weighted_density(samples):
        covariance = np.cov(samples.T, bias=True)
        centered = points - samples.mean(axis=0)
        squared_mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            (len(samples) + 1)
            * np.exp(-squared_mahalanobis / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    design_matrices = [
        np.column_stack([np.ones(len(samples)), samples]) for samples in class_samples
    ]
    model = Discriminant.from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]), pooling=0, ridge=0
    )
    negative_density, positive_density = map(compute_weighted_density, class_samples)
    assert model.probability(points) == pytest.approx(
        positive_density / (negative_density + positive_density)
    )


@pytest.mark.parametrize(
    ("labels", "only_score"),
    [
        ([], 0.5),
        ([(20, 1), (21, 1), (1, None), (None, 0), (2, 7)], 0.75),
        ([(0, 0), (9, 0), (20, 1), (20, 1)], None),
    ],
)
def test_scores_are_valid_probabilities_with_edge_cases_and_few_labels(
    spark, labels, only_score
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 50)),
        (21, generate_text(1, 90_000)),
        (None, "x"),
        (22, "y"),
        (22, "y"),
    ]
    documents_df = create_documents_df(spark, rows)
    model = fit_quality_model(
        documents_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored_rows = collect_rows(
        score_quality(documents_df, model).select("doc_id", "score", "predicted")
    )
    assert [doc_id for doc_id, _, _ in scored_rows] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored_rows
    )
    assert only_score is None or all(
        score == pytest.approx(only_score) for _, score, _ in scored_rows
    )
