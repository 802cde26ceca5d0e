"""Tests for the co-training quality classifier, evaluated on held-out labels."""

import numpy as np
import pytest

from jobgauge.llm import quality_classifier
from jobgauge.llm.documents import read_corpus_table
from jobgauge.llm.logistic import fit, log_odds, probability
from jobgauge.llm.quality_classifier import CoTrainingConfig, quality_scores
from jobgauge.llm.quality_views import view_matrix
from tests.llm.corpus import BLANK_ROWS, documents

SHORT_CO_TRAINING = CoTrainingConfig(exchanges=1)


def labelled(spark, *rows: tuple):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def reference_co_training_scores(
    views: list[np.ndarray], seed_labels: dict[int, int], exchanges: int
) -> np.ndarray:
    """Compute each row's content, page and blended scores with single-process co-training."""
    n_pos = sum(seed_labels.values())
    n_neg = len(seed_labels) - sum(seed_labels.values())
    soft_targets = np.array(
        [
            (n_pos + 1) / (n_pos + 2) if y else 1 / (n_neg + 2)
            for y in seed_labels.values()
        ]
    )
    scores = np.full((len(views[0]), 3), 0.5)
    for _ in range(exchanges + 1):
        held_out_logits, logits = [], []
        for view_idx, (features, penalty) in enumerate(zip(views, (0.03, 0.5))):
            train_labels = dict(seed_labels)
            for row, (student, teacher) in enumerate(
                scores[:, [view_idx, 1 - view_idx]]
            ):
                if (teacher >= 0.95 and student > 0.05) or (
                    teacher <= 0.05 and student < 0.95
                ):
                    train_labels.setdefault(row, round(teacher))
            targets = np.array(list(train_labels.values()), float)
            weights, loo_logits = fit(features[list(train_labels)], targets, penalty)
            slope, intercept = fit(
                loo_logits[: len(seed_labels), None], soft_targets, 0.1
            )[0]
            held_out_logits.append(slope * loo_logits[: len(seed_labels)] + intercept)
            logits.append(slope * log_odds(features, weights) + intercept)
        logits.append(
            log_odds(
                np.column_stack(logits),
                fit(np.column_stack(held_out_logits), soft_targets, 0.1)[0],
            )
        )
        scores = probability(np.column_stack(logits))
    return scores


def test_scores_match_single_process_reference(spark, sample_folder):
    docs, labels = (
        read_corpus_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    features = quality_classifier._extract_features(docs).toArrow().sort_by("doc_id")
    views = [view_matrix(features, view) for view in ("content", "page")]
    row_by_doc_id = {
        doc_id: row for row, doc_id in enumerate(features["doc_id"].to_pylist())
    }
    train_labels_df = labels.where("doc_id % 2 = 0")
    seed_labels = {
        row_by_doc_id[label.doc_id]: label.quality
        for label in train_labels_df.collect()
    }
    expected = reference_co_training_scores(views, seed_labels, exchanges=2)

    actual_df = quality_scores(
        docs, train_labels_df, plan=CoTrainingConfig(exchanges=2)
    ).orderBy("doc_id")
    assert np.array([row[1:4] for row in actual_df.collect()]) == pytest.approx(
        expected, abs=0.005
    )
    assert (
        np.abs(
            expected - reference_co_training_scores(views, seed_labels, exchanges=0)
        ).max()
        > 0.05
    )


def test_leave_one_out_scores_approximate_refitted_models():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 10))
    targets = (features[:, 0] + rng.normal(size=80) > 0).astype(float)
    refitted_logits = [
        log_odds(
            features[n], fit(np.delete(features, n, 0), np.delete(targets, n), 1)[0]
        )
        for n in range(80)
    ]
    assert fit(features, targets, 1)[1] == pytest.approx(refitted_logits, abs=0.15)


def test_few_labels_give_accurate_and_calibrated_scores(
    spark, sample_folder, monkeypatch
):
    train_sizes = []
    original_fit = quality_classifier._fit

    def spy_fit(labelled_rows, pseudo_labelled_rows, confidence):
        train_sizes.append(
            (len(labelled_rows), pseudo_labelled_rows and len(pseudo_labelled_rows))
        )
        return original_fit(labelled_rows, pseudo_labelled_rows, confidence)

    monkeypatch.setattr(quality_classifier, "_fit", spy_fit)
    docs, labels = (
        read_corpus_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    config = CoTrainingConfig(max_labelled=120, exchanges=2, pseudo_labels=200)
    scores = quality_scores(docs, labels.where("doc_id % 2 = 0"), plan=config)
    assert train_sizes == [(120, None), (120, 200), (120, 400)]
    assert scores.count() == docs.count()

    holdout = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert holdout.kept[holdout.quality == 1].mean() >= 0.98
    assert holdout.kept[holdout.quality == 0].mean() <= 0.1
    for column, max_brier_score in (
        ("score", 0.02),
        ("content_score", 0.03),
        ("page_score", 0.06),
    ):
        assert ((holdout[column] - holdout.quality) ** 2).mean() <= max_brier_score


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    rows = [(1, "word " * 200_000, "en", "a"), (2, "é"), (2, "é"), *BLANK_ROWS]
    labels = labelled(spark, (1, 0), (1, 1), (2, None), (None, 0), (77, 0))
    scores = quality_scores(
        documents(spark, rows), labels, plan=SHORT_CO_TRAINING
    ).collect()
    assert [row[1:] for row in scores] == [(0.5, 0.5, 0.5, True)] * len(rows)


def test_all_negative_labels_reject_every_document(spark):
    docs = documents(spark, [(1, "one"), (2, "two"), *BLANK_ROWS])
    scores = quality_scores(
        docs, labelled(spark, (1, 0), (9000, 0)), plan=SHORT_CO_TRAINING
    ).collect()
    assert all(0 < row.score < 0.5 and not row.kept for row in scores)


def test_empty_input_returns_no_scores(spark):
    assert (
        quality_scores(
            documents(spark, []), labelled(spark), plan=SHORT_CO_TRAINING
        ).collect()
        == []
    )
