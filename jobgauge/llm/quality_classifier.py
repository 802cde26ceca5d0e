"""Semi-supervised document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses a document's content, the other only its metadata and layout. In each round both
score every unlabelled document, and the confident predictions of one become pseudo-labels for the
other. Their probabilities, calibrated on the true labels, are finally combined into one score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, pmod, xxhash64

from jobgauge.llm.arrays import text_slices
from jobgauge.llm.documents import document_key
from jobgauge.llm.logistic import fit, log_odds, probability
from jobgauge.llm.quality_views import (
    PAGE_COLUMNS,
    content_view,
    page_view,
    view_matrix,
)
from jobgauge.operators.joins import lookup_join
from jobgauge.sources.scratch import (
    materialize,
    materialize_and_count,
    materialized,
    release,
)

# For each view, the view that supplies its pseudo-labels, and its ridge penalty.
_TEACHER_VIEWS = {"content": "page", "page": "content"}
_PENALTIES = {"content": 0.03, "page": 0.5}
_CALIBRATION_PENALTY = 0.1
_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Training uses at most ``max_labelled`` labelled documents.

    Each of the ``exchanges`` rounds allows ``pseudo_labels`` more examples, resampled from all
    unlabelled documents for which one view predicts either class with at least ``confidence``.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 1_500
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class _Model:
    """Per-view weights that give calibrated log-odds, and ensemble weights that combine them."""

    views: dict[str, np.ndarray]
    blend: np.ndarray


def _extract_features(docs: DataFrame) -> DataFrame:
    def add_content_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in text_slices(batch["text"], _BATCH_SIZE)
            ):
                yield chunk.drop_columns("text").append_column(
                    "content", content_view(chunk["text"])
                )

    key = document_key(*PAGE_COLUMNS).alias("key")
    pages = docs.select(key, "doc_id", page_view().alias("page"), "text")
    return pages.mapInArrow(
        add_content_features, pages.drop("text").schema.add("content", "binary")
    )


def _sample_examples(
    features: DataFrame, targets: DataFrame, size: int, seed: int
) -> pa.Table:
    """Return a seeded uniform sample of at most ``size`` rows of ``targets``, with features."""
    candidates, total = materialize_and_count(targets.dropDuplicates(["key"]))
    sample_key = pmod(xxhash64("key", lit(seed)), lit(2**48)) / 2**48
    sampled = (
        candidates.where(sample_key * total < 2 * size).orderBy(sample_key).limit(size)
    )
    examples = (
        features.drop("doc_id").join(broadcast(sampled), "key").dropDuplicates(["key"])
    )
    table = examples.withColumn("lot", sample_key).toArrow().sort_by("lot")
    release(candidates)
    return table


def _fit(
    labelled: pa.Table, pseudo_labelled: pa.Table | None, confidence: float
) -> _Model:
    """Fit both views and calibrate them (Platt, 1999) on held-out predictions for true labels."""
    labels = labelled["label"].to_numpy().astype(float)
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    view_weights, calibrated = {}, []
    for view, teacher in _TEACHER_VIEWS.items():
        features = view_matrix(labelled, view)
        targets = labels
        if pseudo_labelled is not None:
            p_teacher = pseudo_labelled[f"{teacher}_score"].to_numpy()
            p_student = pseudo_labelled[f"{view}_score"].to_numpy()
            # Skip pseudo-labels that this view confidently contradicts.
            agreement = np.where(p_teacher > 0.5, p_student, 1 - p_student)
            usable = (np.maximum(p_teacher, 1 - p_teacher) >= confidence) & (
                agreement > 1 - confidence
            )
            features = np.vstack(
                [features, view_matrix(pseudo_labelled.filter(usable), view)]
            )
            targets = np.append(labels, p_teacher[usable] > 0.5)
        weights, held_out_logits = fit(features, targets, _PENALTIES[view])
        (slope, intercept), _ = fit(
            held_out_logits[: len(labels), None], smoothed_labels, _CALIBRATION_PENALTY
        )
        view_weights[view] = np.append(
            slope * weights[:-1], slope * weights[-1] + intercept
        )
        calibrated.append(slope * held_out_logits[: len(labels)] + intercept)
    return _Model(
        view_weights,
        fit(np.column_stack(calibrated), smoothed_labels, _CALIBRATION_PENALTY)[0],
    )


def _score(features: DataFrame, model: _Model) -> DataFrame:
    score_columns = [*(f"{view}_score" for view in model.views), "score"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [
                log_odds(view_matrix(batch, view), weights)
                for view, weights in model.views.items()
            ]
            logits.append(log_odds(np.column_stack(logits), model.blend))
            scores = dict(zip(score_columns, map(probability, logits)))
            yield pa.record_batch(
                {"key": batch["key"], "doc_id": batch["doc_id"], **scores}
            )

    fields = [
        features.select("key", "doc_id").schema.toDDL(),
        *(f"{name} double" for name in score_columns),
    ]
    return features.mapInArrow(score_batches, ", ".join(fields))


@materialized
def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    plan: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``page_score``, ``score`` and ``kept`` for each row.

    ``labels`` has ``doc_id`` and the column ``label_col``, 1 for good and 0 for bad. The scores are
    probabilities of class 1, and a document is kept if ``score`` is at least 0.5. Null, conflicting
    and unmatched labels are ignored; without any valid labels, all scores are 0.5.

    Null text is treated as empty and null metadata as a separate category. Text is never truncated.
    Duplicate rows are each scored, but count as one example. Empty input gives an empty result.
    """
    features = materialize(_extract_features(docs))
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("given"))
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .where("label = highest AND label IN (0, 1)")
    )
    ground_truth = lookup_join(
        features.select("key", "doc_id"), materialize(valid_labels), "doc_id"
    )
    ground_truth = materialize(ground_truth.select("key", "label"))
    labelled = _sample_examples(features, ground_truth, plan.max_labelled, plan.seed)

    model = _fit(labelled, None, plan.confidence)
    uncertainties = [
        least(f"{view}_score", 1 - col(f"{view}_score")) for view in _TEACHER_VIEWS
    ]
    for iteration in range(1, plan.exchanges + 1):
        confident = _score(features, model).where(
            least(*uncertainties) <= 1 - plan.confidence
        )
        unlabelled = confident.drop("doc_id").join(ground_truth, "key", "left_anti")
        sample_size = iteration * plan.pseudo_labels
        pseudo_labelled = _sample_examples(
            features, unlabelled, sample_size, plan.seed + iteration
        )
        model = _fit(labelled, pseudo_labelled, plan.confidence)
    return _score(features, model).drop("key").withColumn("kept", col("score") >= 0.5)
