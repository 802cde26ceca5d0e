"""L2-regularized regression on bag-of-terms features, using few passes over the data.

Convergence is slow when frequent terms are correlated: the words of one title, a title and its
category, or all levels and the intercept. One pass therefore builds a co-occurrence matrix of the
most frequent terms to precondition L-BFGS (Liu and Nocedal, 1989). Every other term is scaled by
its own count. Preconditioning affects only the number of passes, not the solution.
"""

import logging
import sys
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    explode,
    expr,
    sort_array,
)

from jobgauge.sources.scratch import materialize, short_lived_scratch

log = logging.getLogger(__name__)
# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size of the feature hashing space, which caps a model and its broadcast at 48 MB. Only indices in
# use are stored. Index NUM_FEATURES is reserved for the intercept and is present in every row.
NUM_FEATURES = 2**22
# Number of most frequent features in the co-occurrence matrix (8 MB).
COMMON_SLOTS = 1024
# A fit converges when the next step's expected decrease is below this fraction of the loss. If that
# takes more than MAX_PASSES, it raises instead of returning an unconverged model.
TOLERANCE = 1e-6
MAX_PASSES = 2000

_LBFGS_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class Loss:
    """A loss function and its derivatives.

    ``value`` and ``slope`` take a score and a label. ``best_constant`` (the optimal constant score)
    and ``curvature`` take the mean label.
    """

    value: Callable[[np.ndarray, np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_constant: Callable[[float], float]
    curvature: Callable[[float], float]


SQUARED_LOSS = Loss(
    value=lambda score, label: (score - label) ** 2 / 2,
    slope=lambda score, label: score - label,
    best_constant=lambda mean: mean,
    curvature=lambda mean: 1.0,
)
LOGISTIC_LOSS = Loss(
    value=lambda score, label: np.logaddexp(0, score) - label * score,
    slope=lambda score, label: (1 + np.tanh(score / 2)) / 2 - label,
    best_constant=lambda mean: (
        np.log(mean / (1 - mean)) if 0 < mean < 1 else (mean - 0.5) * np.inf
    ),
    curvature=lambda mean: mean * (1 - mean),
)


def term_feature_indices() -> Column:
    """Hash ``terms`` to sorted, distinct feature indices and append the intercept index."""
    hashed = expr(
        f"transform(coalesce(terms, array()), t -> int(pmod(xxhash64(t), {NUM_FEATURES})))"
    )
    return array_append(sort_array(array_distinct(hashed)), NUM_FEATURES)


def _sparse_coordinates(
    features: pa.ListArray, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's row index and position in the sorted ``vocab``, skipping unknowns."""
    indices = features.flatten().to_numpy()
    rows = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    cols = np.searchsorted(vocab[:-1], indices)
    is_known = vocab[cols] == indices
    return rows[is_known], cols[is_known]


@dataclass(frozen=True)
class TermModel:
    """Feature indices seen in training (``slots``), their ``weights`` and the ``passes`` used."""

    slots: np.ndarray
    weights: np.ndarray
    passes: int

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Add ``score``: the intercept plus the weights of a row's ``terms``, 0 for unseen ones."""
        broadcast_model = rows.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights)
        )

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            vocab, weights = broadcast_model.value
            row_indices, cols = _sparse_coordinates(features, vocab)
            return pa.array(
                np.bincount(row_indices, weights[cols], len(features)), pa.float64()
            )

        return rows.withColumn("score", score(term_feature_indices()))


def _aggregate_vector(
    examples: DataFrame, size: int, update: Callable[..., None], *args
) -> np.ndarray:
    """Aggregate ``examples`` into a vector in one pass using ``update(vector, batch, *args)``.

    Tasks emit only their nonzero entries, which are then shuffled and summed by index.
    """
    broadcast_args = examples.sparkSession.sparkContext.broadcast(args)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size)
        for batch in batches:
            update(vector, batch, *broadcast_args.value)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"cell": indices, "value": vector[indices]})

    partial_sums = examples.mapInArrow(aggregate_partition, "cell long, value double")
    indices, sums = partial_sums.groupBy("cell").sum("value").toArrow().columns
    broadcast_args.destroy()
    return np.bincount(indices.to_numpy(), sums.to_numpy(), size).astype(float)


def _add_cooccurrences(
    matrix: np.ndarray, batch: pa.RecordBatch, vocab: np.ndarray
) -> None:
    """Add co-occurrence counts of ``vocab`` features to a flattened matrix's upper triangle."""
    rows, cols = _sparse_coordinates(batch["slots"], vocab)
    counts = batch["count"].to_numpy()[rows]
    row_ends = np.cumsum(np.bincount(rows))[rows]
    first = second = np.arange(len(rows))
    while len(first):
        np.add.at(matrix, cols[first] * len(vocab) + cols[second], counts[first])
        has_next = second + 1 < row_ends[first]
        first = first[has_next]
        second = second[has_next] + 1


def _build_preconditioner(
    examples: DataFrame,
    vocab: np.ndarray,
    counts: np.ndarray,
    curvature: float,
    ridge: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies an approximate inverse of the initial Hessian.

    It uses the full block for the most frequent features and the diagonal for the rest.
    """
    frequent = np.sort(np.argsort(counts, kind="stable")[-COMMON_SLOTS:])
    hessian = _aggregate_vector(
        examples, len(frequent) ** 2, _add_cooccurrences, vocab[frequent]
    )
    hessian = curvature * hessian.reshape(len(frequent), -1) + np.diag(ridge[frequent])
    # Avoid ``inv``: OpenBLAS's threaded LU can deadlock after the fork that started the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(hessian, "U")
    diagonal = curvature * counts + ridge

    def precondition(vector: np.ndarray) -> np.ndarray:
        result = vector / diagonal
        result[frequent] = eigenvectors @ (
            vector[frequent] @ eigenvectors / eigenvalues
        )
        return result

    return precondition


def _lbfgs_step(
    gradient: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    """Compute the L-BFGS step from a ``history`` of (step, gradient change) pairs."""
    residual, alphas = -gradient, []
    for past_step, grad_delta in reversed(history):
        alphas.append(past_step @ residual / (past_step @ grad_delta))
        residual -= alphas[-1] * grad_delta
    step = precondition(residual)
    for past_step, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (past_step @ grad_delta)
        ) * past_step
    return step


def _minimize(
    objective: Callable, point: np.ndarray, precondition: Callable
) -> tuple[np.ndarray, int]:
    """Minimize a strictly convex function and return the solution and evaluation count."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    step = _lbfgs_step(gradient, history, precondition)
    for passes in range(1, MAX_PASSES + 1):
        expected_decrease = -gradient @ step
        if expected_decrease <= TOLERANCE * (1 + value):
            return point + step, passes
        new_value, new_gradient = objective(point + step)
        if new_value <= value - _SUFFICIENT_DECREASE * expected_decrease:
            history.append((step, new_gradient - gradient))
            point = point + step
            value = new_value
            gradient = new_gradient
            step = _lbfgs_step(gradient, history, precondition)
        else:
            step = step / 2
    raise RuntimeError(f"The regression did not converge in {MAX_PASSES} passes")


def _fit(examples: DataFrame, loss: Loss, penalty: float) -> TermModel:
    by_feature = examples.withColumn("slot", explode("slots")).groupBy("slot")
    totals = (
        by_feature.agg(F.sum("count"), expr("sum(count * label)"))
        .toArrow()
        .sort_by("slot")
    )
    if not len(totals):
        raise ValueError("A regression needs a row with a label")
    vocab, counts, label_sums = (column.to_numpy() for column in totals.columns)
    mean = label_sums[-1] / counts[-1]
    is_intercept = vocab == NUM_FEATURES
    initial_weights = np.where(is_intercept, loss.best_constant(mean), 0.0)
    if np.isinf(initial_weights[-1]):
        return TermModel(vocab, initial_weights, passes=1)
    ridge = np.where(is_intercept, 0.0, penalty)

    def add_gradient_and_loss(sums, batch, vocab, weights) -> None:
        rows, cols = _sparse_coordinates(batch["slots"], vocab)
        count = batch["count"].to_numpy()
        label = batch["label"].to_numpy()
        scores = np.bincount(rows, weights[cols], len(batch))
        np.add.at(sums, cols, (count * loss.slope(scores, label))[rows])
        sums[-1] += (count * loss.value(scores, label)).sum()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _aggregate_vector(
            examples, len(vocab) + 1, add_gradient_and_loss, vocab, weights
        )
        return sums[-1] + ridge @ weights**2 / 2, sums[:-1] + ridge * weights

    precondition = _build_preconditioner(
        examples, vocab, counts, loss.curvature(mean), ridge
    )
    weights, evaluations = _minimize(objective, initial_weights, precondition)
    return TermModel(vocab, weights, passes=2 + evaluations)


def fit_on_terms(training: DataFrame, loss: Loss, penalty: float) -> TermModel:
    """Fit a regression of ``label`` on each row's distinct ``terms``, skipping unlabeled rows.

    Minimizes the total ``loss`` plus a positive ``penalty`` times half the sum of squared weights,
    excluding the intercept. If a logistic fit sees only one class, its intercept is infinite.
    """
    # Merge rows with identical features, keeping the count and mean label. The optimum is the same.
    grouped = training.where("label IS NOT NULL").groupBy(
        term_feature_indices().alias("slots")
    )
    merged = grouped.agg(
        expr("double(count(*)) AS count"), expr("avg(double(label)) AS label")
    )
    with short_lived_scratch(training.sparkSession):
        model = _fit(materialize(merged.sortWithinPartitions("slots")), loss, penalty)
    log.info("Fitted %d weights in %d passes", len(model.weights), model.passes)
    return model
