"""MaxScore (Turtle and Flood, 1995) on one shard, with upper bounds for term pairs.

MaxScore skips documents that appear only in posting lists whose upper bounds sum to less than the
score threshold. Summing per-term maxima assumes that a single document maximizes every term. A
pair's intersection list gives a tighter bound: if it is empty, the pair contributes no more than
its higher-scoring term. The intersection also serves as a posting list of its own when only
documents that contain both terms can reach the threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class ImpactList(NamedTuple):
    """Ascending document ``numbers`` and the ``impacts`` of a term or term pair.

    A term's list has one impact per document. A pair's list stores the flattened Pareto frontier:
    the impact pairs that no other document in the intersection dominates.
    """

    numbers: np.ndarray
    impacts: np.ndarray


def intersect(left: ImpactList, right: ImpactList) -> ImpactList:
    """Intersect two lists. The retained impacts include the joint maximum for any query weights."""
    doc_numbers, left_indices, right_indices = np.intersect1d(
        left.numbers, right.numbers, True, return_indices=True
    )
    impact_pairs = np.column_stack(
        [left.impacts[left_indices], right.impacts[right_indices]]
    ).astype(np.int64)
    impact_pairs = impact_pairs[np.lexsort((-impact_pairs[:, 1], -impact_pairs[:, 0]))]
    is_pareto_optimal = (
        np.diff(np.maximum.accumulate(impact_pairs[:, 1]), prepend=-1) > 0
    )
    return ImpactList(doc_numbers, impact_pairs[is_pareto_optimal].ravel())


class QueryTerm(NamedTuple):
    """A term's posting list, its query weight, and the upper bound on its weighted impact."""

    postings: ImpactList
    weight: int
    bound: int


class Clause(NamedTuple):
    """One or two query terms, with upper bounds on their score contribution.

    ``bound`` holds for all documents, ``bound_apart`` for those outside the intersection ``both``.
    """

    bound: int
    bound_apart: int
    terms: Sequence[QueryTerm]
    both: np.ndarray

    @classmethod
    def of(
        cls, terms: Sequence[QueryTerm], intersection: ImpactList | None
    ) -> "Clause":
        """Build a clause. ``intersection`` follows the order of ``terms``, or is None if empty."""
        max_term_bound = max(term.bound for term in terms)
        if intersection is None:
            return cls(
                max_term_bound, max_term_bound, terms, terms[0].postings.numbers[:0]
            )
        joint_scores = intersection.impacts.reshape(-1, 2) @ np.array(
            [term.weight for term in terms]
        )
        return cls(
            max(max_term_bound, int(joint_scores.max())),
            max_term_bound,
            terms,
            intersection.numbers,
        )

    def scores(self, doc_numbers: np.ndarray) -> np.ndarray:
        """Return this clause's score contribution for each given document."""
        total = np.zeros(len(doc_numbers), np.int64)
        for (term_docs, impacts), weight, _ in self.terms:
            indices = term_docs.searchsorted(doc_numbers)
            has_term = term_docs.take(indices, mode="clip") == doc_numbers
            total += impacts.take(indices, mode="clip") * has_term * np.int64(weight)
        return total


def find_candidates(clauses: Sequence[Clause], bar: int) -> np.ndarray:
    """Return the documents in the essential lists, which may reach the score threshold ``bar``.

    ``clauses`` must be sorted by ascending bound. A clause is non-essential if adding its bound
    keeps the non-essential total below the threshold. If only the pair's joint maximum prevents
    that, just the intersection stays essential.
    """
    essential_lists = [clauses[0].both[:0]]
    nonessential_bound = 0
    for clause in clauses:
        if nonessential_bound + clause.bound < bar:
            nonessential_bound += clause.bound
        elif nonessential_bound + clause.bound_apart < bar:
            nonessential_bound += clause.bound_apart
            essential_lists.append(clause.both)
        else:
            essential_lists += [term.postings.numbers for term in clause.terms]
    return np.unique(np.concatenate(essential_lists))


def _score_with_pruning(
    clauses: Sequence[Clause], doc_numbers: np.ndarray, bar: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score documents, highest-bound clause first, pruning each once it can't reach ``bar``."""
    scores = np.zeros(len(doc_numbers), np.int64)
    remaining_bound = sum(c.bound for c in clauses)
    for clause in reversed(clauses):
        if not len(doc_numbers):
            break
        scores += clause.scores(doc_numbers)
        remaining_bound -= clause.bound
        is_competitive = scores >= bar - remaining_bound
        doc_numbers = doc_numbers[is_competitive]
        scores = scores[is_competitive]
    return doc_numbers, scores


def _initial_threshold(clauses: Sequence[Clause], k: int) -> int:
    """Return a lower bound on the k-th best score, using the top terms' highest-impact documents."""
    seed_docs = clauses[0].both[:0]
    for doc_numbers, impacts in (
        term.postings for clause in clauses[::-1] for term in clause.terms
    ):
        seed_docs = np.union1d(seed_docs, doc_numbers[np.argsort(impacts)[-k:]])
        if len(seed_docs) >= 2 * k:
            break
    scores = np.sort(_score_with_pruning(clauses, seed_docs, 1)[1])
    return int(scores[-k]) if len(scores) >= k else 1


def top_documents(
    clauses: Sequence[Clause], k: int, bar: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numbers and positive scores of the top ``k`` documents, ties by ascending number.

    Documents scoring below ``bar``, the k-th best score from other shards, are excluded.
    """
    clauses = sorted(clauses, key=lambda clause: clause.bound)
    bar = bar or _initial_threshold(clauses, k)
    doc_numbers, scores = _score_with_pruning(
        clauses, find_candidates(clauses, bar), bar
    )
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return doc_numbers[top_indices], scores[top_indices]
