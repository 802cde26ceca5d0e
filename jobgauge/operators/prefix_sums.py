"""Prefix sums over a sparse multidimensional grid, for data that fits in one task.

A dense prefix-sum table has an entry for every combination of coordinates. Here only the last
axis uses a plain cumulative sum. The others are split into blocks of 1, 2, 4, ... coordinates, and
each prefix needs one block per set bit (Fenwick, 1994), so the cost scales with the number of
points and query corners, not with their product or the size of the grid.
"""

import sys
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(table: pa.Table, names: list[str]) -> np.ndarray:
    """Stack the named integer columns into a matrix, filling nulls with 0."""
    return np.column_stack(
        [table[name].cast("int64").fill_null(0).to_numpy() for name in names]
    )


def _prefix_sums_on_ranks(
    point_groups: np.ndarray,
    points: np.ndarray,
    values: np.ndarray,
    corner_groups: np.ndarray,
    corners: np.ndarray,
) -> np.ndarray:
    """Compute ``prefix_sums`` on ranks, recursively encoding first-axis blocks in the group ids."""
    ranks, bounds = points[:, 0], corners[:, 0]
    stride = max(ranks.max(initial=0), bounds.max(initial=0)) + 1
    point_groups = point_groups * stride
    corner_groups = corner_groups * stride
    if points.shape[1] == 1:
        order = np.argsort(point_groups + ranks)
        keys = (point_groups + ranks)[order]
        cumsum = np.zeros((len(order) + 1, values.shape[1]), np.int64)
        np.cumsum(values[order], axis=0, out=cumsum[1:])
        return (
            cumsum[keys.searchsorted(corner_groups + bounds)]
            - cumsum[keys.searchsorted(corner_groups)]
        )

    sums = np.zeros((len(corners), values.shape[1]), np.int64)
    for bit in range(int(bounds.max(initial=0)).bit_length()):
        blocks, ends = ranks >> bit, bounds >> bit
        even = np.flatnonzero(blocks & 1 == 0)
        odd = np.flatnonzero(ends & 1)
        point_args = (point_groups + blocks)[even], points[even, 1:], values[even]
        sums[odd] += _prefix_sums_on_ranks(
            *point_args, (corner_groups + ends - 1)[odd], corners[odd, 1:]
        )
    return sums


def prefix_sums(
    points: np.ndarray,
    values: np.ndarray,
    corners: np.ndarray,
    groups: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """For each corner, sum the ``values`` of the points strictly below it on every axis.

    Each array has one row per point or corner. If ``groups`` gives 0-based group ids for the points
    and the corners, each corner sums only the points in its own group.
    """
    ranks = np.empty_like(points)
    bounds = np.empty_like(corners)
    for axis in range(points.shape[1]):
        # Coordinate compression: points between two adjacent corners can share a rank.
        edges, inverse = np.unique(corners[:, axis], return_inverse=True)
        ranks[:, axis], bounds[:, axis] = (
            edges.searchsorted(points[:, axis], "right"),
            inverse + 1,
        )
    axes_by_size = np.argsort(bounds.max(axis=0, initial=0))
    point_groups, corner_groups = groups or (
        np.zeros(len(points), np.int64),
        np.zeros(len(corners), np.int64),
    )
    return _prefix_sums_on_ranks(
        point_groups,
        ranks[:, axes_by_size],
        values,
        corner_groups,
        bounds[:, axes_by_size],
    )


def box_sums(
    points: np.ndarray, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Sum the ``values`` of the points in each half-open box ``[start, stop)``.

    Applies inclusion-exclusion to the prefix sums at the box's corners.
    """
    if not points.shape[1]:
        return np.tile(values.sum(axis=0), (len(starts), 1))
    start_masks = np.array(list(product((False, True), repeat=points.shape[1])))
    corners = np.concatenate([np.where(mask, starts, stops) for mask in start_masks])
    sums = prefix_sums(points, values, corners).reshape(
        len(start_masks), len(starts), -1
    )
    return np.tensordot((-1) ** start_masks.sum(axis=1), sums, axes=1)
