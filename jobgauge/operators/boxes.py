"""Batched range queries: exact sums, medians and distinct members of the points in each box.

A point has a ``group`` and an integer coordinate on each axis. A null coordinate matches any range.
A box has a ``group``, a numeric id ``box``, and ``<axis>_start`` and ``<axis>_stop`` for each axis.

Joining points to boxes would cost O(points * boxes). Instead, the box bounds define a grid, and
points in the same cell are merged. Cells are range-partitioned into slabs and boxes are hashed into
blocks, both of bounded size. Each task evaluates a block against a slab's prefix sums, and only
those partial results are shuffled and combined.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobgauge.operators.joins import lookup_join
from jobgauge.operators.prefix_sums import box_sums, to_matrix
from jobgauge.operators.slabs import assign_range_partitions
from jobgauge.sources.scratch import materialize

# Target number of boxes per block.
BLOCK_BOXES = 2**12
# Above this many boxes in a group, no grid is built and points keep their coordinates.
MAX_GRID_BOXES = 2**16

# Number of cell-box comparisons a task evaluates at a time.
_MAX_COMPARISONS_PER_BATCH = 2**21
_INT64_MIN = -(2**63)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _box_bounds(boxes: pa.Table, axes: Sequence[str]) -> list[np.ndarray]:
    return [
        to_matrix(boxes, [f"{axis}_{bound}" for axis in axes])
        for bound in ("start", "stop")
    ]


def _non_null_mask(cells: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack([cells[axis].is_valid().to_numpy() for axis in axes])


def _iter_containment_masks(
    cells: pa.Table, boxes: pa.Table, axes: Sequence[str], cost: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (box slice, cell containment mask) in batches sized by the ``cost`` per box."""
    points = to_matrix(cells, axes).T.copy()
    null_mask = ~_non_null_mask(cells, axes).T
    starts, stops = _box_bounds(boxes, axes)
    batch_size = max(_MAX_COMPARISONS_PER_BATCH // cost, 1)
    for batch in (slice(i, i + batch_size) for i in range(0, len(boxes), batch_size)):
        mask = True
        for coords, is_null, start, stop in zip(
            points, null_mask, starts[batch].T, stops[batch].T
        ):
            mask = mask & (
                is_null | (start[:, None] <= coords) & (coords < stop[:, None])
            )
        yield batch, mask


def _add_sums(
    columns: Sequence[str], axes: Sequence[str], cells: pa.Table, boxes: pa.Table
) -> pa.Table:
    points = to_matrix(cells, axes)
    values = to_matrix(cells, columns)
    starts, stops = _box_bounds(boxes, axes)
    axis_bits = 1 << np.arange(len(axes))
    patterns = _non_null_mask(cells, axes) @ axis_bits
    sums = 0
    # Cells with the same null pattern form a grid over their non-null axes.
    for pattern in np.unique(patterns):
        mask = patterns == pattern
        dims = pattern & axis_bits > 0
        sums = sums + box_sums(
            points[mask][:, dims], values[mask], starts[:, dims], stops[:, dims]
        )
    for name, column in zip(columns, sums.T):
        boxes = boxes.append_column(name, pa.array(column))
    return boxes.filter(sums.any(axis=1))


def _add_middle_value_sums(
    axes: Sequence[str], cells: pa.Table, boxes: pa.Table
) -> pa.Table:
    """Add ``middles``: the sum of the values at ranks ``lower`` and ``upper``, if in this slab."""
    cells = cells.sort_by("value")
    values = np.append(cells["value"].to_numpy(), 0)
    counts = cells["copies"].to_numpy()
    ranks = to_matrix(boxes, ["lower", "upper"])
    middle_sums = []
    for batch, mask in _iter_containment_masks(cells, boxes, axes, len(cells)):
        for indices, box_ranks in zip(map(np.flatnonzero, mask), ranks[batch]):
            positions = (
                counts[indices]
                .cumsum()
                .searchsorted(box_ranks[box_ranks >= 0], "right")
            )
            middle_sums.append(values[np.append(indices, -1)[positions]].sum())
    return boxes.append_column("middles", pa.array(middle_sums, pa.int64()))


def _add_unions(axes: Sequence[str], cells: pa.Table, boxes: pa.Table) -> pa.Table:
    entries = pa.Table.from_struct_array(pc.list_flatten(cells["bitmap"]))
    entries = entries.append_column(
        "cell", pc.list_parent_indices(cells["bitmap"])
    ).sort_by("word")
    words, offsets = np.unique(entries["word"], return_index=True)
    bits = entries["bits"].to_numpy()
    cell_indices = entries["cell"].to_numpy()
    sizes, chunks = [[0]], []
    for _, mask in _iter_containment_masks(cells, boxes, axes, len(entries)):
        merged = np.bitwise_or.reduceat(
            mask.take(cell_indices, axis=1) * bits, offsets, axis=1
        )
        rows, word_indices = merged.nonzero()
        sizes.append(np.count_nonzero(merged, axis=1))
        columns = [words[word_indices], merged[rows, word_indices]]
        chunks.append(pa.StructArray.from_arrays(columns, ["word", "bits"]))
    unions = pa.ListArray.from_arrays(
        np.concatenate(sizes).cumsum(), pa.concat_arrays(chunks)
    )
    return boxes.append_column("united", unions)


class Boxes:
    """A table of query boxes, with up to ``most`` per group and start <= stop on every axis."""

    def __init__(self, rows: DataFrame, axes: Sequence[str], most: int):
        self._rows = materialize(rows)
        self._axes = list(axes)
        self._most = most
        self._cuts = self._list_cuts() if most <= MAX_GRID_BOXES else None

    def _list_cuts(self) -> DataFrame:
        """Build the grid index: the sorted interval start points for each group and axis."""
        template = "array({0}L) || collect_set({1}_start) || collect_set({1}_stop)"
        boundaries = (
            sort_array(array_distinct(expr(template.format(_INT64_MIN, axis)))).alias(
                f"{axis}_cuts"
            )
            for axis in self._axes
        )
        return materialize(self._rows.groupBy("group").agg(*boundaries))

    def snap(self, points: DataFrame) -> DataFrame:
        """Snap each point to the lower corner of its grid cell, preserving box membership.

        Each group's grid is built from its own boxes. Points in groups with no boxes are dropped.
        """
        if self._cuts is None:
            return points
        ranked = lookup_join(points, self._cuts, "group")
        ranked = ranked.withColumns({f"{axis}_rank": lit(0) for axis in self._axes})
        # Unroll the binary search so that it stays in Spark's generated code.
        search_sql = "{0}_rank + IF(get({0}_cuts, {0}_rank + {1}) <= {0}, {1}, 0)"
        for bit in reversed(range((2 * self._most).bit_length())):
            ranks = {
                f"{axis}_rank": expr(search_sql.format(axis, 2**bit))
                for axis in self._axes
            }
            ranked = ranked.withColumns(ranks)
        corner_sql = "IF({0} IS NULL, NULL, {0}_cuts[{0}_rank])"
        snapped = ranked.withColumns(
            {axis: expr(corner_sql.format(axis)) for axis in self._axes}
        )
        return snapped.select(*points.columns)

    def _facing(self, slabs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each box once per slab in its group."""
        num_partitions = int(
            slabs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slab_ids = (
            slabs.select(*keys, "slab")
            .distinct()
            .repartition(num_partitions, *keys, "slab")
        )
        return lookup_join(slab_ids, self._rows, "group", hot={})

    def _ask(
        self,
        slabs: DataFrame,
        boxes: DataFrame,
        keys: Sequence[str],
        func: Callable,
        added_ddl: str,
    ) -> DataFrame:
        """Cogroup each block of ``boxes`` with its slab and apply ``func`` to add columns."""
        axes = self._axes
        num_blocks = max(math.ceil(self._most / BLOCK_BOXES), 1)
        cogroup_keys = [*keys, "slab", "block"]
        boxes = boxes.withColumn(
            "block", pmod(xxhash64("box"), lit(num_blocks)).cast("int")
        )
        replicas = slabs.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        # Rename the keys because Spark can't disambiguate identical columns across a cogroup.
        aliases = {name: f"own_{name}" for name in cogroup_keys}
        cells = replicas.withColumnsRenamed(aliases).groupBy(*aliases.values())
        schema = StructType.fromDDL(f"{boxes.schema.toDDL()}, {added_ddl}")
        empty_result = to_arrow_schema(schema).empty_table()

        def evaluate_block(slab: pa.Table, block: pa.Table) -> pa.Table:
            return func(axes, slab, block) if len(block) else empty_result

        return cells.cogroup(boxes.groupBy(*cogroup_keys)).applyInArrow(
            evaluate_block, schema
        )

    def _slab_sums(
        self, slabs: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        ddl = ", ".join(f"{name} long" for name in columns)
        return self._ask(
            slabs, self._facing(slabs, keys), keys, partial(_add_sums, columns), ddl
        )

    def sums(self, cells: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Sum integer ``columns`` per ``group`` and ``box``, omitting all-zero results."""
        if any(
            dtype not in ("int", "bigint") for _, dtype in cells.select(*columns).dtypes
        ):
            raise ValueError(
                "Only whole numbers can be summed up exactly from prefix sums"
            )
        partials = self._slab_sums(
            assign_range_partitions(cells, "group", *self._axes), ["group"], columns
        )
        return partials.groupBy("group", "box").agg(
            *(F.sum(name).alias(name) for name in columns)
        )

    def doubled_medians(self, histograms: DataFrame) -> DataFrame:
        """Return twice the median as ``middles`` per non-empty ``group``, ``box`` and ``kind``.

        Each row of ``histograms`` is a cell with a ``kind``, an integer ``value`` and its frequency
        (``copies``). Slabs are range-partitioned by value, so their per-box counts identify which
        slabs hold the two middle values. Only those slabs are scanned cell by cell.
        """
        keys = ["group", "kind"]
        slabs = assign_range_partitions(histograms, *keys, "value", *self._axes)
        by_box = Window.partitionBy(*keys, "box")
        in_slab_sql = "{0} BETWEEN 0 AND copies - 1"
        median_ranks = (
            self._slab_sums(slabs, keys, ["copies"])
            .withColumn(
                "below", F.sum("copies").over(by_box.orderBy("slab")) - col("copies")
            )
            .withColumn("total", F.sum("copies").over(by_box))
            .selectExpr(
                "*",
                "(total - 1) DIV 2 - below AS lower",
                "total DIV 2 - below AS upper",
            )
            .where(f"{in_slab_sql.format('lower')} OR {in_slab_sql.format('upper')}")
            .drop("copies", "below", "total")
        )
        partials = self._ask(
            slabs, median_ranks, keys, _add_middle_value_sums, "middles long"
        )
        return partials.groupBy(*keys, "box").agg(F.sum("middles").alias("middles"))

    def members(self, bitmaps: DataFrame) -> DataFrame:
        """Return partial bitmaps whose union is the set of members in each box.

        Each row of ``bitmaps`` is a cell with a ``kind`` and the output of ``pack_members``.
        The result has columns ``group``, ``kind``, ``box``, ``word`` and ``bits``.
        """
        keys = ["group", "kind"]
        slabs = assign_range_partitions(bitmaps, *keys, "bucket", *self._axes)
        ddl = "united array<struct<word: long, bits: long>>"
        unions = self._ask(slabs, self._facing(slabs, keys), keys, _add_unions, ddl)
        return unions.select(*keys, "box", inline("united"))
