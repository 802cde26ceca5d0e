"""Dominance sums: for each row, sum the rows in its group that don't exceed it on any given axis.

An inequality join would be quadratic in the group size. Instead, each row is shuffled once, to a
partition (slab) that is evaluated with local prefix sums. Small groups share a slab. A large group
is range-partitioned on the comparison column into levels. Each level receives the other levels'
sums as one row per combination of axis values, so the axes must have low cardinality. The sample
used to choose split points affects only partitioning, not the result.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from jobgauge.operators import slabs
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.prefix_sums import to_matrix, prefix_sums
from jobgauge.sources.scratch import materialize, materialize_and_count

_SAMPLES_PER_SLAB = 32

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _cuts(
    df: DataFrame, keys: Sequence[str], compare_col: str
) -> tuple[DataFrame, int]:
    """Return sorted split points per large group (``_lot``) and the estimated total slab count."""
    sample = df.select(xxhash64(*keys).alias("_lot"), compare_col)
    sample, count = materialize_and_count(
        sample.sample(_SAMPLES_PER_SLAB / slabs.SLAB_ROWS, 0)
    )
    splits = (
        sample.withColumn(
            "_n", row_number().over(Window.partitionBy("_lot").orderBy(compare_col))
        )
        .where(col("_n") % _SAMPLES_PER_SLAB == 0)
        .groupBy("_lot")
        .agg(sort_array(collect_list(compare_col)).alias("_cuts"))
    )
    return materialize(splits), count // _SAMPLES_PER_SLAB + 1


def _with_levels(
    df: DataFrame, splits: DataFrame, keys: Sequence[str], compare_col: str
):
    """Add ``_level``, which increases with ``compare_col`` and is null for unsplit groups.

    A skewed value that spans several slabs gets its own level. Its rows are all tied, so they can
    be salted arbitrarily across ``_pieces`` buckets.
    """
    max_splits = splits.agg(F.max(size("_cuts"))).first()[0] or 0
    ranked = lookup_join(df.withColumn("_lot", xxhash64(*keys)), splits, "_lot", "left")
    ranked = ranked.withColumns({"_below": lit(0), "_up_to": lit(0)})
    # Two binary searches count the split points that are < and <= the row's value.
    for step in (2**bit for bit in reversed(range(max_splits.bit_length()))):
        ranked = ranked.withColumns(
            {
                n: expr(
                    f"{n} + IF(get(_cuts, {n} + {step - 1}) {op} `{compare_col}`, {step}, 0)"
                )
                for n, op in (("_below", "<"), ("_up_to", "<="))
            }
        )
    return ranked.selectExpr(
        "* EXCEPT (_lot, _cuts, _below, _up_to)",
        "IF(_cuts IS NULL, NULL, 2 * _below + int(_up_to - _below > 1)) AS _level",
        "greatest(_up_to - _below, 1) AS _pieces",
    )


def _level_sums(
    df: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    value_cols: Sequence[str],
    until: str | None,
) -> DataFrame:
    """Sum each group per point over all levels and higher levels, replicated per salt bucket."""
    level_keys = [*keys, "_level", "_pieces"]
    point_keys = [*keys, *axes]
    end_sql = f"`{until}` + 1L" if until else "NULL"
    deltas = expr(
        f"stack(2, bigint(`{axes[0]}`), 1L, {end_sql}, -1L) AS (`{axes[0]}`, _sign)"
    )
    totals = materialize(
        df.where("_level IS NOT NULL")
        .select(*level_keys, deltas, *axes[1:], *value_cols)
        .dropna(subset=axes[0])
        .groupBy(*level_keys, *axes)
        .agg(*(F.sum(col("_sign") * col(name)).alias(name) for name in value_cols))
    )
    grid = (
        totals.select(*point_keys)
        .distinct()
        .join(totals.select(*level_keys).distinct(), list(keys))
    )
    dense = totals.unionByName(grid, allowMissingColumns=True)

    all_levels = Window.partitionBy(*point_keys)
    higher_levels = all_levels.orderBy(desc("_level")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    sums = {
        f"{scope}_{name}": F.sum(name).over(window)
        for scope, window in (("all", all_levels), ("greater", higher_levels))
        for name in value_cols
    }
    salt = expr("explode(sequence(0, _pieces - 1)) AS _piece")
    return (
        dense.withColumns(sums)
        .where(isnull(value_cols[0]))
        .select(*level_keys, *axes, *sums, salt)
    )


def _compute_slab_sums(
    slab: pa.Table,
    keys: Sequence[str],
    axes: Sequence[str],
    compare_col: str,
    value_cols: Sequence[str],
    until: str | None,
) -> pa.Table:
    groups = np.zeros(len(slab), np.int64)
    for name in (*keys, "_level", "_piece"):
        codes = (
            slab[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        groups = np.unique(groups * len(slab) + codes, return_inverse=True)[1]
    is_input = slab[compare_col].is_valid().to_numpy()
    result = slab.filter(is_input)
    # Rank values from 1 in descending order. Rank 0 holds the sums from higher levels.
    ranks = np.zeros(len(slab), np.int64)
    ranks[is_input] = pc.rank(
        result[compare_col], "descending", tiebreaker="dense"
    ).to_numpy()
    points = np.column_stack([to_matrix(slab, axes), ranks])
    corners = points[is_input] + ([1] * len(axes) + [0])

    # Cancel each expiring row with a negated point just past its ``until`` value.
    has_end = slab[until].is_valid().to_numpy() if until else np.zeros(len(slab), bool)
    ends = np.column_stack([to_matrix(slab, [until or axes[0]]) + 1, points[:, 1:]])[
        has_end
    ]
    points = np.vstack([points, ends])
    group_ids = (np.append(groups, groups[has_end]), groups[is_input])

    values = to_matrix(slab, value_cols)
    is_unsplit = slab["_level"].is_null().to_numpy()[:, None]
    for scope, weights, axis_stop in (
        ("all", values * is_unsplit, -1),
        ("greater", values, None),
    ):
        output_cols = [f"{scope}_{name}" for name in value_cols]
        weights = weights + to_matrix(slab, output_cols)
        weights = np.vstack([weights, -weights[has_end]])
        sums = prefix_sums(
            points[:, :axis_stop], weights, corners[:, :axis_stop], group_ids
        )
        for name, column in zip(output_cols, sums.T):
            result = result.drop_columns(name).append_column(name, pa.array(column))
    return result.drop_columns(["_level", "_piece", "_slab"])


def dominance_sums(
    df: DataFrame,
    axes: Sequence[str],
    compare_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = ("group",),
    until: str | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``all_<value>`` and ``greater_<value>``, preserving duplicate rows and other columns.

    ``all_<value>`` sums the rows with the same ``keys`` that are <= the current row on all
    ``axes``, including the row itself. ``greater_<value>`` sums the subset with a greater
    ``compare_col``. These columns must be non-null, and ``axes`` and ``value_cols`` must be
    integers. A row contributes along the first axis only through its ``until`` value, if non-null.

    The input is scanned three times. If it is expensive to compute, pass ``outline``, the same rows
    with only the columns named here, to use for two of those scans.
    """
    outline = df if outline is None else outline
    splits, slab_count = _cuts(outline, keys, compare_col)
    level_sums = _level_sums(
        _with_levels(outline, splits, keys, compare_col), keys, axes, value_cols, until
    )
    salt = pmod(F.hash(*df.columns, spark_partition_id()), "_pieces")
    partitioned = (
        _with_levels(df, splits, keys, compare_col)
        .withColumn("_piece", salt)
        .unionByName(level_sums, allowMissingColumns=True)
        .withColumn("_slab", pmod(xxhash64(*keys, "_level", "_piece"), lit(slab_count)))
        .drop("_pieces")
    )

    def evaluate_slab(slab: pa.Table) -> pa.Table:
        return _compute_slab_sums(slab, keys, axes, compare_col, value_cols, until)

    schema = partitioned.drop("_level", "_piece", "_slab").schema
    return partitioned.groupBy("_slab").applyInArrow(evaluate_slab, schema)
