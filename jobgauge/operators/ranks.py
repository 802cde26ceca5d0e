"""Percentile ranks in which tied values get their average rank.

The values 10, 20, 20, 40, 50 score 20, 50, 50, 80, 100. Neither ``percent_rank`` nor ``cume_dist``
does this. Ranks are returned doubled, which keeps them integers.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from jobgauge.operators.joins import left_join_each, lookup_join
from jobgauge.operators.order_statistics import (
    DOUBLED_RANK,
    DOUBLED_RANK_DESCENDING,
    partition_by,
    ranked_values,
)
from jobgauge.sources.scratch import materialize, materialize_and_count


class RankSpec(NamedTuple):
    """A column to rank by. If ``ascending``, its largest value scores highest."""

    column: str
    ascending: bool = True


def percentile_score(rows: DataFrame, value_col: str) -> DataFrame:
    """Add ``ascending_score`` and ``descending_score``, in (0, 100], dropping null-valued rows."""
    scores = ranked_values(rows, [], value_col).selectExpr(
        value_col,
        f"50 * {DOUBLED_RANK} / total AS ascending_score",
        f"50 * {DOUBLED_RANK_DESCENDING} / total AS descending_score",
    )
    return lookup_join(rows, materialize(scores), value_col).select(
        *rows.columns, "ascending_score", "descending_score"
    )


def doubled_ranks(
    rows: DataFrame, ranks: Mapping[str, RankSpec], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``ranked_rows`` and a doubled rank for each entry of ``ranks``, using window functions.

    Intended for inherently small groups, such as one row per category. Values must not be null.
    """
    group_partition = partition_by(within)

    def build_doubled_rank_sql(spec: RankSpec) -> str:
        window = f"({group_partition} ORDER BY {spec.column} {'ASC' if spec.ascending else 'DESC'})"
        return f"rank() OVER {window} + count(*) OVER {window}"

    return rows.selectExpr(
        "*",
        *(f"{build_doubled_rank_sql(spec)} AS {name}" for name, spec in ranks.items()),
        f"count(*) OVER ({group_partition}) AS ranked_rows",
    )


def doubled_ranks_distributed(
    rows: DataFrame, ranks: Mapping[str, RankSpec]
) -> DataFrame:
    """Compute ``doubled_ranks`` over any number of rows, such as one per employer."""
    values = {
        f"_value_{name}": col(spec.column).cast("double")
        for name, spec in ranks.items()
    }
    materialized, row_count = materialize_and_count(rows.withColumns(values))
    unpivoted = materialized.select(posexplode(array(*values)).alias("slot", "value"))
    ranked = materialize(ranked_values(unpivoted, ["slot"], "value"))

    rank_exprs = {True: DOUBLED_RANK, False: DOUBLED_RANK_DESCENDING}
    rank_lookups = {
        f"_value_{name}": ranked.where(col("slot") == index).selectExpr(
            f"value AS _value_{name}", f"{rank_exprs[spec.ascending]} AS {name}"
        )
        for index, (name, spec) in enumerate(ranks.items())
    }
    return left_join_each(materialized, rank_lookups).select(
        *rows.columns, *ranks, lit(row_count).alias("ranked_rows")
    )
