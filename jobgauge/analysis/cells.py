"""Pre-aggregate postings into grid cells defined by filter bounds, and compute measures from them.

The filters' range bounds bucket salary, experience and date into intervals, so the number of cells
depends on the filters and not on the postings. Three tables describe the cells, each at the coarsest
grain it needs: sums, histograms for medians, and bitmaps for distinct counts across cells.

An id whose rows all agree passes or fails a filter as a whole, so its count is additive. The few
remaining ids are *split*: they get surrogate keys and are counted using bitmaps.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from jobgauge.analysis.filters import AXES, Filters, axis_columns
from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import (
    Measure,
    Median,
    PostingCount,
    Total,
    finalize_measure,
    median_input,
    name_base_aggregates,
    aggregate_per_posting,
)
from jobgauge.operators.bitmaps import CARDINALITY, merge_words, pack_members
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.numbering import with_unique_ids
from jobgauge.schema import CATEGORY_NAME, POSTING_ID
from jobgauge.session import run_concurrently
from jobgauge.sources.scratch import materialize

CELL_KEYS = ("group", *AXES)


def posting_variants(
    market: Market, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Group categorised postings by id, axes and ``group_cols``, computing ``copies`` and ``aggs``.

    ``copies`` is the row count, and ``names`` is a sorted array with one category name per link.
    ``split`` is a surrogate key for ids with multiple output rows, and null otherwise.
    """
    grouped = market.postings.withColumns(axis_columns()).groupBy(
        POSTING_ID, *AXES, *group_cols
    )
    variants = materialize(grouped.agg(count("*").alias("copies"), *aggs))
    split_ids = variants.groupBy(POSTING_ID).count().where("count > 1").drop("count")
    ids = market.links.name_lists().join(
        with_unique_ids(split_ids, "split"), POSTING_ID, "left"
    )
    return materialize(lookup_join(variants, ids, POSTING_ID).drop(POSTING_ID))


def unpivot_by_kind(
    df: DataFrame, exprs: Mapping[str, str], value_col: str
) -> DataFrame:
    """Unpivot named SQL expressions into ``kind`` and ``value_col``, dropping null values."""
    stack_args = ", ".join(f"'{name}', bigint({expr})" for name, expr in exprs.items())
    stacked = df.selectExpr(
        "*", f"stack({len(exprs)}, {stack_args}) AS (kind, {value_col})"
    )
    return stacked.where(isnotnull(value_col))


class MarketCells:
    """The cells of a market under some filters, for some measures. Totals are of whole numbers."""

    def __init__(
        self, market: Market, filters: Filters, measures: Mapping[str, Measure]
    ):
        self._measures = measures
        self._parts = name_base_aggregates(measures)
        self._counts, self._totals, self._medians = (
            {
                name: agg
                for agg, name in self._parts.items()
                if isinstance(agg, agg_type)
            }
            for agg_type in (PostingCount, Total, Median)
        )
        market = market.select(filters.hull())
        for name, median in self._medians.items():
            market = market.with_column(name, median_input(median))
        aggs = [
            aggregate_per_posting(agg).alias(n)
            for n, agg in (self._counts | self._totals).items()
        ]
        self._boxes, variants = run_concurrently(
            market.sparkSession,
            lambda: filters.by_category(market.links.categories),
            lambda: posting_variants(market, list(self._medians), *aggs),
        )
        # Two category ids with the same name double a posting's sums, but it still counts once.
        pairs = variants.selectExpr("*", "posexplode(names) AS (link, group)")
        pairs = pairs.withColumn(
            "is_first", F.expr("NOT group <=> get(names, link - 1)")
        )
        self._pairs = self._boxes.snap(pairs.drop("names", "link"))

    def sums(self) -> DataFrame:
        """Aggregate ``copies``, unsplit id counts, totals and their non-null counts per cell."""
        unsplit_count_sql = (
            "count_if(is_first AND split IS NULL AND {0} IS NOT NULL) AS {0}"
        )
        return self._pairs.groupBy(*CELL_KEYS).agg(
            *(F.sum(name).alias(name) for name in ("copies", *self._totals)),
            *(count(name).alias(f"{name}_values") for name in self._totals),
            *(F.expr(unsplit_count_sql.format(name)) for name in self._counts),
        )

    def histograms(self) -> DataFrame:
        """Return the frequency (``copies``) of each ``value`` per cell and median measure."""
        values = unpivot_by_kind(
            self._pairs, {name: name for name in self._medians}, "value"
        )
        return values.groupBy(*CELL_KEYS, "kind", "value").agg(
            F.sum("copies").alias("copies")
        )

    def split_ids(self) -> DataFrame:
        """Build a bitmap of split ids per cell and posting count measure."""
        member_exprs = {
            name: f"IF({name} IS NULL, NULL, split)" for name in self._counts
        }
        members = unpivot_by_kind(
            self._pairs.where("split IS NOT NULL"), member_exprs, "member"
        )
        return pack_members(members, [*CELL_KEYS, "kind"])

    def _measure_sums(self) -> DataFrame:
        cells = self.sums()
        return self._boxes.sums(cells, cells.drop(*CELL_KEYS).columns)

    def _measure_medians(self) -> DataFrame:
        doubled_medians = self._boxes.doubled_medians(self.histograms()).groupBy(
            "group", "box"
        )
        pivot_sql = "max(IF(kind = '{0}', middles, NULL)) AS {0}"
        return doubled_medians.agg(
            *(F.expr(pivot_sql.format(name)) for name in self._medians)
        )

    def _measure_split_ids(self) -> DataFrame:
        words = merge_words(
            self._boxes.members(self.split_ids()), ["group", "box", "kind"]
        )
        sql = f"sum(IF(kind = '{{0}}', {CARDINALITY}, 0)) AS {{0}}_split"
        return words.groupBy("group", "box").agg(
            *(F.expr(sql.format(n)) for n in self._counts)
        )

    def summarize(self) -> DataFrame:
        """Compute the measures for each ``filter_id`` and category with a matching posting."""
        tasks = [self._measure_sums]
        tasks += [self._measure_medians] if self._medians else []
        tasks += [self._measure_split_ids] if self._counts else []
        results = run_concurrently(self._pairs.sparkSession, *tasks)
        joined = reduce(
            lambda left, right: left.join(right, ["group", "box"], "left"), results
        )
        final_exprs = {
            name: f"{name} + coalesce({name}_split, 0)" for name in self._counts
        }
        final_exprs |= {
            name: f"IF({name}_values > 0, {name}, NULL)" for name in self._totals
        }
        return joined.withColumns(
            {name: F.expr(sql) for name, sql in final_exprs.items()}
        ).select(
            col("box").alias("filter_id"),
            col("group").alias(CATEGORY_NAME),
            *(
                finalize_measure(measure, self._parts).alias(name)
                for name, measure in self._measures.items()
            ),
        )
