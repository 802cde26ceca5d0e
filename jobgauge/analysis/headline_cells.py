"""Compute headline metrics, with distinct counts across categories, for many filters at once.

An employer, day or split id may appear in many cells and categories, so each cell stores a bitmap
for each, and a filter's metrics come from the union of its cells' bitmaps. An unsplit posting is
in one cell but may be in several categories. It is counted in one grid per matching category list,
shared by all filters that use that list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, to_json

from jobgauge.analysis.cells import CELL_KEYS, unpivot_by_kind, posting_variants
from jobgauge.analysis.filters import AXES, ALL_CATEGORIES, Filters
from jobgauge.analysis.market import Market
from jobgauge.operators.bitmaps import (
    MAX_MEMBER,
    MIN_MEMBER,
    CARDINALITY,
    merge_words,
    pack_members,
)
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.numbering import with_unique_ids
from jobgauge.session import run_concurrently
from jobgauge.sources.scratch import materialize


def _assign_employer_ids(companies: DataFrame) -> DataFrame:
    """Map each ``company_id`` to an ``employer`` surrogate key per name, assigned in dense ranges."""
    names = with_unique_ids(companies.select("company_name").distinct(), "employer")
    return materialize(companies.join(names, "company_name").drop("company_name"))


class HeadlineCells:
    """A market pre-aggregated into cells to compute headline metrics for the given filters."""

    def __init__(self, market: Market, companies: DataFrame, filters: Filters):
        self._filters = filters
        market = market.select(filters.hull()).with_column("group", lit(ALL_CATEGORIES))
        self._boxes, self._employers, self._variants = run_concurrently(
            market.sparkSession,
            lambda: filters.by_category(market.links.categories),
            lambda: _assign_employer_ids(companies),
            lambda: posting_variants(
                market, ["group", "company_id", "new_posting_date"]
            ),
        )

    def bitmaps(self) -> DataFrame:
        """Build per-cell bitmaps of employers, days and split ids, plus a presence marker."""
        enriched = lookup_join(self._variants, self._employers, "company_id", "left")
        pairs = self._boxes.snap(
            enriched.withColumn("group", explode("names")).drop("names")
        )
        exprs = {
            "employer": "employer",
            "day": "unix_date(new_posting_date)",
            "split": "split",
        }
        return pack_members(
            unpivot_by_kind(pairs, exprs | {"mark": "0"}, "member"),
            [*CELL_KEYS, "kind"],
        )

    def _distinct_members(self) -> DataFrame:
        words = self._boxes.members(self.bitmaps())
        # Only presence markers stay grouped by category, so each category is counted once.
        words = words.withColumn("group", expr("IF(kind = 'mark', group, NULL)"))
        count_sql = f"sum(IF(kind = '{{}}', {CARDINALITY}, 0))"
        date_sql = "date_from_unix_date(IF(kind = 'day', int({}), NULL))"
        return (
            merge_words(words, ["box", "kind", "group"])
            .groupBy("box")
            .agg(
                expr(count_sql.format("split")).alias("split_ids"),
                expr(count_sql.format("mark")).alias("total_categories"),
                expr(count_sql.format("employer")).alias("total_companies"),
                F.min(expr(date_sql.format(MIN_MEMBER))).alias("earliest_posting_date"),
                F.max(expr(date_sql.format(MAX_MEMBER))).alias("latest_posting_date"),
            )
        )

    def _unsplit_ids(self) -> DataFrame:
        # Pre-aggregate postings on the grid of all filters before fanning out to category lists.
        unsplit = self._variants.where("split IS NULL").select("names", *CELL_KEYS)
        name_set = to_json("names").alias("name_set")
        all_boxes, list_boxes, lists = run_concurrently(
            unsplit.sparkSession,
            self._filters.together,
            self._filters.by_list,
            lambda: materialize(
                self._filters.lists_admitting(unsplit).select(name_set, "group")
            ),
        )
        counts = materialize(all_boxes.snap(unsplit).groupBy(name_set, *AXES).count())
        list_counts = list_boxes.snap(
            lookup_join(counts, lists, "name_set").drop("name_set")
        )
        cells = list_counts.groupBy(*CELL_KEYS).agg(F.sum("count").alias("unsplit_ids"))
        return list_boxes.sums(cells, ["unsplit_ids"]).drop("group")

    def summarize(self) -> DataFrame:
        """Return posting, category and employer counts and the date range per matched ``filter_id``."""
        spark = self._variants.sparkSession
        members, unsplit = run_concurrently(
            spark, self._distinct_members, self._unsplit_ids
        )
        return members.join(unsplit, "box", "left").selectExpr(
            "box AS filter_id",
            "split_ids + coalesce(unsplit_ids, 0) AS total_unique_job_postings",
            *members.drop("box", "split_ids").columns,
        )
