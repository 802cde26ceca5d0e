"""Job postings and their category links, used as the input to every category report."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from jobgauge.analysis.links import CategoryLinks
from jobgauge.analysis.measures import Measure, summarize
from jobgauge.analysis.selection import Selection, default_selection, filter_postings
from jobgauge.operators.joins import (
    HotKeys,
    left_join_each,
    lookup_join,
    partitioned_alike,
)
from jobgauge.schema import (
    CATEGORY_NAME,
    LABEL_NAMES,
    POSTING_ID,
    TYPED_COLUMNS,
    Tables,
)
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_tables

MARKET_TABLES = ("job_posting", "job_category", "category")


@dataclass(frozen=True)
class Market:
    """Postings and category links, left unjoined so that each report joins only what it needs.

    Categories are identified by name: ids that share a name are merged, and a posting counts in
    full toward each of its categories. If the postings are partitioned by month (``by_month``),
    a selection with a date range reads only the matching partitions.
    """

    postings: DataFrame
    links: CategoryLinks
    by_month: bool = False

    @classmethod
    def of(cls, tables: Tables) -> "Market":
        """Build an unfiltered market from the warehouse tables."""
        by_month = isinstance(tables, TableStore) and tables.is_by_month("job_posting")
        links = CategoryLinks(tables["job_category"], tables["category"])
        return cls(tables["job_posting"], links, by_month)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Market":
        """Load an unfiltered market from a warehouse folder."""
        return cls.of(open_tables(spark, folder, *MARKET_TABLES))

    @property
    def sparkSession(self) -> SparkSession:
        """The underlying Spark session, named to match ``DataFrame.sparkSession``."""
        return self.postings.sparkSession

    def with_hot_ids(self, hot: HotKeys | None = None) -> "Market":
        """Return a copy that stores the hot posting ids for reuse, detecting them if not given."""
        hot = self.links.hot_ids(self.postings) if hot is None else hot
        return replace(self, links=replace(self.links, known_hot_ids=hot))

    @contextmanager
    def partitioned_by_id(self, *columns: str) -> Iterator["Market"]:
        """Yield a market co-partitioned by posting id, with only the given posting columns.

        All joins inside the ``with`` block reuse the same shuffle.
        """
        hot_keys = self.links.hot_ids(self.postings)
        projected_df = self.postings.select(POSTING_ID, *columns)
        link_ids_df = self.links.bridge.select(POSTING_ID, "category_id")
        with partitioned_alike(projected_df, link_ids_df, POSTING_ID, hot_keys) as (
            postings_df,
            bridge_df,
        ):
            yield Market(
                postings_df,
                replace(self.links, bridge=bridge_df, known_hot_ids=hot_keys),
            )

    def select(self, selection: Selection) -> "Market":
        """Filter the market by a user's selection, pushing the filters below all joins."""
        links = (
            self.links.only(selection.category_filter())
            if selection.categories
            else self.links
        )
        return replace(self.where(selection.posting_filter(self.by_month)), links=links)

    def select_default(self) -> "Market":
        """Apply the dashboard's default filters. The value ranges are computed eagerly."""
        return self.select(default_selection(self.postings))

    def where(self, condition: Column | str) -> "Market":
        """Return a copy with the posting rows filtered by ``condition``."""
        return replace(self, postings=self.postings.where(condition))

    def with_column(self, name: str, value: Column) -> "Market":
        """Return a copy with an added posting column, computed before the join fans rows out."""
        return replace(self, postings=self.postings.withColumn(name, value))

    def pairs(self, keep_uncategorised: bool = False) -> DataFrame:
        """Return one row per posting row and linked category, including ``category_name``."""
        return self.links.attach(
            self.postings, "left" if keep_uncategorised else "inner"
        )

    def by_category(
        self, measures: Mapping[str, Measure], two_pass_medians: bool = False
    ) -> DataFrame:
        """Aggregate the measures into one row per category that has at least one posting."""
        return summarize(
            self.postings, [CATEGORY_NAME], measures, self.links, two_pass_medians
        )


def posting_categories(
    tables: Tables,
    selection: Selection | None = None,
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Build the denormalized view: one row per posting row and link, with lookup ids resolved.

    The joins preserve all postings: one without links keeps a single row, and an unmatched id
    yields a null name. Passing a ``selection`` is equivalent to calling ``filter_postings`` on the
    view, but pushes the filters below the joins. The postings are sampled eagerly for hot keys
    unless ``hot`` provides them per column.
    """
    market = Market.of(tables).select(selection) if selection else Market.of(tables)
    # Join the two tables that may need a shuffle first, before the other labels widen the rows.
    tables_by_join_key = {
        "company_id": tables["company"],
        POSTING_ID: market.links.bridge.selectExpr(
            POSTING_ID, "category_id AS linked_id"
        ),
        "employment_type_id": tables["employment_type"],
        "position_level_id": tables["position_level"],
    }
    categories_df = tables["category"].selectExpr("category_id AS linked_id", "*")
    joined_df = left_join_each(market.postings, tables_by_join_key, hot)
    view_df = lookup_join(joined_df, categories_df, "linked_id", "left", hot={}).select(
        POSTING_ID, "title", *LABEL_NAMES, "category_id", CATEGORY_NAME, *TYPED_COLUMNS
    )
    return filter_postings(view_df, selection) if selection else view_df
