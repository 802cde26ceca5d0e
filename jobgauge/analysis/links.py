"""Join posting ids to their categories through the bridge table."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, collect_list, sort_array

from jobgauge.operators.joins import HotKeys, find_hot_keys, lookup_join
from jobgauge.schema import CATEGORY_NAME, POSTING_ID


@dataclass(frozen=True)
class CategoryLinks:
    """The ``job_category`` and ``category`` tables. Links to unknown categories are unmatched.

    The category table is small enough to broadcast, so only posting ids are salted. Setting
    ``known_hot_ids`` avoids sampling the postings for hot keys on each join.
    """

    bridge: DataFrame
    categories: DataFrame
    known_hot_ids: HotKeys | None = None

    def only(self, condition: Column) -> "CategoryLinks":
        """Keep links to categories matching ``condition``, dropping the rest before any shuffle."""
        categories = self.categories.where(condition)
        bridge = lookup_join(self.bridge, categories, "category_id", "left_semi")
        return replace(self, bridge=bridge, categories=categories)

    def hot_ids(self, df: DataFrame) -> HotKeys:
        """Return the skewed posting ids that ``attach`` needs to salt."""
        if self.known_hot_ids is not None:
            return self.known_hot_ids
        return find_hot_keys(df, self._ids(), POSTING_ID)

    def attach(
        self, df: DataFrame, how: str = "inner", hot: HotKeys | None = None
    ) -> DataFrame:
        """Add ``category_name`` by posting id, producing one row per input row and link."""
        hot = self.known_hot_ids if hot is None else hot
        linked = lookup_join(df, self._ids(), POSTING_ID, how, hot)
        return lookup_join(linked, self.categories, "category_id", how, hot={}).drop(
            "category_id"
        )

    def attach_to_ids(self, ids: DataFrame) -> DataFrame:
        """Run ``attach`` without salting, for input already reduced to a few rows per id."""
        return self.attach(ids, hot={})

    def name_lists(self) -> DataFrame:
        """Collect each linked posting id's category names into a sorted ``names`` array."""
        return (
            lookup_join(self.bridge, self.categories, "category_id")
            .groupBy(POSTING_ID)
            .agg(sort_array(collect_list(CATEGORY_NAME)).alias("names"))
        )

    def name_sets(self) -> DataFrame:
        """Return ``name_lists`` with each array deduplicated."""
        return self.name_lists().withColumn("names", array_distinct("names"))

    def _ids(self) -> DataFrame:
        return self.bridge.drop("category_order")
