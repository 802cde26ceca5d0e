"""A materialized aggregation of the postings, shared by multiple reports."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import Measure
from jobgauge.sources.scratch import materialize

Measures = Mapping[str, Measure]


class Profile:
    """Computes several measure sets in one ``aggregate`` call and materializes the result.

    A measure that appears in several sets is computed once, even under different names.
    """

    def __init__(
        self, aggregate: Callable[[Measures], DataFrame], *measure_sets: Measures
    ):
        unique_measures = dict.fromkeys(
            m for measures in measure_sets for m in measures.values()
        )
        self._columns = {
            measure: f"measure_{index}" for index, measure in enumerate(unique_measures)
        }
        self._rows = materialize(
            aggregate({name: m for m, name in self._columns.items()})
        )
        self._keys = self._rows.drop(*self._columns.values()).columns

    def select(self, measures: Measures) -> DataFrame:
        """Return the grouping keys and given measures without rescanning the postings."""
        columns = (
            f"{self._columns[measure]} AS {name}" for name, measure in measures.items()
        )
        return self._rows.selectExpr(*self._keys, *columns)


class CategoryProfile(Profile):
    """A ``Profile`` with one row per category of a market."""

    def __init__(
        self, market: Market, *measure_sets: Measures, two_pass_medians: bool = False
    ):
        aggregate_by_category = partial(
            market.by_category, two_pass_medians=two_pass_medians
        )
        super().__init__(aggregate_by_category, *measure_sets)
        # Coalesce the small result to one partition so that ranking and top-N need no shuffle.
        self._rows = self._rows.coalesce(1)
