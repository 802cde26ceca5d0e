"""Deduplicate saved selections into filters, modelled as boxes over salary, experience and date."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
)

from jobgauge.analysis.selection import Selection, is_null_or_between
from jobgauge.functions.arithmetic import to_cents
from jobgauge.operators.boxes import Boxes
from jobgauge.operators.joins import lookup_join
from jobgauge.schema import CATEGORY_NAME
from jobgauge.sources.scratch import materialize

SELECTION_ID = "selection_id"
AXES = ("cents", "years", "day")
ALL_CATEGORIES = "*"

_RANGES = ("salary", "experience", "date")
_RANGE_BOUND_COLUMNS = [
    f"{name}_{bound}" for name in _RANGES for bound in ("from", "to")
]
# Sentinel below all real dates, so undated postings only match filters without a date range.
_UNDATED = -(2**40)


def axis_columns() -> dict[str, Column]:
    """Return the expressions for a posting's coordinates on the ``AXES``."""
    day = coalesce(unix_date("new_posting_date"), lit(_UNDATED))
    years = F.col("minimum_years_experience").cast("bigint")
    return dict(zip(AXES, (to_cents(F.col("average_salary")), years, day)))


def _range_bound_exprs() -> list[str]:
    """Build SQL for a filter's start and exclusive stop on each axis.

    A null bound makes a salary or experience range empty, and a date range unbounded.
    """
    date_sql = "IF(date_from IS NULL OR date_to IS NULL, {}L, unix_date({}))"
    days = date_sql.format(_UNDATED, "date_from"), date_sql.format(-_UNDATED, "date_to")
    bounds = (
        ("100L * salary_from", "100L * salary_to"),
        ("experience_from", "experience_to"),
        days,
    )
    return [
        f"IF({lower} <= {upper}, {bound}, 0L) AS {axis}_{name}"
        for axis, (lower, upper) in zip(AXES, bounds)
        for name, bound in (("start", lower), ("stop", f"{upper} + 1L"))
    ]


def _category_join_keys(names: Column) -> Column:
    """Explode category names into ``topic`` join keys: "=<name>" for each, plus the "*" wildcard."""
    name_keys = transform(names, lambda name: concat(lit("="), name))
    return explode(array_append(name_keys, "*")).alias("topic")


class Filters:
    """The distinct filters in a selections table, each using its lowest selection id as ``filter_id``.

    The ranges work as in ``Selection``; with ``dated=False`` the date range is ignored.
    """

    def __init__(self, selections: DataFrame, dated: bool = True):
        if not dated:
            null_dates = dict.fromkeys(("date_from", "date_to"), lit(None).cast("date"))
            selections = selections.withColumns(null_dates)
        names = sort_array(array_distinct("category_names")).alias("category_names")
        normalized = selections.select(
            SELECTION_ID, struct(names, *_RANGE_BOUND_COLUMNS).alias("filter")
        )
        filter_id = F.min(SELECTION_ID).alias("filter_id")
        distinct_filters = materialize(normalized.groupBy("filter").agg(filter_id))
        self._users = normalized.join(distinct_filters, "filter").drop("filter")
        self._distinct = distinct_filters.selectExpr(
            "filter_id", "filter.*", "to_json(filter.category_names) AS list"
        )
        # A filter gets the join key "=<name>" for each category, or "*" if its list is empty.
        name_keys_sql = "transform(category_names, name -> '=' || name)"
        join_keys_sql = f"IF(size(category_names) = 0, array('*'), {name_keys_sql})"
        self._subscriptions = self._distinct.selectExpr(
            "*", f"explode({join_keys_sql}) AS topic"
        )

    @cached_property
    def _extent(self) -> Row:
        """The total and undated filter counts, and the overall bounds of each range."""
        bounds = (
            f"{'min' if 'from' in col else 'max'}({col}) AS {col}"
            for col in _RANGE_BOUND_COLUMNS
        )
        undated_count_sql = "count_if(date_from IS NULL OR date_to IS NULL) AS undated"
        return self._distinct.selectExpr(
            "count(*) AS filters", undated_count_sql, *bounds
        ).first()

    def hull(self) -> Selection:
        """Return the bounding box of all filters' ranges, for predicate pushdown."""
        ranges = [
            (self._extent[f"{name}_from"], self._extent[f"{name}_to"])
            for name in _RANGES
        ]
        salary, experience, dates = (
            None if None in bounds else bounds for bounds in ranges
        )
        return Selection(
            (), salary, experience, None if self._extent.undated else dates
        )

    def _boxes(self, filters: DataFrame, group_sql: str) -> Boxes:
        df = filters.selectExpr(
            f"{group_sql} AS group", "filter_id AS box", *_range_bound_exprs()
        )
        return Boxes(df, AXES, self._extent.filters)

    def together(self) -> Boxes:
        """Return all filters as boxes in the single group ``ALL_CATEGORIES``."""
        return self._boxes(self._distinct, f"'{ALL_CATEGORIES}'")

    def by_category(self, categories: DataFrame) -> Boxes:
        """Return one group per category name, with a box for each matching filter."""
        names = categories.select(CATEGORY_NAME).distinct()
        keyed_df = names.select("*", _category_join_keys(array(CATEGORY_NAME)))
        return self._boxes(
            lookup_join(self._subscriptions, keyed_df, "topic"), CATEGORY_NAME
        )

    def by_list(self) -> Boxes:
        """Return one group per distinct category list, with a box for each filter that uses it."""
        return self._boxes(self._distinct, "list")

    def lists_admitting(self, name_sets: DataFrame) -> DataFrame:
        """Map each non-empty ``names`` array to the ``by_list`` groups that match any name in it."""
        lists = materialize(
            self._subscriptions.selectExpr("topic", "list AS group").distinct()
        )
        keyed_df = (
            name_sets.select("names")
            .distinct()
            .select("*", _category_join_keys(F.col("names")))
        )
        return lookup_join(keyed_df, lists, "topic").drop("topic").distinct()

    def match(self, df: DataFrame) -> DataFrame:
        """Join each row to the ``filter_id`` of every matching filter, ignoring date ranges."""
        keyed_df = df.select("*", _category_join_keys(array(CATEGORY_NAME)))
        salary = is_null_or_between(
            "average_salary", F.col("salary_from"), F.col("salary_to")
        )
        experience = is_null_or_between(
            "minimum_years_experience", F.col("experience_from"), F.col("experience_to")
        )
        matches = lookup_join(keyed_df, self._subscriptions, "topic").where(
            salary & experience
        )
        return matches.select("filter_id", *df.columns)

    def hand_out(self, results: DataFrame) -> DataFrame:
        """Join results keyed by ``filter_id`` back to every selection that uses the filter."""
        return lookup_join(self._users, results, "filter_id").drop("filter_id")
