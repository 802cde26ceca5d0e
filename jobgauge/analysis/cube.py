"""Demand and interest by category, employment type and position level, with all subtotals.

``cube`` with a distinct count would shuffle every posting-category pair eight times, and would
count a posting once per category in the totals across categories. Instead, each id's first row is
flagged per cell in every grouping set of type and level. The flags are additive, so subtotals can
be rolled up from the few cells at the finest grain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, lag, posexplode, struct

from jobgauge.analysis.links import CategoryLinks
from jobgauge.analysis.market import Market
from jobgauge.operators.joins import left_join_each
from jobgauge.schema import CATEGORY_NAME, POSTING_ID

_TYPE = "employment_type_name"
_LEVEL = "position_level_name"

# Maps each flag to the dimensions of its grouping set, in ``rolled_up`` order.
_FIRST_ROW_FLAGS = {
    "first_in_type_and_level": (_TYPE, _LEVEL),
    "first_in_type": (_TYPE,),
    "first_in_level": (_LEVEL,),
    "first_of_all": (),
}


def _sum_columns() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("total_vacancies", "total_applications")
    ]


def _is_first_in_cell(dims: tuple[str, ...]) -> Column:
    """Flag one row per id and cell. These windows all partition by id, so they share one shuffle."""
    window = Window.partitionBy(POSTING_ID).orderBy(
        *dict.fromkeys([*dims, _TYPE, _LEVEL])
    )
    cell_key = struct(POSTING_ID, *dims)
    return ~lag(cell_key).over(window).eqNullSafe(cell_key)


def _aggregate_finest_grain(postings: DataFrame, links: CategoryLinks) -> DataFrame:
    """Aggregate flags and totals by type and level, both per category and across categories."""
    # Position 0 is the all-categories entry. An uncategorised posting gets one null name.
    categories_sql = "array_prepend(coalesce(names, array(NULL)), NULL)"
    return (
        postings.groupBy(POSTING_ID, _TYPE, _LEVEL)
        .agg(*_sum_columns())
        .withColumns(
            {flag: _is_first_in_cell(dims) for flag, dims in _FIRST_ROW_FLAGS.items()}
        )
        .join(links.name_sets(), POSTING_ID, "left")
        .selectExpr("*", f"posexplode({categories_sql}) AS (place, {CATEGORY_NAME})")
        .groupBy(
            expr("IF(place = 0, 4, 0) AS over_categories"), CATEGORY_NAME, _TYPE, _LEVEL
        )
        .agg(
            *(count_if(flag).alias(flag) for flag in _FIRST_ROW_FLAGS), *_sum_columns()
        )
    )


def market_cube(
    market: Market, employment_types: DataFrame, position_levels: DataFrame
) -> DataFrame:
    """Return one row per non-empty cube cell, counting each posting once per cell.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for category, 2 for type and 1 for
    level. In any other dimension, a null name means the posting has no value.
    """
    lookups = {
        "employment_type_id": employment_types,
        "position_level_id": position_levels,
    }
    postings = left_join_each(market.postings, lookups).withColumnRenamed(
        "number_of_vacancies", "total_vacancies"
    )
    return (
        _aggregate_finest_grain(postings, market.links)
        .select(
            "*", posexplode(array(*_FIRST_ROW_FLAGS)).alias("over_others", "postings")
        )
        .groupBy(
            expr("over_categories + over_others AS rolled_up"),
            CATEGORY_NAME,
            expr(f"IF(over_others & 2 = 0, {_TYPE}, NULL) AS {_TYPE}"),
            expr(f"IF(over_others & 1 = 0, {_LEVEL}, NULL) AS {_LEVEL}"),
        )
        .agg(F.sum("postings").alias("total_job_postings"), *_sum_columns())
    )
