"""Sort reports in a user-selected order and convert them to chart series.

Top lists are limited before sorting, so "lowest first" shows the same categories in reverse.
Score rankings are sorted before limiting, so it shows the lowest-ranked categories overall. In
both cases, nulls sort last and ties are broken by category name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobgauge.operators.top_k import nulls_last, top_k, with_position
from jobgauge.operators.unions import union_all
from jobgauge.schema import CATEGORY_NAME


def resort_top_k(top_list: DataFrame, sort_key: str, ascending: bool) -> DataFrame:
    """Recompute a top list's positions by ``sort_key``, keeping the same categories."""
    return with_position(
        top_list.drop("position"), [nulls_last(sort_key, ascending), CATEGORY_NAME]
    )


def rank_by(categories: DataFrame, sort_key: str, ascending: bool, n: int) -> DataFrame:
    """Sort all categories by ``sort_key`` and return the first ``n``."""
    return top_k(categories, [nulls_last(sort_key, ascending), CATEGORY_NAME], n)


def metric_series(report: DataFrame, metric: str) -> DataFrame:
    """Return a bar chart series with ``position``, ``label`` and ``value`` columns."""
    return report.selectExpr(
        "position", f"{CATEGORY_NAME} AS label", f"double({metric}) AS value"
    )


def series_in_every_order(
    reports: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return one series per report, sort key and direction.

    ``reports`` maps each report name to a (DataFrame, sort keys) pair.
    """

    def unpivot_report(name: str, df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
        stack_args = ", ".join(f"'{key}', double({key})" for key in sort_keys)
        return df.selectExpr(
            f"'{name}' AS report",
            CATEGORY_NAME,
            f"stack({len(sort_keys)}, {stack_args}) AS (sort_key, value)",
        )

    points = union_all(
        unpivot_report(name, *report) for name, report in reports.items()
    ).selectExpr("*", "explode(array('asc', 'desc')) AS direction")
    sort_expr = expr("IF(direction = 'asc', value, -value)").asc_nulls_last()
    return with_position(
        points, [sort_expr, CATEGORY_NAME], ["report", "sort_key", "direction"]
    )
