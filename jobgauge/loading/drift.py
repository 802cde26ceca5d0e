"""Measure data drift between the stored postings and a new export before it replaces them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from jobgauge.analysis.market import Market
from jobgauge.loading.normalize import (
    build_category_tables,
    validate_export_columns,
    clean_columns,
    filter_rows_with_id,
)
from jobgauge.operators.joins import left_join_each
from jobgauge.operators.order_statistics import ranked_values
from jobgauge.schema import (
    CATEGORY_NAME,
    LABEL_NAMES,
    LOOKUPS,
    POSTING_ID,
    TYPED_FIELDS,
    Tables,
)
from jobgauge.sources.scratch import materialize, materialized

_NUMERIC_COLUMNS = [field.name for field in TYPED_FIELDS if field.data_type != "date"]
_COMPARED_COLUMNS = [*_NUMERIC_COLUMNS, *LABEL_NAMES, CATEGORY_NAME]
_COUNT_COLUMNS = (
    "stored_values",
    "export_values",
    "stored_nulls",
    "export_nulls",
    "new_values",
)


def _unpivot_values(postings: DataFrame, market: Market, is_stored: bool) -> DataFrame:
    """Unpivot to one row per column and posting (or link), with its ``number`` or ``name``."""
    stack_args = [f"'{name}', double({name}), NULL" for name in _NUMERIC_COLUMNS]
    stack_args += [f"'{name}', NULL, {name}" for name in LABEL_NAMES]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, name)"
    links = market.pairs(keep_uncategorised=True)
    categories = links.selectExpr(f"'{CATEGORY_NAME}'", "NULL", CATEGORY_NAME)
    return (
        postings.selectExpr(stack_expr)
        .union(categories)
        .withColumn("is_stored", lit(is_stored))
    )


@materialized
def export_drift(raw: DataFrame, warehouse: Tables) -> DataFrame:
    """Return drift metrics per measure and label: value, null and new-value counts, and distance.

    ``distance`` compares the stored and exported distributions of non-null values and ranges from
    0 to 1. It is the Kolmogorov-Smirnov statistic for numeric columns and the total variation
    distance for categorical columns. It is null if either side has no non-null values.
    """
    validate_export_columns(raw)
    stored = left_join_each(
        warehouse["job_posting"], {f"{n}_id": warehouse[n] for n in LOOKUPS}
    )
    exported = filter_rows_with_id(raw).select(
        POSTING_ID, *clean_columns(*_NUMERIC_COLUMNS, *LABEL_NAMES)
    )
    export_market = Market.of({"job_posting": exported, **build_category_tables(raw)})
    counts = materialize(
        _unpivot_values(stored, Market.of(warehouse), True)
        .union(_unpivot_values(exported, export_market, False))
        .groupBy("column_name", "number", "name")
        .agg(
            expr("count_if(is_stored) AS stored"),
            expr("count_if(NOT is_stored) AS export"),
        )
        .withColumn("is_known", expr("number IS NOT NULL OR name IS NOT NULL"))
    )
    totals = materialize(
        counts.groupBy("column_name").agg(
            *(
                expr(f"sum(IF(is_known, {s}, 0)) AS {s}_values")
                for s in ("stored", "export")
            ),
            *(
                expr(f"sum(IF(is_known, 0, {s})) AS {s}_nulls")
                for s in ("stored", "export")
            ),
            expr("count_if(is_known AND stored = 0) AS new_values"),
        )
    )
    shift_expr = "try_divide(stored, stored_values) - try_divide(export, export_values)"
    frequency_shifts = counts.where("is_known").join(broadcast(totals), "column_name")
    frequency_shifts = frequency_shifts.withColumn("shift", expr(shift_expr))
    numeric_distances = (
        ranked_values(frequency_shifts, ["column_name"], "number", weight="shift")
        .groupBy("column_name")
        .agg(expr("max(abs(below + ties)) AS distance"))
    )
    categorical_shifts = frequency_shifts.where("name IS NOT NULL").groupBy(
        "column_name"
    )
    distances = numeric_distances.union(
        categorical_shifts.agg(expr("sum(abs(shift)) / 2"))
    )
    return (
        raw.sparkSession.tvf.explode(lit(_COMPARED_COLUMNS))
        .toDF("column_name")
        .join(totals, "column_name", "left")
        .join(distances, "column_name", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )
