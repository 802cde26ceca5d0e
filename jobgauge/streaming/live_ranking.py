"""Incrementally update the shortage ranking as postings are re-exported.

Running totals per category are kept in a table. Each batch adds its postings' new contributions
and retracts their previous ones, so unchanged postings are never re-aggregated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr
from pyspark.sql.streaming import StreamingQuery

from jobgauge.analysis.measures import SUMS, with_interest_ratios
from jobgauge.analysis.scores import SHORTAGE_SIGNAL
from jobgauge.loading.merge import get_latest_exports
from jobgauge.loading.normalize import (
    clean_columns,
    extract_categories,
    get_first_occurrences,
    filter_rows_with_id,
    get_source_columns,
    with_stored_names,
)
from jobgauge.operators.top_k import with_position
from jobgauge.operators.unions import union_all
from jobgauge.schema import CATEGORY_NAME, POSTING_ID
from jobgauge.sources.scratch import materialize
from jobgauge.sources.store import TableStore
from jobgauge.streaming.keyed_table import KeyedTable
from jobgauge.streaming.runner import publish_changes

LIVE_RANKING = "shortage_ranking"

_CONTRIBUTIONS = KeyedTable("contributions", [POSTING_ID])
_TOTALS = "category_totals"
_MEASURE_COLUMNS = (
    "number_of_vacancies",
    "total_applications",
    "total_views",
    "average_salary",
)


def _contributions(latest: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per posting, with its measures and one name for each of its category ids."""
    links = get_first_occurrences(
        extract_categories(latest), [POSTING_ID, "category_id"], [CATEGORY_NAME]
    )
    category_names = (
        with_stored_names(links, categories)
        .groupBy(POSTING_ID)
        .agg(collect_list(CATEGORY_NAME).alias("names"))
    )
    measures = filter_rows_with_id(latest).select(
        POSTING_ID, *clean_columns(*_MEASURE_COLUMNS)
    )
    return measures.join(category_names, POSTING_ID, "left")


def _signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    """Return deltas for the totals, with non-null counts to distinguish an all-null sum from 0."""
    exploded = contributions.selectExpr(
        "*", f"posexplode(names) AS (place, {CATEGORY_NAME})"
    )
    return exploded.selectExpr(
        CATEGORY_NAME,
        f"{sign}L * int(array_position(names, {CATEGORY_NAME}) = place + 1) AS total_job_postings",
        *(
            f"{sign}L * coalesce({s.expression}, 0) AS {name}"
            for name, s in SUMS.items()
        ),
        *(
            f"{sign}L * int({s.expression} IS NOT NULL) AS known_{name}"
            for name, s in SUMS.items()
        ),
    )


def _build_ranking(totals: DataFrame) -> DataFrame:
    sums = {name: expr(f"IF(known_{name} > 0, {name}, NULL)") for name in SUMS}
    scored = SHORTAGE_SIGNAL.apply(with_interest_ratios(totals.withColumns(sums)))
    projected = scored.select(CATEGORY_NAME, *SHORTAGE_SIGNAL.shown)
    return with_position(projected, [desc(SHORTAGE_SIGNAL.headline), CATEGORY_NAME])


def _update_ranking(
    categories: DataFrame, store: TableStore, latest: DataFrame
) -> None:
    current = materialize(_contributions(materialize(latest, store.spark), categories))
    terms = [_signed_deltas(current, 1)]
    if _TOTALS in store:
        previous = _CONTRIBUTIONS.current(store, among=current.select(POSTING_ID))
        terms += [_signed_deltas(previous, -1), store[_TOTALS]]
    sums = (
        F.sum(column).alias(column) for column in terms[0].drop(CATEGORY_NAME).columns
    )
    totals = union_all(terms).groupBy(CATEGORY_NAME).agg(*sums)

    store.replace(_TOTALS, totals.where("total_job_postings > 0"))
    store.replace(LIVE_RANKING, _build_ranking(store[_TOTALS]))
    _CONTRIBUTIONS.upsert(store, current)


def track_shortage_ranking(
    updates: DataFrame, categories: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Publish an updated ``shortage_ranking`` table to ``folder`` after each batch.

    Only each posting's latest export is used. Every category with all score inputs is ranked.
    """
    latest = get_latest_exports(
        updates, ["categories", *get_source_columns(*_MEASURE_COLUMNS)]
    )
    return publish_changes(
        latest, folder, partial(_update_ranking, categories), interval
    )
