"""Report measure definitions and the aggregation that computes any set of them.

A posting id may have duplicate rows. It counts as one posting, while sums and medians include
all of its rows. Sums and medians ignore nulls and are null if there are no non-null values.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from jobgauge.analysis.links import CategoryLinks
from jobgauge.functions.arithmetic import from_cents, safe_ratio, to_cents
from jobgauge.operators.joins import collapse_hot_key_duplicates, will_broadcast
from jobgauge.operators.order_statistics import counts_around_medians, doubled_medians
from jobgauge.schema import POSTING_ID
from jobgauge.sources.scratch import materialize

ENTRY_LEVEL_YEARS = 1


@dataclass(frozen=True)
class PostingCount:
    """The count of distinct posting ids with at least one row matching a SQL condition."""

    condition: str = "true"


@dataclass(frozen=True)
class Total:
    """The sum of a SQL expression."""

    expression: str


@dataclass(frozen=True)
class Median:
    """The exact median of an integer or monetary expression. Money is truncated to cents."""

    expression: str
    money: bool = False


@dataclass(frozen=True)
class Ratio:
    """The ratio of two measures multiplied by ``scale``, or null if the denominator is zero."""

    numerator: PostingCount | Total
    denominator: PostingCount | Total
    scale: int = 1


Measure = PostingCount | Total | Median | Ratio


def is_entry_level(max_years: int = ENTRY_LEVEL_YEARS) -> str:
    """Return the SQL predicate for entry-level postings. Null experience does not match."""
    return f"minimum_years_experience <= {max_years:d}"


POSTINGS = PostingCount()
ENTRY_LEVEL_POSTINGS = PostingCount(is_entry_level())
VACANCIES = Total("number_of_vacancies")
APPLICATIONS = Total("total_applications")
VIEWS = Total("total_views")

SUMS = {
    "total_vacancies": VACANCIES,
    "total_applications": APPLICATIONS,
    "total_views": VIEWS,
    "salaried_rows": Total("IF(average_salary IS NULL, NULL, 1)"),
}
STANDARD_MEASURES: Mapping[str, Measure] = {
    "total_job_postings": POSTINGS,
    "entry_level_job_postings": ENTRY_LEVEL_POSTINGS,
    **SUMS,
    "median_average_salary": Median("average_salary", money=True),
    "median_min_years_experience": Median("minimum_years_experience"),
    "entry_level_share": Ratio(ENTRY_LEVEL_POSTINGS, POSTINGS),
    "entry_level_share_percent": Ratio(ENTRY_LEVEL_POSTINGS, POSTINGS, scale=100),
    "applications_per_vacancy": Ratio(APPLICATIONS, VACANCIES),
    "applications_per_posting": Ratio(APPLICATIONS, POSTINGS),
    "views_per_posting": Ratio(VIEWS, POSTINGS),
}


def standard_measures(*names: str) -> dict[str, Measure]:
    """Return the named ``STANDARD_MEASURES`` in the order given."""
    return {name: STANDARD_MEASURES[name] for name in names}


def with_interest_ratios(totals_df: DataFrame) -> DataFrame:
    """Add applications per vacancy and views per posting to pre-aggregated totals."""
    return totals_df.withColumns(
        {
            "applications_per_vacancy": safe_ratio(
                "total_applications", "total_vacancies"
            ),
            "views_per_posting": safe_ratio("total_views", "total_job_postings"),
        }
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    links: CategoryLinks | None = None,
    two_pass_medians: bool = False,
) -> DataFrame:
    """Group by the non-null ``keys`` and compute one column per named measure.

    If ``links`` is given, it supplies the keys, and a row counts once per link of its posting id.
    Rows are then pre-aggregated before the join fans them out. Counts and sums are reduced to one
    row per id, which also avoids a shuffle for the distinct count, and hot ids are reduced to
    their distinct median inputs.

    One aggregation computes all counts and sums and another all medians, regardless of the number
    of measures. With ``two_pass_medians`` and few categories, a first pass locates the medians so
    that only nearby values are shuffled. This is worthwhile when there are several medians.
    """
    aliases = name_base_aggregates(measures)
    median_aliases = {
        agg: name for agg, name in aliases.items() if isinstance(agg, Median)
    }
    additive_aliases = {
        agg: name for agg, name in aliases.items() if agg not in median_aliases
    }

    agg_df = _totals(df, keys, additive_aliases or {POSTINGS: "_postings"}, links)
    if median_aliases:
        medians_df = _medians(df, keys, median_aliases, links, two_pass_medians)
        agg_df = agg_df.join(medians_df, list(keys), "left")
    return agg_df.select(
        *keys,
        *(finalize_measure(m, aliases).alias(name) for name, m in measures.items()),
    )


def _parts(measures: Mapping[str, Measure]) -> Iterator[Measure]:
    for measure in measures.values():
        if isinstance(measure, Ratio):
            yield from (measure.numerator, measure.denominator)
        else:
            yield measure


def name_base_aggregates(measures: Mapping[str, Measure]) -> dict[Measure, str]:
    """Assign a column alias to each distinct count, sum and median that the measures need."""
    return {
        agg: f"_m{index}" for index, agg in enumerate(dict.fromkeys(_parts(measures)))
    }


def aggregate_per_posting(measure: PostingCount | Total) -> Column:
    """Aggregate one posting id's contribution to a count or sum, or null if it has none."""
    if isinstance(measure, PostingCount):
        return expr(f"max(IF({measure.condition}, 1, NULL))")
    return expr(f"sum({measure.expression})")


def median_input(median: Median) -> Column:
    """Return the median's input expression as an integer, in cents for monetary values."""
    value = expr(median.expression)
    return to_cents(value) if median.money else value.cast("bigint")


def _totals(
    df: DataFrame,
    keys: Sequence[str],
    aliases: Mapping[Measure, str],
    links: CategoryLinks | None,
) -> DataFrame:
    posting_aggs = [
        aggregate_per_posting(agg).alias(name) for agg, name in aliases.items()
    ]
    group_aggs = [
        (count if isinstance(agg, PostingCount) else F.sum)(name).alias(name)
        for agg, name in aliases.items()
    ]
    if links is None:
        per_posting_df = df.groupBy(*keys, POSTING_ID).agg(*posting_aggs)
    else:
        per_posting_df = (
            links.attach_to_ids(df.groupBy(POSTING_ID).agg(*posting_aggs))
            .groupBy(*keys, POSTING_ID)
            .agg(*(expr(f"sum({name}) AS {name}") for name in aliases.values()))
        )
    return per_posting_df.groupBy(*keys).agg(*group_aggs)


def _medians(
    df: DataFrame,
    keys: Sequence[str],
    aliases: Mapping[Median, str],
    links: CategoryLinks | None,
    two_pass: bool,
) -> DataFrame:
    inputs = {name: median_input(median) for median, name in aliases.items()}
    if links is None:
        return doubled_medians(df, keys, inputs)

    hot_keys = links.hot_ids(df)
    collapsed_df = collapse_hot_key_duplicates(
        df.withColumns(inputs).select(POSTING_ID, *inputs), POSTING_ID, hot_keys
    )
    pairs_df = links.attach(collapsed_df, hot=hot_keys)
    if two_pass and will_broadcast(links.categories):
        pairs_df = counts_around_medians(pairs_df, keys, list(inputs), weight="copies")
        if df.is_cached:
            # Ranking reads these counts twice, and Spark won't reuse a shuffle over cached input.
            pairs_df = materialize(pairs_df)
    return doubled_medians(
        pairs_df, keys, {name: col(name) for name in inputs}, weight="copies"
    )


def finalize_measure(measure: Measure, aliases: Mapping[Measure, str]) -> Column:
    """Derive a measure from its ``name_base_aggregates`` columns, which hold doubled medians."""
    match measure:
        case Ratio(numerator, denominator, scale):
            return safe_ratio(
                expr(f"{aliases[numerator]} * {scale}"), aliases[denominator]
            )
        case Median(money=True):
            return from_cents(expr(f"{aliases[measure]} DIV 2"))
        case Median():
            return expr(f"{aliases[measure]} / 2")
        case _:
            return col(aliases[measure])
