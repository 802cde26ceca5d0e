"""The career opportunity score and the talent shortage signal.

Both turn five measures into percentage ranks and blend them. Ranks are relative to the groups
that are scored together, so another selection or threshold changes every score.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import Measure, standard_measures
from jobgauge.analysis.reports import TOP_N
from jobgauge.analysis.series import rank_by
from jobgauge.functions.arithmetic import weighted_sum
from jobgauge.operators.ranks import RankSpec, doubled_ranks, doubled_ranks_distributed
from jobgauge.operators.top_k import with_position
from jobgauge.schema import CATEGORY_NAME

# Minimum number of distinct postings a category needs to be scored.
MIN_POSTINGS = 100

Weights = Mapping[str, float]


@dataclass(frozen=True)
class Score:
    """A score definition whose ``components`` are measure ranks or weighted sums of earlier ones.

    The last component is the final score. ``shown`` lists the ranking's output columns, and
    ``sort_keys`` the columns it can be sorted by. ``also_required`` measures aren't ranked, but
    must be non-null for a group to be scored.
    """

    name: str
    components: Mapping[str, RankSpec | Weights]
    shown: Sequence[str]
    sort_keys: Sequence[str]
    also_required: Sequence[str] = ()

    @property
    def headline(self) -> str:
        """The name of the final score column."""
        return list(self.components)[-1]

    @property
    def ranking_name(self) -> str:
        """The name of the report that ranks categories by this score."""
        return f"{self.name}_ranking"

    @property
    def inputs(self) -> dict[str, Measure]:
        """The measures required to score a group."""
        return standard_measures(
            *(rank.column for rank in self._ranks.values()), *self.also_required
        )

    @property
    def measures(self) -> dict[str, Measure]:
        """The input measures plus those displayed in the ranking."""
        return self.inputs | standard_measures(
            *(c for c in self.shown if c not in self.components)
        )

    def reweighted(self, **weight_overrides: Weights) -> "Score":
        """Return a copy of this score with new weights for the named components."""
        for name, weights in weight_overrides.items():
            component = self.components.get(name)
            if not isinstance(component, Mapping) or set(component) != set(weights):
                raise ValueError(f"{name} is not a blend of {', '.join(weights)}")
        return replace(self, components={**self.components, **weight_overrides})

    def apply(
        self,
        groups: DataFrame,
        min_postings: int | Column = 0,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add a column for each component, with ranks partitioned by ``within``.

        Expects one row of ``inputs`` per category in each partition. Rows with too few postings
        or a null input are dropped before ranking.
        """
        ranked_df = doubled_ranks(
            self._scorable(groups, min_postings), self._ranks, within
        )
        return ranked_df.select(*groups.columns, *self._columns())

    def apply_distributed(self, groups: DataFrame, min_postings: int = 0) -> DataFrame:
        """Score like ``apply``, using distributed ranks for high-cardinality keys like employer."""
        ranked_df = doubled_ranks_distributed(
            self._scorable(groups, min_postings), self._ranks
        )
        return ranked_df.select(*groups.columns, *self._columns())

    def ranking(
        self,
        scored_df: DataFrame,
        n: int = TOP_N,
        sort_key: str | None = None,
        ascending: bool = False,
    ) -> DataFrame:
        """Return the first ``n`` scored categories, by default in descending final score order."""
        return rank_by(
            scored_df.select(CATEGORY_NAME, *self.shown),
            sort_key or self.headline,
            ascending,
            n,
        )

    @property
    def _ranks(self) -> dict[str, RankSpec]:
        return {
            f"_{name}": c
            for name, c in self.components.items()
            if isinstance(c, RankSpec)
        }

    def _scorable(self, groups: DataFrame, min_postings: int | Column) -> DataFrame:
        return filter_by_min_postings(groups, min_postings).dropna(
            subset=list(self.inputs)
        )

    def _rank_weights(self, name: str) -> dict[str, Fraction]:
        """Recursively expand a component into exact weights on its doubled-rank columns."""
        component = self.components[name]
        if isinstance(component, RankSpec):
            return {f"_{name}": Fraction(100, 2)}
        weights = Counter()
        for subcomponent, weight in component.items():
            for rank_col, rank_weight in self._rank_weights(subcomponent).items():
                weights[rank_col] += Fraction(weight).limit_denominator() * rank_weight
        return weights

    def _columns(self) -> list[Column]:
        row_count = col("ranked_rows")
        return [
            weighted_sum(self._rank_weights(c), row_count).alias(c)
            for c in self.components
        ]


OPPORTUNITY = Score(
    name="opportunity",
    components={
        "posting_score": RankSpec("total_job_postings"),
        "vacancy_score": RankSpec("total_vacancies"),
        "demand_score": {"posting_score": 0.5, "vacancy_score": 0.5},
        "salary_score": RankSpec("median_average_salary"),
        "low_experience_score": RankSpec(
            "median_min_years_experience", ascending=False
        ),
        "entry_level_score": RankSpec("entry_level_share"),
        "accessibility_score": {"low_experience_score": 0.5, "entry_level_score": 0.5},
        "opportunity_score": {
            "demand_score": 0.4,
            "salary_score": 0.3,
            "accessibility_score": 0.3,
        },
    },
    shown=(
        "total_job_postings",
        "total_vacancies",
        "median_average_salary",
        "median_min_years_experience",
        "entry_level_share_percent",
        "demand_score",
        "salary_score",
        "accessibility_score",
        "opportunity_score",
    ),
    sort_keys=(
        "opportunity_score",
        "demand_score",
        "salary_score",
        "accessibility_score",
        "total_job_postings",
        "total_vacancies",
        "median_average_salary",
        "entry_level_share_percent",
    ),
)

# Salary has no weight in the signal, but it is ranked for context and so must also be non-null.
SHORTAGE = Score(
    name="shortage",
    components={
        "posting_demand_score": RankSpec("total_job_postings"),
        "vacancy_demand_score": RankSpec("total_vacancies"),
        "demand_score": {"posting_demand_score": 0.5, "vacancy_demand_score": 0.5},
        "low_application_score": RankSpec("applications_per_vacancy", ascending=False),
        "low_view_score": RankSpec("views_per_posting", ascending=False),
        "weak_interest_score": {"low_application_score": 0.7, "low_view_score": 0.3},
        "salary_attractiveness_score": RankSpec("median_average_salary"),
        "talent_shortage_signal_score": {
            "demand_score": 0.6,
            "weak_interest_score": 0.4,
        },
    },
    shown=(
        "total_job_postings",
        "total_vacancies",
        "total_applications",
        "applications_per_vacancy",
        "views_per_posting",
        "median_average_salary",
        "demand_score",
        "weak_interest_score",
        "salary_attractiveness_score",
        "talent_shortage_signal_score",
    ),
    sort_keys=(
        "talent_shortage_signal_score",
        "demand_score",
        "weak_interest_score",
        "total_vacancies",
        "applications_per_vacancy",
        "median_average_salary",
    ),
)

SCORES = (OPPORTUNITY, SHORTAGE)

# Same signal and groups as SHORTAGE, but omits the salary rank to avoid computing its median.
SHORTAGE_SIGNAL = Score(
    name=SHORTAGE.name,
    components={
        n: c
        for n, c in SHORTAGE.components.items()
        if n != "salary_attractiveness_score"
    },
    shown=(
        "total_job_postings",
        "total_vacancies",
        "applications_per_vacancy",
        SHORTAGE.headline,
    ),
    sort_keys=(SHORTAGE.headline,),
    also_required=("salaried_rows",),
)

SUMMARY_MEASURES = standard_measures(
    "total_job_postings",
    "total_vacancies",
    "median_average_salary",
    "median_min_years_experience",
    "entry_level_job_postings",
    "entry_level_share",
)
SHORTAGE_MEASURES = standard_measures(
    "total_job_postings",
    "total_vacancies",
    "total_applications",
    "total_views",
    "median_average_salary",
    "applications_per_vacancy",
    "applications_per_posting",
    "views_per_posting",
)


def filter_by_min_postings(groups: DataFrame, min_postings: int | Column) -> DataFrame:
    """Return the groups with at least ``min_postings`` distinct postings."""
    return groups.where(col("total_job_postings") >= min_postings)


def category_summary(market: Market, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Summarize demand, salary, experience and entry-level share per category.

    Categories with fewer than ``min_postings`` postings are excluded.
    """
    summary = filter_by_min_postings(market.by_category(SUMMARY_MEASURES), min_postings)
    return summary.orderBy(desc("total_job_postings"), CATEGORY_NAME)


def shortage_metrics(market: Market) -> DataFrame:
    """Return demand, applicant interest and median salary per category. Ratios use the totals."""
    return market.by_category(SHORTAGE_MEASURES)


def shortage_candidates(
    metrics: DataFrame, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Rank ``shortage_metrics`` rows by total vacancies, descending.

    Rows below ``min_postings`` or with a null ``applications_per_vacancy`` are excluded.
    """
    eligible_df = filter_by_min_postings(metrics, min_postings).where(
        "applications_per_vacancy IS NOT NULL"
    )
    return with_position(eligible_df, [desc("total_vacancies"), CATEGORY_NAME])


def category_scores(
    market: Market, score: Score, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return the score's measures and components for every scorable category."""
    return score.apply(market.by_category(score.measures), min_postings)


def opportunity_ranking(
    market: Market,
    min_postings: int = MIN_POSTINGS,
    sort_key: str | None = None,
    ascending: bool = False,
    n: int = TOP_N,
) -> DataFrame:
    """Rank categories by opportunity score, which combines demand, salary and accessibility."""
    return OPPORTUNITY.ranking(
        category_scores(market, OPPORTUNITY, min_postings), n, sort_key, ascending
    )


def shortage_ranking(
    market: Market,
    min_postings: int = MIN_POSTINGS,
    sort_key: str | None = None,
    ascending: bool = False,
    n: int = TOP_N,
) -> DataFrame:
    """Rank categories by shortage signal: high hiring demand with weak applicant interest."""
    return SHORTAGE.ranking(
        category_scores(market, SHORTAGE, min_postings), n, sort_key, ascending
    )
