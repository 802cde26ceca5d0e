"""Interpret rankings: diagnose shortage signals and measure sensitivity to score weights."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from jobgauge.analysis.reports import TOP_N
from jobgauge.analysis.scores import Score
from jobgauge.schema import CATEGORY_NAME

# Percentile ranks above this threshold count as high.
HIGH_SCORE = 50


def shortage_diagnosis(scored: DataFrame) -> DataFrame:
    """Say for each category of the shortage scores why applicants may be staying away.

    High demand and weak interest point to a lack of skills if pay is high as well, and to an
    unattractive offer if it isn't.
    """
    diagnosis_sql = f"""CASE
        WHEN least(demand_score, weak_interest_score) <= {HIGH_SCORE} THEN 'no_signal'
        WHEN salary_attractiveness_score > {HIGH_SCORE} THEN 'skill_shortage'
        ELSE 'under_attractive'
    END AS diagnosis"""
    return scored.selectExpr(
        CATEGORY_NAME,
        "demand_score",
        "weak_interest_score",
        "salary_attractiveness_score",
        diagnosis_sql,
    )


def weight_sensitivity(scored: DataFrame, score: Score, steps: int = 10) -> DataFrame:
    """Return each scored category's best and worst rank over a grid of final score weights.

    Weights are multiples of ``1 / steps`` that sum to 1. Tied scores share a rank.
    """
    components = list(score.components[score.headline])
    grid = [
        w for w in product(range(steps + 1), repeat=len(components)) if sum(w) == steps
    ]
    grid_sql = ", ".join(f"array{weights}" for weights in grid)
    weighted_sum_sql = " + ".join(
        f"weights[{i}] * {col}" for i, col in enumerate(components)
    )
    # Scaled by the category count, a weighted sum of ranks is a short decimal plus floating-point
    # error, which rounding removes.
    points_sql = (
        f"round(({weighted_sum_sql}) * count(*) OVER (PARTITION BY weighting), 5)"
    )
    return (
        scored.selectExpr(
            "*", f"rank() OVER (ORDER BY {score.headline} DESC) AS default_rank"
        )
        .selectExpr("*", f"posexplode(array({grid_sql})) AS (weighting, weights)")
        .selectExpr("*", f"{points_sql} AS points")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY weighting ORDER BY points DESC) AS place"
        )
        .groupBy(lit(score.name).alias("score_name"), CATEGORY_NAME, "default_rank")
        .agg(
            F.min("place").alias("best_rank"),
            F.max("place").alias("worst_rank"),
            expr(f"int(count_if(place <= {TOP_N})) AS top_ten_weightings"),
        )
    )
