"""Estimate each employer's pay premium, controlling for category and position level.

Ridge regression decomposes log pay into an employer effect and a role effect. Given the role
effects, an employer's effect is its regularized mean residual. The employer effects can therefore
be eliminated, and the remaining system is solved by the conjugate gradient method. All vectors are
stored in DataFrames, so there is no limit on the number of employers or roles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, struct

from jobgauge.analysis.selection import USABLE_SALARY
from jobgauge.operators.joins import find_hot_keys, lookup_join
from jobgauge.schema import POSTING_ID
from jobgauge.sources.scratch import materialize, materialized, release

# The solver stops once every effect is guaranteed to be within this distance of the optimum.
_TOLERANCE = 1e-4


def _aggregate_by_employer_role(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Return the row count ``n`` and the sum of centered log pay ``y`` per employer and role."""
    first_category = F.min(struct("category_order", "category_id"))["category_id"]
    main_categories = links.groupBy(POSTING_ID).agg(first_category.alias("category_id"))
    eligible = postings.where(f"company_id IS NOT NULL AND {USABLE_SALARY}")
    pay_stats = materialize(
        lookup_join(eligible, main_categories, POSTING_ID)
        .groupBy(
            "company_id",
            concat_ws("/", "category_id", "position_level_id").alias("role"),
        )
        .agg(expr("double(count(*)) AS n"), expr("sum(ln(average_salary)) AS y"))
    )
    (mean,) = pay_stats.selectExpr("sum(y) / sum(n)").first()
    return pay_stats.withColumn("y", col("y") - col("n") * (mean or 0.0))


def _employer_effects(pay_stats: DataFrame, target: str, penalty: float) -> DataFrame:
    """Estimate each employer's effect from ``target``, the residual sum per employer and role."""
    return pay_stats.groupBy("company_id").agg(
        expr("bigint(sum(n)) AS posting_rows"),
        expr(f"sum({target}) / (sum(n) + {penalty}D) AS employer_effect"),
    )


def _role_residuals(pay_stats: DataFrame, target: str, penalty: float) -> DataFrame:
    """Return the residual of ``target`` per role after subtracting the employer effects.

    ``diagonal`` is the role's diagonal entry in the system, used as the Jacobi preconditioner.
    """
    return (
        pay_stats.join(_employer_effects(pay_stats, target, penalty), "company_id")
        .groupBy("role")
        .agg(
            expr(f"sum({target} - n * employer_effect) AS remainder"),
            expr(
                f"sum(n - n * n / (posting_rows + {penalty}D)) + {penalty}D AS diagonal"
            ),
        )
    )


def _solve_role_effects(
    pay_stats: DataFrame, penalty: float, max_passes: int
) -> DataFrame:
    checkpoint = materialize(_role_residuals(pay_stats, "y", penalty))
    hot_keys = find_hot_keys(pay_stats, checkpoint, "role")
    state = checkpoint.selectExpr(
        "role",
        "diagonal",
        "0D AS effect",
        "remainder AS residual",
        "remainder / diagonal AS heading",
    )
    for _ in range(max_passes):
        stats_with_direction = lookup_join(
            pay_stats, state.select("role", "heading"), "role", hot=hot_keys
        )
        matvec = _role_residuals(stats_with_direction, "n * heading", penalty).drop(
            "diagonal"
        )
        previous_checkpoint = checkpoint
        checkpoint = materialize(state.join(matvec, "role"))
        release(previous_checkpoint)
        state = checkpoint.selectExpr(
            "* EXCEPT (remainder)", f"remainder + {penalty}D * heading AS q"
        )
        max_residual, residual_norm_sq, curvature, cross_term, q_norm_sq = (
            state.selectExpr(
                "max(abs(residual))",
                "sum(residual * residual / diagonal)",
                "sum(heading * q)",
                "sum(residual * q / diagonal)",
                "sum(q * q / diagonal)",
            ).first()
        )
        # The penalty makes the system diagonally dominant, so the residuals bound the error.
        if not max_residual or max_residual / penalty <= _TOLERANCE:
            return state.select("role", "effect")

        step = residual_norm_sq / curvature
        next_norm_sq = residual_norm_sq - 2 * step * cross_term + step**2 * q_norm_sq
        residual = col("residual") - col("q") * step
        direction = col("heading")
        state = state.select(
            "role",
            "diagonal",
            (col("effect") + direction * step).alias("effect"),
            residual.alias("residual"),
            (
                residual / col("diagonal")
                + direction * (next_norm_sq / residual_norm_sq)
            ).alias("heading"),
        )
    raise RuntimeError(f"The pay premiums did not converge in {max_passes} passes")


@materialized
def employer_pay_premiums(
    postings: DataFrame, links: DataFrame, penalty: float = 5.0, max_passes: int = 1000
) -> DataFrame:
    """Estimate each employer's ``pay_factor``, where 1.1 means 10% above typical pay for its roles.

    A role is a posting's first category and its position level. Only plausible salaries are used.
    ``penalty`` must be positive and shrinks employers with few postings toward a factor of 1.
    Raises ``RuntimeError`` if the solver does not converge within ``max_passes`` iterations.
    """
    pay_stats = _aggregate_by_employer_role(postings, links)
    stats_with_effects = lookup_join(
        pay_stats, _solve_role_effects(pay_stats, penalty, max_passes), "role"
    )
    return _employer_effects(stats_with_effects, "y - n * effect", penalty).selectExpr(
        "company_id", "posting_rows", "exp(employer_effect) AS pay_factor"
    )
