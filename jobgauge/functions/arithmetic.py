"""Ratios, exact money arithmetic and exact weighted sums."""

import math
import operator
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

from jobgauge.schema import MONEY_TYPE


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator.cast("double"), denominator)


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a monetary amount."""
    return (cents * expr("0.01BD")).cast(MONEY_TYPE)


def weighted_sum(weights: Mapping[str, Fraction], divisor: Column) -> Column:
    """Return the weighted sum of integer-valued columns, divided by ``divisor``.

    The weights are scaled to a common denominator, so only the final division is inexact.
    Mathematically equal sums therefore produce identical doubles, and ranking ties are never
    broken by floating-point error, as they would be with ``0.7 * a + 0.3 * b``.
    """
    common_denominator = math.lcm(*(weight.denominator for weight in weights.values()))
    terms = (
        col(column) * float(weight * common_denominator)
        for column, weight in weights.items()
    )
    return reduce(operator.add, terms) / (divisor * float(common_denominator))
