"""Null-safe casts for exported text. Unparseable values become null instead of raising.

Every cast is guarded by a regex. Spark's built-in casts are too permissive for the export format
(``2024`` parses as a date), and a failing ``try_cast`` costs an exception per cell.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

from jobgauge.schema import MONEY_TYPE

_DIGITS = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER = rf"^\s*[+-]?(?![0.]*[eE]){_DIGITS}(?:[eE][+-]?0*\d{{1,4}})?\s*\z"
# Zero values that break a decimal cast: it treats 0e50 as an overflow and hangs on 1e-99999999.
_EXTREME_ZERO = rf"^\s*[+-]?(?=[0.]*[eE]|[\d.]*[eE]-){_DIGITS}[eE][+-]?\d+\s*\z"

_YEAR_FIRST = r"^\s*(?!0000)\d{4}[-/]\d{1,2}[-/]\d{1,2}(?:[ T]\d|\s*\z)"
_DAY_FIRST = r"^\s*(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\s*\z"


def _safe_decimal(text: Column, decimal_type: str) -> Column:
    number = when(text.rlike(_NUMBER), text).when(text.rlike(_EXTREME_ZERO), "0")
    return number.try_cast(decimal_type)


def safe_int(text: Column) -> Column:
    """Cast decimal text to int, rounding half away from zero: ``2.5`` is 3, ``1,000`` is null."""
    return _safe_decimal(text, "decimal(10,0)").try_cast("int")


def safe_money(text: Column) -> Column:
    """Cast decimal text to a monetary amount, rounding half away from zero to cents."""
    return _safe_decimal(text, MONEY_TYPE)


def safe_date(text: Column) -> Column:
    """Parse a year-first date with an optional time, or a day/month/year date without one."""
    year_first = when(text.rlike(_YEAR_FIRST), replace(text, lit("/"), lit("-")))
    normalized = year_first.when(
        text.rlike(_DAY_FIRST), regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
    )
    return normalized.try_cast("date")


SAFE_CASTS = {"int": safe_int, MONEY_TYPE: safe_money, "date": safe_date}
