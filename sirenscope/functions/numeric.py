"""Exact arithmetic for reported metrics.

Metrics are rounded half away from zero on their exact decimal value.  Means
and sums of measurements are taken over decimals, so neither partition order
nor binary floating point can move a rounded digit; ratios of counts are
rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT = DecimalType(38, 18)
WHOLE = DecimalType(38, 0)


#: Decimal text, with white space around it at most.  A cast alone also accepts "NaN", "Infinity" and "1d".
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def strict_number(text: Column) -> Column:
    """Text as double, NULL for NULL; other text than a number fails the job."""
    failure = F.raise_error(F.concat(F.lit("not a number: "), text))
    return F.when(text.isNull() | text.rlike(NUMBER_PATTERN), text.try_cast("double")).otherwise(failure)


def exact_mean(value: Column, scale: int) -> Column:
    """Aggregate: mean of non-NULL values, rounded half up to ``scale`` places."""
    return F.round(F.avg(value.cast(EXACT)), scale).cast("double")


def exact_sum(value: Column, scale: int) -> Column:
    """Aggregate: sum of non-NULL values (NULL if none), rounded to ``scale``."""
    return F.round(F.sum(value.cast(EXACT)), scale).cast("double")


def round_exact(value: Column, scale: int) -> Column:
    """Round one value half up on its decimal representation."""
    return F.round(value.cast(EXACT), scale).cast("double")


def scaled_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` in units of ``10**-scale``, rounded half away from zero.

    Integer inputs only; exact for any magnitude that fits a long.  NULL when
    ``den`` is zero or either side is NULL.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    magnitude = F.call_function(
        "div", F.abs(n) * (2 * 10**scale) + F.abs(d), F.abs(d) * 2
    )
    return F.when(d != 0, F.signum(n) * F.signum(d) * magnitude).cast("long")


def ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as double."""
    return scaled_ratio(num, den, scale) / F.lit(10**scale)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` in double precision, NULL when ``den`` is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))
