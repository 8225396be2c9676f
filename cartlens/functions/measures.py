"""Business metric definitions shared by reports, and exact rounding helpers.

Rounding a double is unreliable at ties (1.005 is stored as 1.00499...), so sums and ratios are
kept as decimals, rounded half away from zero, and only then cast to double.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when
from pyspark.sql.types import DoubleType

ENGAGED_MINUTES = 5


def is_completed() -> Column:
    """Return whether the purchase attempt completed."""
    return col("purchase_status") == "completed"


def is_in_cart() -> Column:
    """Return whether the product is in the cart, pending payment."""
    return col("purchase_status") == "pending"


def is_engaged() -> Column:
    """Return whether the session lasted longer than ``ENGAGED_MINUTES``."""
    return col("session_duration_minutes") > ENGAGED_MINUTES


def is_active() -> Column:
    """Return whether the account is flagged as active."""
    return col("is_active") == "yes"


def is_churned() -> Column:
    """Return whether the account is flagged as inactive."""
    return col("is_active") == "no"


def revenue() -> Column:
    """Return a row's revenue: its price if the purchase completed, else 0."""
    return when(is_completed(), col("price")).otherwise(0)


def sum_or_zero(value: Column) -> Column:
    """Sum ``value`` without casting it; 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def round_amount(amount: Column) -> Column:
    """Round an amount of any magnitude to two decimal places and cast it to double."""
    return F.round(amount, 2).cast("double")


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return ``numerator / denominator``, rounded exactly; null if ``denominator`` is 0.

    The numerator is first cast to six decimal places to remove floating-point summation error.
    If that overflows, double division is used, as such values have no fraction left to round.
    """
    rounded = F.round(
        try_divide(numerator.try_cast("decimal(26,6)"), denominator), places
    )
    return coalesce(
        rounded.cast("double"), try_divide(numerator.cast("double"), denominator)
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals; null if ``total`` is 0."""
    return round_amount(try_divide(part.cast("decimal(19,0)") * 100, total))


def unrounded_percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` in full precision; null if ``total`` is 0."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def mean(value: Column, sum_fn: Callable[[Column], Column] = F.sum) -> Column:
    """Average the non-null values to two decimal places, summing with ``sum_fn``."""
    return ratio(sum_fn(value), count(value))


def unrounded_mean(value: Column) -> Column:
    """Average the values in full precision; ``avg`` would limit a decimal to six places."""
    return try_divide(F.sum(value), count(value)).cast("double")


def rate(condition: Column) -> Column:
    """Return the percentage of rows that meet ``condition``, to two decimal places."""
    return percentage(count_if(condition), count("*"))


def stable_sum(value: Column) -> Column:
    """Sum doubles independently of row order; 0 if there are no non-null values.

    Values are summed as decimals. Only those that overflow the decimal type are summed as doubles.
    """
    as_decimal = value.try_cast("decimal(28,12)")
    return sum_or_zero(as_decimal).cast("double") + sum_or_zero(
        when(as_decimal.isNull(), value)
    )


def money_sum(df: DataFrame) -> Callable[[Column], Column]:
    """Return an exact ``sum`` aggregate for amounts derived from the ``price`` column of ``df``.

    Warehouse prices are decimals. Cleaned raw prices are doubles with any number of decimal
    places, and are summed as decimals without being rounded to cents first.
    """
    if df.schema["price"].dataType == DoubleType():
        return lambda value: when(count(value) > 0, stable_sum(value))
    return F.sum
