"""Exact arithmetic on monetary amounts, which always have four decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

AMOUNT_TYPE = "decimal(18,4)"
NET_AMOUNT_TYPE = "decimal(20,4)"
TOTAL_TYPE = "decimal(30,4)"

_UNIT = Decimal("0.0001")
_UNITS_PER_DOLLAR = 10_000


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or zero if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning zero if none match."""
    return or_zero(F.sum(when(condition, value)))


def to_scaled_units(value: Column | str) -> Column:
    """Scale an amount or count by 10,000 so that it is a whole number."""
    column = col(value) if isinstance(value, str) else value
    return column * lit(_UNITS_PER_DOLLAR).cast("long")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts or counts, returning a double, or null if the denominator is zero.

    Both operands are scaled to whole numbers before the cast to double, so only the division
    rounds, and equal fractions such as 0.3 / 3 and 0.1 / 1 compare equal and sort as ties.
    """
    return try_divide(
        to_scaled_units(numerator).cast("double"),
        to_scaled_units(denominator).cast("double"),
    )


def approx_ratio(numerator: Column, denominator: Column) -> Column:
    """Approximate `ratio` to about 15 significant digits, cheaply enough to compute for every sale."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_pct(current: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `current`, or null if `base` is null or zero."""
    return ratio(current - base, base) * 100


def share_remainder(amount: Column, parts: Column) -> Column:
    """Return the remainder after splitting `amount` into `parts` equal four-decimal shares, keeping its sign."""
    return amount % (parts * lit(_UNIT))


def truncated_share(amount: Column, parts: Column) -> Column:
    """Return `amount / parts`, truncated toward zero to four decimal places."""
    return ((amount - share_remainder(amount, parts)) / parts).cast(TOTAL_TYPE)


def rounded_share(amount: Column, parts: Column) -> Column:
    """Return `amount / parts`, rounded half away from zero to four decimal places.

    Avoids double rounding: Spark rounds a high-precision quotient to six decimal places, and
    rounding that again would turn 0.00004996 into 0.0001.
    """
    should_round_away = F.abs(share_remainder(amount, parts)) * 2 >= parts * lit(_UNIT)
    adjustment = when(~should_round_away, 0).when(amount < 0, -_UNIT).otherwise(_UNIT)
    return (truncated_share(amount, parts) + adjustment).cast(TOTAL_TYPE)
