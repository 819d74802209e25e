"""Exact money arithmetic.

Sums and products use decimals or integer cents, so results do not depend on partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    signum,
    try_multiply,
    when,
)

# Enough precision for any number of shares at any price, summed over many positions.
WIDE_PRECISION = 36


def _div(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, divisor)


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column, precision: int = 18) -> Column:
    """Convert cents to a decimal amount. The default precision is the largest that Spark stores in a long."""
    return (cents * Decimal("0.01")).cast(f"decimal({precision},2)")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient of two integers or decimals, rounded half away from zero.

    Decimal division already rounds its result, so double rounding can be off by one in the last place.
    Truncating to one extra digit avoids this. Returns null for a zero denominator. The unscaled quotient
    must fit in a bigint, which holds for prices and percentages; `rounded_mean` has no such limit.
    """
    working_scale = scale + 1
    unscaled_quotient = _div(numerator * 10**working_scale, nullif(denominator, lit(0)))
    return F.round(unscaled_quotient * lit(Decimal(1).scaleb(-working_scale)), scale)


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Compute `amount * part / total` on integers in a form that rounds exactly; null if `total` is zero.

    The result is a multiple of 0.25 on the same side of every multiple of 0.5 as the true quotient, so both round
    to the same integer, even after adding an integer offset. Falls back to slower decimal division only
    when an operand overflows a bigint.
    """

    def quotient_in_quarters(doubled_dividend: Column, divisor: Column) -> Column:
        return _div(doubled_dividend, divisor) * 2 + (
            signum(doubled_dividend % divisor) * signum(divisor)
        ).cast("long")

    divisor = when(total != 0, total)
    long_result = quotient_in_quarters(
        try_multiply(amount * 2, part), divisor.try_cast("long")
    )
    return coalesce(
        long_result,
        quotient_in_quarters(amount.cast("decimal(19,0)") * 2 * part, divisor),
    ) * Decimal("0.25")


def rounded_mean(value: Column, scale: int) -> Column:
    """Aggregate non-null values to their exact mean, rounded half away from zero."""
    total = F.sum(value)
    count = when(F.count(value) > 0, F.count(value))
    return _div(total, count) + rounded_ratio(total % count, count, scale)


def percent_change(new_price: Column, old_price: Column, scale: int) -> Column:
    """Return the percentage change from `old_price` to `new_price`, or null if `old_price` is zero."""
    return rounded_ratio(
        to_cents(new_price - old_price) * 100, to_cents(old_price), scale
    )


def growth_factor(new_price: Column, old_price: Column) -> Column:
    """Return `new_price / old_price` as a double. Dividing integer cents keeps equal ratios exactly equal."""
    return to_cents(new_price) / to_cents(old_price)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with zero."""
    return coalesce(value, lit(0))
