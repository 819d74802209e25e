"""Share and cash impact of staged trades by side. Only the exact values BUY and SELL are valid sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

BUY = "BUY"
SELL = "SELL"
SIDES = (BUY, SELL)


def is_buy() -> Column:
    return col("transaction_type") == BUY


def is_sell() -> Column:
    return col("transaction_type") == SELL


def has_valid_side() -> Column:
    return col("transaction_type").isin(*SIDES)


def signed_by_side(quantity: Column) -> Column:
    """Return `quantity` for buys, `-quantity` for sells, and null for any other transaction type."""
    return when(is_buy(), quantity).when(is_sell(), -quantity)


def signed_shares() -> Column:
    """Return the change in position size caused by a trade."""
    return signed_by_side(col("shares_traded"))


def cash_impact() -> Column:
    """Return the change in the user's cash balance caused by a trade."""
    return -signed_by_side(col("trade_value"))


def buy_value_or_zero(column: str) -> Column:
    """Return the column value for buys and zero otherwise."""
    return when(is_buy(), col(column)).otherwise(0)


def sell_value_or_zero(column: str) -> Column:
    """Return the column value for sells and zero otherwise."""
    return when(is_sell(), col(column)).otherwise(0)


def notional() -> Column:
    """Return shares times price, which the reported trade value only approximates."""
    return col("shares_traded") * col("price_per_share")
