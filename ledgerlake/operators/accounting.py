"""Realized gains under first-in-first-out (FIFO) and average-cost accounting.

Both are usually implemented as a sequential loop over a position's trades. This module uses running totals
instead, so a position of any size can be distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    datediff,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from ledgerlake.functions.money import to_cents, from_cents, prorate
from ledgerlake.functions.sides import (
    buy_value_or_zero,
    has_valid_side,
    is_buy,
    is_sell,
    signed_shares,
    sell_value_or_zero,
)
from ledgerlake.operators.positions import POSITION_KEY
from ledgerlake.toolkit.ordered import OrderedGroups

_TIME_ORDER_COLUMNS = (
    "traded_at",
    "transaction_type",
    "price_per_share",
    "shares_traded",
)


def _order_trades_by_time(trades: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        trades.where(has_valid_side()).select(*POSITION_KEY, *_TIME_ORDER_COLUMNS),
        POSITION_KEY,
        _TIME_ORDER_COLUMNS,
    )


def _column_for_side(buy_column: str, sell_column: str) -> Column:
    return when(is_buy(), col(buy_column)).otherwise(col(sell_column))


def fifo_realized_gains(trades: DataFrame) -> DataFrame:
    """Compute FIFO gains by matching the nth share sold to the nth share bought, even if it was bought later.

    Each trade covers an interval of its side's cumulative share count. With both sides' intervals sorted
    by start, each start begins one overlap between the current purchase and the current sale,
    so the work is linear in the number of trades.
    """
    return _match_fifo_lots(trades).drop("spoken_for")


def _match_fifo_lots(trades: DataFrame) -> DataFrame:
    """Match buy and sell lots. `spoken_for` is the greater of the two matched lots' cumulative share counts."""
    lot = struct("lot_no", "start", "end", "traded_at", "price_per_share")
    overlaps = (
        _order_trades_by_time(trades)
        .running_sum(
            purchases=is_buy().cast("long"),
            sales=is_sell().cast("long"),
            shares_bought=buy_value_or_zero("shares_traded"),
            shares_sold=sell_value_or_zero("shares_traded"),
        )
        .with_columns(
            lot_no=_column_for_side("purchases", "sales"),
            end=_column_for_side("shares_bought", "shares_sold"),
        )
        .with_columns(start=col("end") - col("shares_traded"))
        .regrouped(POSITION_KEY, ["start", "transaction_type"])
        .running_max(purchase=when(is_buy(), lot), sale=when(is_sell(), lot))
        .to_frame()
    )
    purchase, sale = col("purchase"), col("sale")
    buy_date = purchase["traded_at"].cast("date")
    sell_date = sale["traded_at"].cast("date")
    matched_shares = least(purchase["end"], sale["end"]) - col("start")
    return overlaps.where(
        purchase.isNotNull() & sale.isNotNull() & (matched_shares > 0)
    ).select(
        *POSITION_KEY,
        purchase["lot_no"].alias("buy_no"),
        sale["lot_no"].alias("sell_no"),
        buy_date.alias("buy_date"),
        sell_date.alias("sell_date"),
        matched_shares.alias("matched_shares"),
        datediff(sell_date, buy_date).alias("holding_days"),
        (
            matched_shares * (sale["price_per_share"] - purchase["price_per_share"])
        ).alias("realized_gain"),
        greatest(purchase["end"], sale["end"]).alias("spoken_for"),
    )


def wash_sales(trades: DataFrame, within_days: int = 30) -> DataFrame:
    """Find the days on which a user sold at a loss and bought other shares of the ticker shortly before or after.

    Losses come from `fifo_realized_gains`. Replacement shares are bought within `within_days` of the sale, belong to no
    lot sold at that loss, and are either still held after the day's last such sale or bought later. `loss_at_risk` is
    the portion of the loss they cover. It is an upper bound, since nearby sales may count the same replacement shares.
    """
    losses = _match_fifo_lots(trades).where(
        (col("realized_gain") < 0) & (col("holding_days") >= 0)
    )
    purchases = trades.where(is_buy()).select(
        *POSITION_KEY, col("transaction_date").alias("sell_date"), "shares_traded"
    )

    def sum_purchases_through(day_offset: int) -> Column:
        day_window = Window.partitionBy(*POSITION_KEY).orderBy(unix_date("sell_date"))
        return F.sum("purchased").over(
            day_window.rangeBetween(Window.unboundedPreceding, day_offset)
        )

    loss_shares = col("loss_shares")
    replacement_shares = sum_purchases_through(within_days) - greatest(
        sum_purchases_through(-within_days - 1), "spoken_for"
    )
    at_risk_cents = prorate(
        to_cents(col("loss")), least("replacement_shares", loss_shares), loss_shares
    )
    return (
        losses.unionByName(purchases, allowMissingColumns=True)
        .groupBy(*POSITION_KEY, "sell_date")
        .agg(
            F.sum("matched_shares").alias("loss_shares"),
            (-F.sum("realized_gain")).alias("loss"),
            F.max("spoken_for").alias("spoken_for"),
            F.sum("shares_traded").alias("purchased"),
        )
        .withColumn("replacement_shares", replacement_shares)
        .where((loss_shares > 0) & (col("replacement_shares") > 0))
        .select(*POSITION_KEY, "sell_date", loss_shares, "loss", "replacement_shares")
        .withColumn("loss_at_risk", from_cents(F.round(at_risk_cents)))
    )


def _cost_effect(
    average: Column, inherited: Column, realized: Column, exposure: Column
) -> Column:
    """Represent the effect of a run of trades as an affine function of the position's starting average cost x.

    After the run, the average cost is `average + inherited * x` and the realized gain is `realized - exposure * x`.
    """
    fields = {
        "average": average,
        "inherited": inherited,
        "realized": realized,
        "exposure": exposure,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def _apply_trade(run: Column, trade: Column) -> Column:
    held = trade.held_before
    shares = trade.shares
    price = trade.price
    average = (held * run.average + shares * price) / (held + shares)
    buy_effect = _cost_effect(
        average, run.inherited * held / (held + shares), run.realized, run.exposure
    )
    realized = run.realized + shares * (price - run.average)
    sell_effect = _cost_effect(
        run.average, run.inherited, realized, run.exposure + shares * run.inherited
    )
    return when(trade.buys, buy_effect).otherwise(sell_effect)


def _combine_runs(run: Column, later: Column) -> Column:
    return _cost_effect(
        later.average + later.inherited * run.average,
        later.inherited * run.inherited,
        run.realized + later.realized - later.exposure * run.average,
        run.exposure + later.exposure * run.inherited,
    )


def _reduce_runs(
    steps: DataFrame, run_no: Column, merge: Callable[[Column, Column], Column]
) -> DataFrame:
    """Reduce each numbered run of a position's consecutive steps to a single step."""
    identity = _cost_effect(*map(lit, (0.0, 1.0, 0.0, 0.0)))
    sorted_steps = sort_array(collect_list(struct("step_no", "step")))["step"]
    return steps.groupBy(*POSITION_KEY, run_no.alias("step_no")).agg(
        aggregate(sorted_steps, identity, merge).alias("step"),
        F.sum("change").alias("change"),
        F.max("unmatched").alias("unmatched"),
    )


def average_cost_positions(trades: DataFrame, run_length: int = 10_000) -> DataFrame:
    """Compute positions under average-cost accounting. Oversold shares count as unmatched, not as a short position.

    The cumulative unmatched shares equal the largest deficit in the net share count so far, which gives
    the holding before every trade. Runs of at most `run_length` trades can then be replayed
    independently, and their effects combined in two further aggregations.
    """
    net_shares = col("net_shares")
    unmatched_before = col("unmatched_before")
    step = struct(
        is_buy().alias("buys"),
        (net_shares - signed_shares() + unmatched_before).alias("held_before"),
        F.abs("change").alias("shares"),
        col("price_per_share").cast("double").alias("price"),
    )
    steps = (
        _order_trades_by_time(trades)
        .running_sum(step_no=lit(1), net_shares=signed_shares())
        .ordered_by("step_no")
        .running_max(unmatched_before=signed_shares() - net_shares)
        .to_frame()
        .withColumn("unmatched", greatest(unmatched_before, -net_shares))
        .withColumn("change", signed_shares() + col("unmatched") - unmatched_before)
        .withColumn("step", step)
    )
    run_no = floor(col("step_no") / run_length)
    runs = _reduce_runs(
        _reduce_runs(steps, run_no, _apply_trade), run_no, _combine_runs
    )
    return _reduce_runs(runs, lit("all"), _combine_runs).select(
        *POSITION_KEY,
        col("change").alias("shares_held"),
        when(col("change") > 0, col("step.average")).alias("average_cost"),
        F.round("step.realized", 6).alias("realized_pnl"),
        col("unmatched").alias("unmatched_shares"),
    )
