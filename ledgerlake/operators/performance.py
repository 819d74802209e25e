"""Return and risk metrics for each user's portfolio."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    datediff,
    element_at,
    flatten,
    lit,
    sort_array,
    struct,
)

from ledgerlake.functions.money import from_cents, zero_if_null
from ledgerlake.functions.numerics import solve_irr_growth_factor
from ledgerlake.functions.sides import has_valid_side, notional, signed_by_side
from ledgerlake.operators.bars import get_daily_closes, build_trading_calendar
from ledgerlake.operators.holdings import compute_holding_values
from ledgerlake.operators.periods import (
    explode_period_blocks,
    build_close_histories,
    sum_by_period,
    with_closes_by_user,
)
from ledgerlake.operators.positions import POSITION_KEY, compute_position_totals
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage

DAYS_PER_YEAR = 365

# Bisection finds the annual growth factor between a 99% loss and 10x growth, to about 11 decimal places.
_GROWTH_BRACKET = (0.01, 10.0)
_BISECTION_ITERATIONS = 40

# The tail for 95% value at risk is the worst 1 in 20 scenarios.
_SCENARIOS_PER_TAIL_LOSS = 20


def _solve_annual_growth(cash_flows: Column) -> Column:
    def solve_batch(batch: pa.Array) -> pa.Array:
        years, amounts = (field.to_numpy() for field in batch.flatten().flatten())
        factors = solve_irr_growth_factor(
            amounts,
            years,
            batch.value_lengths().to_numpy(),
            _GROWTH_BRACKET,
            _BISECTION_ITERATIONS,
        )
        return pa.array(factors, from_pandas=True)

    return arrow_udf(solve_batch, "double")(cash_flows)


def money_weighted_return(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each user's annual growth factor (1 + IRR) from cash flows and final holdings, or null if none exists.

    Cash flows are netted per day first, so each user's array has at most one element per calendar day.
    """
    dates = trades.select(col("transaction_date").alias("day")).union(
        bars.select("price_date")
    )
    end_date = lit(dates.agg(F.max("day")).first()[0]).cast("date")
    trade_flows = trades.where(has_valid_side()).select(
        "user_id",
        datediff(end_date, "transaction_date").alias("days_before_end"),
        (-signed_by_side(notional())).alias("flow"),
    )
    terminal_flows = compute_holding_values(trades, bars).select(
        "user_id",
        lit(0).alias("days_before_end"),
        col("market_value").alias("flow"),
        "market_value",
    )
    dated_flow = struct((col("days_before_end") / DAYS_PER_YEAR).alias("years"), "flow")
    return (
        trade_flows.unionByName(terminal_flows, allowMissingColumns=True)
        .groupBy("user_id", "days_before_end")
        .agg(
            zero_if_null(F.sum("flow")).cast("double").alias("flow"),
            F.sum("market_value").alias("market_value"),
        )
        .groupBy("user_id")
        .agg(
            zero_if_null(F.sum("market_value")).alias("final_value"),
            collect_list(dated_flow).alias("flows"),
        )
        .select(
            "user_id",
            "final_value",
            _solve_annual_growth(sort_array("flows")).alias("annual_growth"),
        )
    )


def portfolio_value_at_risk(
    trades: DataFrame, bars: DataFrame, scenario_days: int = 250
) -> DataFrame:
    """Compute one-day 95% value at risk and expected shortfall for current holdings by historical simulation.

    Close prices are forward-filled, so a ticker's return is zero on days without a bar.
    """
    calendar = truncate_lineage(build_trading_calendar(bars))
    num_trading_days = calendar.count()
    num_scenarios = max(1, min(scenario_days, num_trading_days))
    tail_size = math.ceil(num_scenarios / _SCENARIOS_PER_TAIL_LOSS)

    start_period = lit(num_trading_days - num_scenarios)
    end_period = lit(num_trading_days - 1)
    histories = build_close_histories(
        get_daily_closes(bars).join(broadcast(calendar), "price_date"),
        num_trading_days - 1,
    )
    holdings = truncate_lineage(
        compute_position_totals(trades)
        .where(col("shares_held") > 0)
        .select(*POSITION_KEY, "shares_held")
    )
    market_value = col("shares_held") * from_cents(element_at("closes", -1))
    # Compute returns after the shuffle, because close prices compress much better.
    exposures = with_closes_by_user(
        holdings, histories, start_period - 1, end_period
    ).withColumns(
        {
            "value": market_value,
            "exposure": market_value.cast("double"),
            "period": start_period,
            "until": end_period,
        }
    )
    return_sql = "get(closes, {period} - priced_since) / get(closes, {period} - priced_since - 1) - 1"
    losses = array_compact(flatten(collect_list("periods.total")))
    return (
        sum_by_period(
            explode_period_blocks(exposures),
            "user_id",
            f"-exposure * coalesce({return_sql}, 0)",
            F.sum("value").alias("value"),
        )
        .groupBy("user_id")
        .agg(
            F.max("value").alias("portfolio_value"),
            F.slice(sort_array(losses, asc=False), 1, tail_size).alias("worst"),
        )
        .select(
            "user_id",
            "portfolio_value",
            element_at("worst", tail_size).alias("var_95"),
            (
                aggregate("worst", lit(0.0), lambda acc, loss: acc + loss) / tail_size
            ).alias("expected_shortfall"),
        )
    )
