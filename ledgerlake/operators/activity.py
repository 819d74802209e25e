"""Trading activity by ticker, month and cohort, computed exactly or estimated from fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    last,
    lit,
    spark_partition_id,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)

from ledgerlake.functions.money import to_cents, from_cents, zero_if_null
from ledgerlake.functions.sides import (
    buy_value_or_zero,
    has_valid_side,
    notional,
    signed_shares,
    sell_value_or_zero,
)
from ledgerlake.functions.times import month_number, month_start
from ledgerlake.operators.bars import get_daily_closes
from ledgerlake.toolkit.scratch import truncate_lineage

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch is exact up to this many values. Beyond that, its rank error is within 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# For a frequent-items sketch tracking n items, count errors and omitted counts stay below this factor times rows / n.
_FREQUENT_ITEMS_ERROR = 6
# Large sketches are merged in two stages, so that no single task receives a sketch from every scan task.
_MERGE_BUCKETS = 512


def _with_month_start(trades: DataFrame) -> DataFrame:
    return trades.withColumn("month_start", trunc("transaction_date", "month"))


def _aggregate_with_subtotals(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate per month and ticker, per month, per ticker and overall. `grain` identifies the level."""
    grain = get(
        lit(["month_ticker", "month", "ticker", "all"]), grouping_id().cast("int")
    )
    totals = df.cube("month_start", "ticker").agg(*measures, grain.alias("grain"))
    return totals.select("grain", *totals.columns[:-1])


def trade_rollup(trades: DataFrame) -> DataFrame:
    """Compute trade counts, exact distinct users and turnover by month and ticker, with subtotals and a grand total."""
    per_user = _with_month_start(trades).groupBy("month_start", "ticker", "user_id")
    return _aggregate_with_subtotals(
        per_user.agg(
            count("*").alias("trade_count"),
            F.sum(buy_value_or_zero("trade_value")).alias("bought"),
            F.sum(sell_value_or_zero("trade_value")).alias("sold"),
        ),
        F.sum("trade_count").alias("trade_count"),
        count_distinct("user_id").alias("active_users"),
        zero_if_null(F.sum("bought")).alias("bought"),
        zero_if_null(F.sum("sold")).alias("sold"),
    )


def trader_sketches(trades: DataFrame) -> DataFrame:
    """Compute a trade count and a mergeable HyperLogLog sketch of users per month and ticker."""
    # Hash first, because the sketch ignores the empty string, which is a valid user id.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION)
    grouped = _with_month_start(trades).groupBy("month_start", "ticker")
    return grouped.agg(count("*").alias("trade_count"), user_sketch.alias("users"))


def approx_active_traders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users at every grain by merging `trader_sketches`, without rescanning trades."""
    return _aggregate_with_subtotals(
        sketches,
        F.sum("trade_count").alias("trade_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)


def approx_trade_value_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trade value quantiles per ticker and side, for setting size limits."""
    valid_trades = trades.where(has_valid_side() & col("trade_value").isNotNull())
    sketch = kll_sketch_agg_bigint(to_cents(col("trade_value")), _QUANTILE_SKETCH_SIZE)
    quantiles = {
        f"p{p}": from_cents(kll_sketch_get_quantile_bigint("sketch", lit(p / 100)))
        for p in percentiles
    }
    return (
        _with_merge_bucket(
            valid_trades.select(
                "ticker", col("transaction_type").alias("action"), "trade_value"
            )
        )
        .groupBy("ticker", "action", "lane")
        .agg(count("*").alias("trade_count"), sketch.alias("sketch"))
        .groupBy("ticker", "action")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .withColumns(quantiles)
        .drop("sketch")
    )


def approx_heavy_hitters(trades: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Find the users, tickers and positions with at least `min_fraction` of all trades, using single-scan sketches.

    The count error is below a quarter of `min_fraction`, so a threshold at three quarters of it includes every
    qualifying group and none below half of it.
    """
    max_items = math.ceil(_FREQUENT_ITEMS_ERROR / (min_fraction / 4))
    items = trades.select(
        col("user_id").alias("user"),
        "ticker",
        to_json(array("user_id", "ticker")).alias("user_ticker"),
    )
    top_k_exprs = (
        expr(f"approx_top_k(`{name}`, {max_items}, {max_items})").alias(name)
        for name in items.columns
    )
    bucket_counts = truncate_lineage(
        _with_merge_bucket(items)
        .groupBy("lane")
        .agg(count("*").alias("trades"), *top_k_exprs)
    )
    grain = col("grain")
    item = col("item")
    user_ticker = from_json("item", "array<string>")
    return (
        bucket_counts.unpivot("lane", items.columns, "grain", "frequent")
        .select(grain, inline("frequent"))
        .groupBy(grain, item)
        .agg(F.sum("count").alias("count"))
        .withColumn("total_trades", bucket_counts.agg(F.sum("trades")).scalar())
        .where(col("count") >= 0.75 * min_fraction * col("total_trades"))
        .select(
            grain,
            when(grain == "user", item)
            .when(grain == "user_ticker", user_ticker[0])
            .alias("user_id"),
            when(grain == "ticker", item)
            .when(grain == "user_ticker", user_ticker[1])
            .alias("ticker"),
            col("count").alias("approx_trades"),
            "total_trades",
        )
    )


def ticker_daily_flow(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute users' net buying and VWAP per ticker and day, with the latest close as of that day.

    The as-of join unions flows with closes and forward-fills, over at most two rows per ticker and day.
    """
    flows = (
        trades.where(has_valid_side())
        .groupBy("ticker", col("transaction_date").alias("trade_day"))
        .agg(
            count_distinct("user_id").alias("traders"),
            F.sum("shares_traded").alias("traded_shares"),
            F.sum(signed_shares()).alias("net_shares"),
            (F.sum(notional()).cast("double") / F.sum("shares_traded")).alias("vwap"),
        )
    )
    closes = get_daily_closes(bars).select(
        "ticker",
        col("price_date").alias("trade_day"),
        struct("price_date", "close_price").alias("close"),
    )
    is_flow = col("traders").isNotNull()
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_day", is_flow)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flows.unionByName(closes, allowMissingColumns=True)
        .withColumn("close", last("close", ignorenulls=True).over(as_of_window))
        .where(is_flow)
        .select(*flows.columns, "close.*")
    )


def trader_retention(trades: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts, defined by the month of each user's first trade."""
    months = collect_set(month_number(col("transaction_date")))
    cohort_activity = (
        trades.groupBy("user_id")
        .agg(months.alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_users"))
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    return cohort_activity.select(
        month_start(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_users",
        F.max("active_users").over(Window.partitionBy("cohort")).alias("cohort_users"),
    ).withColumn("retention", col("active_users") / col("cohort_users"))
