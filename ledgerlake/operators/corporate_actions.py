"""Dividends and splits. The vendor reports them, but the load keeps only prices and volumes.

`reports` contains vendor rows with download_id, symbol, date, dividends and stock_splits. Each download includes the
full event history and may revise earlier events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    unix_date,
    when,
)

from ledgerlake.functions.conversion import to_feed_timestamp
from ledgerlake.functions.money import zero_if_null
from ledgerlake.functions.times import month_number
from ledgerlake.operators.bars import (
    TICKER_DAY_KEY,
    ticker_date_window,
    get_daily_closes,
)
from ledgerlake.operators.positions import POSITION_KEY, compute_end_of_day_positions
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage
from ledgerlake.toolkit.session import compute_num_partitions

_EVENT_SOURCE_COLUMNS = {"dividend": "dividends", "split_ratio": "stock_splits"}

# Stacked sorts and aggregations make each task buffer several copies of its rows.
_BARS_PER_TASK = 500_000


def get_corporate_actions(reports: DataFrame) -> DataFrame:
    """Return (ticker, ex_date, dividend, split_ratio) for dates with a dividend or a split; the other may be null.

    Each value is taken independently from the latest download that reports it, breaking ties by the larger amount, and
    rounded to four decimal places to remove single-precision noise. Zero cancels an event. Null, NaN and negative
    amounts are ignored, as are rows with an unparseable date.
    """
    ex_date = to_feed_timestamp(col("date")).cast("date")
    latest_amounts = {}
    for name, source_column in _EVENT_SOURCE_COLUMNS.items():
        amount = when(
            col(source_column) >= 0, col(source_column).try_cast("decimal(18,4)")
        )
        latest_amounts[name] = F.max(
            when(amount.isNotNull(), struct("download_id", amount.alias("amount")))
        )["amount"]
    return (
        reports.where(ex_date.isNotNull())
        .groupBy(col("symbol").alias("ticker"), ex_date.alias("ex_date"))
        .agg(
            *(
                when(amount > 0, amount).alias(name)
                for name, amount in latest_amounts.items()
            )
        )
        .dropna("all", subset=list(_EVENT_SOURCE_COLUMNS))
    )


def dividend_income(trades: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute income per user and dividend, rounded to cents, on the shares held at the start of the ex-dividend date.

    The range join is bucketed by quarter, so a holding is only matched with dividends in the quarters it spans.
    """
    ex_date = col("ex_date")
    shares = col("cumulative_shares")
    dividends = get_corporate_actions(reports).where(col("dividend").isNotNull())
    dividends = truncate_lineage(
        dividends.select(
            "ticker", ex_date, "dividend", _quarter_number(ex_date).alias("quarter")
        )
    )
    ex_date_ranges = dividends.groupBy("ticker").agg(
        F.min(ex_date).alias("first"), F.max(ex_date).alias("last")
    )
    ex_date_ranges = broadcast_if_small(ex_date_ranges)

    next_trade_date = lead("transaction_date").over(
        Window.partitionBy(*POSITION_KEY).orderBy("transaction_date")
    )
    positions = compute_end_of_day_positions(
        skew_safe_join(trades, ex_date_ranges, ["ticker"], "left_semi")
    ).withColumn("until", next_trade_date)
    start_date = greatest(date_add("transaction_date", 1), "first")
    end_date = least("until", "last")
    positions_by_quarter = (
        skew_safe_join(positions.where(shares > 0), ex_date_ranges, ["ticker"])
        .where(start_date <= end_date)
        .withColumn(
            "quarter",
            explode(sequence(_quarter_number(start_date), _quarter_number(end_date))),
        )
    )
    return (
        skew_safe_join(
            positions_by_quarter, broadcast_if_small(dividends), ["ticker", "quarter"]
        )
        .where(ex_date.between(start_date, end_date))
        .select(
            *POSITION_KEY,
            ex_date,
            shares.alias("shares_held"),
            col("dividend").alias("dividend_per_share"),
        )
        .withColumn(
            "income", F.round(col("shares_held") * col("dividend_per_share"), 2)
        )
    )


def _quarter_number(day: Column) -> Column:
    return floor(month_number(day) / 3)


def split_adjusted_closes(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Divide each daily close by the product of all later split ratios.

    The vendor restates its full history after a split, but an incremental load leaves stored closes
    unadjusted. `audits.find_feed_restatements` reports the discrepancy; this function corrects it.
    """
    date_desc_window = Window.partitionBy("ticker").orderBy(
        unix_date("price_date").desc()
    )
    split_factor = product("split_ratio").over(
        date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _combine_closes_and_events(bars, reports)
        .select(
            *TICKER_DAY_KEY,
            "close_price",
            coalesce(split_factor, lit(1)).alias("split_factor"),
        )
        .where(col("close_price").isNotNull())
        .withColumn("adjusted_close", col("close_price") / col("split_factor"))
    )


def total_returns(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute each ticker's daily growth and total return index (base 100), reinvesting dividends and applying splits.

    Closes are assumed to be unadjusted. An event takes effect at the ticker's first close on or after its ex-date;
    events on or before the date of the ticker's earliest close, or after its latest, are ignored.
    """
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("price_date"))
    next_close_date = F.min(
        when(col("close_price").isNotNull(), col("price_date"))
    ).over(date_desc_window)
    daily_series = (
        _combine_closes_and_events(bars, reports)
        .withColumn("price_date", next_close_date)
        .where(col("price_date").isNotNull())
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            F.max("close_price").alias("close_price"),
            F.sum("dividend").alias("dividend"),
            product("split_ratio").alias("split_ratio"),
        )
        .withColumn("previous", lag("close_price").over(ticker_date_window()))
    )
    has_previous_close = col("previous").isNotNull()
    adjusted_value = col("split_ratio") * (col("close_price") + col("dividend"))
    return (
        daily_series.withColumn(
            "dividend", zero_if_null(when(has_previous_close, col("dividend")))
        )
        .withColumn(
            "split_ratio",
            coalesce(when(has_previous_close, col("split_ratio")), lit(1.0)),
        )
        .withColumn("growth", adjusted_value / col("previous"))
        .withColumn(
            "return_index",
            product(coalesce("growth", lit(100.0))).over(ticker_date_window()),
        )
        .drop("previous")
    )


def _combine_closes_and_events(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Union daily closes with corporate actions, giving at most one row of each per ticker and calendar day.

    The result is repartitioned by ticker, with the partition count based on row count. Price series compress so well
    that adaptive query execution (AQE) would coalesce far more of them into one task than it can sort in memory.
    """
    events = get_corporate_actions(reports).withColumnRenamed("ex_date", "price_date")
    closes_and_events = (
        get_daily_closes(bars)
        .drop("consumed_at")
        .unionByName(events, allowMissingColumns=True)
    )
    return closes_and_events.repartition(
        compute_num_partitions(bars, _BARS_PER_TASK), "ticker"
    )
