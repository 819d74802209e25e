"""Ticker rotation analysis: which tickers users buy after a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from ledgerlake.functions.sides import has_valid_side, is_buy
from ledgerlake.toolkit.graphs import page_rank
from ledgerlake.toolkit.ordered import OrderedGroups


def count_ticker_rotations(trades: DataFrame) -> DataFrame:
    """Return (src, dst, weight) edges counting sales where the user's next trade buys a different ticker."""
    valid_trades = trades.where(has_valid_side()).select(
        "user_id", "traded_at", is_buy().alias("buys"), "ticker"
    )
    return (
        OrderedGroups.of(valid_trades, ["user_id"], ["traded_at", "buys", "ticker"])
        .lag("src", when(~col("buys"), col("ticker")))
        .to_frame()
        .where(col("buys") & (col("src") != col("ticker")))
        .groupBy("src", col("ticker").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def rank_tickers_by_rotation(trades: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank tickers by PageRank over the edges from `count_ticker_rotations`."""
    return page_rank(count_ticker_rotations(trades), iterations).withColumnRenamed(
        "node", "ticker"
    )
