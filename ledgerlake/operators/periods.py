"""Operations on values that are valid over a range of numbered periods, such as trading days or months.

Each key has at most one row per period, so window and array sizes are bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ledgerlake.functions.money import to_cents
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.session import compute_num_partitions
from ledgerlake.toolkit.skew import HotKeys

# Large enough to amortize a hash lookup, but small enough to limit wasted work on short period ranges.
_PERIODS_PER_BLOCK = 8

# Small enough for each task's per-user aggregates to fit in memory.
_POSITIONS_PER_TASK = 100_000


def with_valid_until(
    df: DataFrame, keys: Sequence[str], final_period: int
) -> DataFrame:
    """Add `until`, each row's last valid period: the period before the key's next row, or else `final_period`."""
    next_period = lead("period").over(Window.partitionBy(*keys).orderBy("period"))
    return df.withColumn("until", coalesce(next_period - 1, lit(final_period)))


def build_close_histories(closes: DataFrame, final_period: int) -> DataFrame:
    """Build a `closes` array per ticker of forward-filled prices in cents, from `priced_since` to `final_period`."""
    filled_closes = array_repeat(
        to_cents(col("close_price")), col("until") - col("period") + 1
    )
    runs = sort_array(collect_list(struct("period", filled_closes.alias("cents"))))
    return (
        with_valid_until(closes, ["ticker"], final_period)
        .groupBy("ticker")
        .agg(
            F.min("period").alias("priced_since"),
            flatten(runs["cents"]).alias("closes"),
        )
    )


def with_closes_by_user(
    positions: DataFrame, histories: DataFrame, start_period: Column, end_period: Column
) -> DataFrame:
    """Join positions to `build_close_histories` output, slice it to the period range and repartition by user.

    Each position is shuffled as a single row, and per-user sums then need no further shuffle. Only users with a large
    share of all positions are salted across tasks. Positions with no close on or before `end_period` are dropped.
    """
    num_partitions = compute_num_partitions(positions, _POSITIONS_PER_TASK)
    hot_users = HotKeys.find(positions, ["user_id"], num_partitions)
    salt = [pmod(xxhash64("ticker"), hot_users.salts())] if hot_users else []
    effective_start = greatest(start_period, "priced_since")
    sliced_closes = F.slice(
        "closes",
        effective_start - col("priced_since") + 1,
        end_period - effective_start + 1,
    )
    return (
        skew_safe_join(positions, histories.hint("merge"), ["ticker"])
        .where(effective_start <= end_period)
        .withColumns({"closes": sliced_closes, "priced_since": effective_start})
        .repartition(num_partitions, "user_id", *salt)
    )


def explode_period_blocks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per block overlapping [`period`, `until`], adding the block's `first_period`."""
    block_size = lit(_PERIODS_PER_BLOCK)
    block_starts = sequence(
        col("period") - pmod("period", block_size), col("until"), block_size
    )
    return df.withColumn("first_period", explode(block_starts))


def sum_by_period(
    blocks: DataFrame, key: str, sql_template: str, *extra_aggs: Column
) -> DataFrame:
    """Sum a SQL expression per key and period over the output of `explode_period_blocks`.

    Each row contributes to the periods from `period` to `until`. In `sql_template`, `{period}` is a placeholder
    for the period number.

    The result has one row per key and block rather than per period, which avoids most hash lookups and shuffled rows.
    It contains `extra_aggs` and a `periods` array of (period, total, terms), where `terms` counts non-null values.
    """

    def build_agg_sql(period: str) -> str:
        value_sql = f"IF({period} >= period AND {period} <= until, {sql_template.format(period=period)}, NULL)"
        return f"struct({period} AS period, sum({value_sql}) AS total, count({value_sql}) AS terms)"

    period_aggs = ", ".join(
        build_agg_sql(f"(first_period + {offset})")
        for offset in range(_PERIODS_PER_BLOCK)
    )
    return blocks.groupBy(key, "first_period").agg(
        expr(f"array({period_aggs})").alias("periods"), *extra_aggs
    )
