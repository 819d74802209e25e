"""Tests for shuffle volume, storage and partition sizing as input grows. All prices and trades are synthetic."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ledgerlake.operators import corporate_actions, marts
from ledgerlake.operators.holdings import carried_portfolio_value
from ledgerlake.operators.peers import correlated_peers
from ledgerlake.operators.performance import portfolio_value_at_risk
from ledgerlake.operators.staging import clean_bars, clean_trades
from ledgerlake.plans.models import refresh_models
from ledgerlake.schemas import BARS, TRADES
from ledgerlake.toolkit.skew import HOT_KEY_SETTING
from tests.builders import (
    assert_same_rows,
    make_bar,
    to_local_path,
    collect_sorted_rows,
    table,
    make_trade,
)


def date_at_offset(offset_days):
    return str(dt.date(2024, 1, 1) + dt.timedelta(offset_days))


def make_raw_bars(spark, tickers, days):
    rows = [
        make_bar(date_at_offset(d), f"T{t}", 10 + (d * d * (t + 1) + d) % 97)
        for t in range(tickers)
        for d in range(days)
    ]
    return table(spark, "raw_prices", rows)


def measure_shuffle_rows(df):
    """Execute the query and return the number of records written by each shuffle."""

    def get_shuffle_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_shuffle_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_shuffle_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_counts + [
            count
            for i in range(node.children().size())
            for count in get_shuffle_counts(node.children().apply(i))
        ]

    df.collect()
    return get_shuffle_counts(df._jdf.queryExecution().executedPlan())


def test_correlated_peers_shuffle_volume_is_independent_of_block_size(spark):
    bars = clean_bars(make_raw_bars(spark, tickers=40, days=9))
    single_block_df, multi_block_df = (
        correlated_peers(bars, min_common_days=3, block_size=size) for size in (40, 2)
    )
    assert measure_shuffle_rows(multi_block_df) == measure_shuffle_rows(single_block_df)
    assert collect_sorted_rows(
        multi_block_df, "ticker", "place", "peer"
    ) == collect_sorted_rows(single_block_df, "ticker", "place", "peer")


def test_correlated_peers_are_independent_of_group_size(spark):
    bars = clean_bars(make_raw_bars(spark, tickers=24, days=9))
    large_group_df, small_group_df = (
        correlated_peers(bars, min_common_days=3, group_size=size) for size in (24, 2)
    )
    assert collect_sorted_rows(
        small_group_df, "ticker", "place", "peer"
    ) == collect_sorted_rows(large_group_df, "ticker", "place", "peer")


def raw_trades(spark, users, tickers, days):
    rows = [
        make_trade(date_at_offset(d), f"u{u}", f"T{t}", 1 + u)
        for u in range(users)
        for t in range(tickers)
        for d in range(days)
    ]
    return table(spark, "raw_trades", rows)


def test_user_pnl_shuffles_each_trade_and_bar_once(spark):
    trades = clean_trades(raw_trades(spark, 5, 3, 4))
    bars = clean_bars(make_raw_bars(spark, 3, 4))
    assert sorted(measure_shuffle_rows(marts.user_pnl(trades, bars))) == [
        3 * 4,
        5 * 3 * 4,
    ]


def test_rebuild_computes_priced_positions_once_and_unpersists_them(
    spark, warehouse, monkeypatch
):
    captured_dfs = []
    original_priced_positions = marts.priced_positions

    def spy_priced_positions(*staged):
        captured_dfs.append(original_priced_positions(*staged))
        return captured_dfs[-1]

    monkeypatch.setattr(marts, "priced_positions", spy_priced_positions)
    model_dfs = refresh_models(
        warehouse,
        {BARS: make_raw_bars(spark, 3, 4), TRADES: raw_trades(spark, 5, 3, 4)},
    )
    assert [df.is_cached for df in captured_dfs] == [False]
    assert (
        model_dfs["fct_daily_portfolio_value"].count(),
        model_dfs["fct_user_pnl"].count(),
    ) == (5 * 4, 5 * 3 * 4)


def test_skew_handling_does_not_change_fact_tables(spark, configure):
    hot_ticker_trades = [
        make_trade(date_at_offset(u % 3), f"u{u}", "T0", 2 + u) for u in range(60)
    ]
    hot_position_trades = [
        make_trade(date_at_offset(n % 3), "u0", "T1", 9 if n % 4 else -30)
        for n in range(60)
    ]
    hot_ticker_bars = [
        make_bar(date_at_offset(n % 2), "T2", 5 + n % 7) for n in range(60)
    ]
    trades = clean_trades(
        raw_trades(spark, 2, 20, 3).union(
            table(spark, "raw_trades", hot_ticker_trades + hot_position_trades)
        )
    )
    bars = clean_bars(
        make_raw_bars(spark, 20, 3).union(table(spark, "raw_prices", hot_ticker_bars))
    )
    baselines = {
        build_fact: build_fact(trades, bars)
        for build_fact in (marts.daily_portfolio_value, marts.user_pnl)
    }
    configure(HOT_KEY_SETTING, 1)
    for build_fact, expected in baselines.items():
        actual = build_fact(trades, bars)
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)


def test_forward_fill_shuffle_volume_is_independent_of_calendar_length(spark):
    trades = clean_trades(raw_trades(spark, 5, 3, 1))
    short_calendar_df, long_calendar_df = (
        carried_portfolio_value(trades, clean_bars(make_raw_bars(spark, 3, days)))
        for days in (4, 200)
    )
    assert sum(measure_shuffle_rows(long_calendar_df)) == sum(
        measure_shuffle_rows(short_calendar_df)
    )


def test_skew_handling_does_not_change_forward_filled_values(spark, configure):
    trades = clean_trades(raw_trades(spark, 2, 20, 2))
    bars = clean_bars(make_raw_bars(spark, 20, 11))
    expected = carried_portfolio_value(trades, bars)
    configure(HOT_KEY_SETTING, 1)
    assert_same_rows(carried_portfolio_value(trades, bars), expected)


def test_value_at_risk_shuffle_volume_is_independent_of_scenario_count(spark):
    trades = clean_trades(raw_trades(spark, 5, 3, 1))
    bars = clean_bars(make_raw_bars(spark, 3, 200))
    few_scenarios_df, many_scenarios_df = (
        portfolio_value_at_risk(trades, bars, scenario_days=days) for days in (4, 200)
    )
    assert sum(measure_shuffle_rows(many_scenarios_df)) == sum(
        measure_shuffle_rows(few_scenarios_df)
    )


def test_initial_and_incremental_runs_use_zstd_compression(spark, warehouse):
    for days in (2, 4):
        model_dfs = refresh_models(
            warehouse,
            {
                BARS: make_raw_bars(spark, 3, days),
                TRADES: raw_trades(spark, 5, 3, days),
            },
        )
    footers = [
        pq.read_metadata(to_local_path(path))
        for df in model_dfs.values()
        for path in df.inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert model_dfs["fct_user_pnl"].count() == 5 * 3 * 4


@pytest.mark.parametrize(
    "job", [corporate_actions.total_returns, corporate_actions.split_adjusted_closes]
)
def test_adjustment_partition_count_scales_with_bar_count(spark, monkeypatch, job):
    monkeypatch.setattr(corporate_actions, "_BARS_PER_TASK", 10, raising=False)
    actions = table(
        spark,
        "corporate_actions",
        [(1, "T0", f"{date_at_offset(2)} 00:00:00-05:00", 0.5, 2.0)],
    )
    results = (
        job(clean_bars(make_raw_bars(spark, tickers, 5)), actions)
        for tickers in (20, 40)
    )
    assert [result.rdd.getNumPartitions() for result in results] == [10, 20]
