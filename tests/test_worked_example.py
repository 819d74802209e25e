"""Worked example with synthetic prices and accounts: two stocks over three days, small enough to verify by hand."""

import datetime as dt

import pytest

from ledgerlake.operators import marts, monitors, positions, signals, staging
from ledgerlake.plans.models import refresh_models
from ledgerlake.plans.validation import check_models, check_table
from ledgerlake.schemas import BARS, TRADES
from tests.builders import make_df, collect_sorted_rows, table

RAW_BARS = [
    ("2024-01-02", "AAA", 98, 101, 97, 100, 1000),
    ("2024-01-03", "AAA", 100, 121, 100, 120, 2000),
    ("2024-01-04", "AAA", 120, 120, 88, 90, 3001),
    ("2024-01-02", "MMM", 200, 202, 198, 200, 500),
    ("2024-01-03", "MMM", 0, 251, 199, 250, 700),
    ("2024-01-04", "MMM", 250, 255, 245, 0, 600),
    ("2024-01-04", None, 10, 10, 10, 10, 1),
]
RAW_TRADES = [
    ("2024-01-02", "u1", "AAA", 10, 100, "BUY", 1000),
    ("2024-01-02", "u1", "MMM", 5, 200, "BUY", 1000),
    ("2024-01-03", "u1", "AAA", 4, 120, "SELL", 480),
    ("2024-01-04", "u1", "AAA", 2, 90, "BUY", 180),
    ("2024-01-04", "u1", "MMM", 1, 250, "BUY", 250),
    ("2024-01-02", "u2", "AAA", 3, 100, "BUY", 300),
    ("2024-01-03", "u2", "AAA", 3, 120, "SELL", 360),
    ("2024-01-04", "u2", "AAA", 1, 90, "SELL", 90),
    ("2024-01-04", "u3", "AAA", 6, 90, "BUY", 540),
    ("2024-01-04", "u3", "AAA", 4, 90, "SELL", 360),
    ("2024-01-04", "u4", "AAA", 0, 90, "BUY", 0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return {
        BARS: table(spark, "raw_prices", RAW_BARS),
        TRADES: table(spark, "raw_trades", RAW_TRADES),
    }


@pytest.fixture(scope="module")
def prices(raw):
    return staging.stage_prices(raw[BARS])


@pytest.fixture(scope="module")
def trades(raw):
    return staging.stage_trades(raw[TRADES])


@pytest.fixture(scope="module")
def watchlist(spark):
    return make_df(spark, ticker=["AAA", "MMM", "ZZZ"])


def test_staging_drops_invalid_bars_and_keeps_zero_open_price(prices):
    assert collect_sorted_rows(
        prices, "ticker", "price_date", "daily_range", "daily_return_pct"
    ) == [
        ("AAA", "2024-01-02", 4, 2.0408),
        ("AAA", "2024-01-03", 21, 20),
        ("AAA", "2024-01-04", 32, -25),
        ("MMM", "2024-01-02", 4, 0),
        ("MMM", "2024-01-03", 52, None),
    ]


def test_pnl_keeps_flat_positions_and_excludes_short_and_unpriced_positions(
    trades, prices
):
    assert collect_sorted_rows(marts.user_pnl(trades, prices)) == [
        ("u1", "AAA", "2024-01-02", 10, 1000, 0, 100, 1000, 0, 0, 0),
        ("u1", "AAA", "2024-01-03", 6, 1000, 480, 120, 720, 200, 80, 120),
        ("u1", "AAA", "2024-01-04", 8, 1180, 480, 90, 720, 20, 8, 12),
        ("u1", "MMM", "2024-01-02", 5, 1000, 0, 200, 1000, 0, 0, 0),
        ("u2", "AAA", "2024-01-02", 3, 300, 0, 100, 300, 0, 0, 0),
        ("u2", "AAA", "2024-01-03", 0, 300, 360, 120, 0, 60, 60, 0),
        ("u3", "AAA", "2024-01-04", 2, 540, 360, 90, 180, 0, 0, 0),
    ]


def test_portfolio_value_sums_per_trade_positions_without_forward_fill(trades, prices):
    assert collect_sorted_rows(marts.daily_portfolio_value(trades, prices)) == [
        ("u1", "2024-01-02", 2000, 2),
        ("u1", "2024-01-03", 720, 1),
        ("u1", "2024-01-04", 720, 1),
        ("u2", "2024-01-02", 300, 1),
        ("u3", "2024-01-04", 540 + 180, 1),
    ]


def test_recent_values_include_opening_positions_and_extend_lookback_when_needed(
    trades, prices
):
    assert collect_sorted_rows(
        marts.compute_recent_portfolio_values(trades, prices, days=1)
    ) == [
        ("u1", "2024-01-04", 720, 1),
        ("u3", "2024-01-04", 720, 1),
    ]
    net_short_trades = trades.where("user_id = 'u2'")
    assert collect_sorted_rows(
        marts.compute_recent_portfolio_values(net_short_trades, prices, days=1)
    ) == [("u2", "2024-01-02", 300, 1)]


def test_dimensions(trades, prices):
    assert collect_sorted_rows(marts.dim_stocks(prices)) == [
        ("AAA", "2024-01-02", "2024-01-04", 3, 88, 121, 103.3333, 2000, -0.9864),
        ("MMM", "2024-01-02", "2024-01-03", 2, 198, 251, 225, 600, 0),
    ]
    assert collect_sorted_rows(marts.dim_users(trades)) == [
        ("u1", "2024-01-02", "2024-01-04", 5, 4, 1, 2, 2910),
        ("u2", "2024-01-02", "2024-01-04", 3, 1, 2, 1, 750),
        ("u3", "2024-01-04", "2024-01-04", 2, 1, 1, 1, 900),
    ]


def test_ticker_is_stale_after_more_than_two_days(prices):
    freshness = monitors.check_data_freshness(prices, as_of=dt.date(2024, 1, 6))
    assert collect_sorted_rows(freshness, "days_since_update", "freshness_status") == [
        (2, "FRESH ✓"),
        (3, "STALE ⚠"),
    ]


def test_freshness_defaults_to_today(prices):
    assert (
        collect_sorted_rows(monitors.check_data_freshness(prices), "freshness_status")
        == [("STALE ⚠",)] * 2
    )


def test_price_change_equal_to_threshold_is_not_an_anomaly(prices):
    assert collect_sorted_rows(
        monitors.find_price_anomalies(prices), "ticker", "pct_change"
    ) == [("AAA", -25), ("MMM", 25)]


def test_anomalies_are_sorted_by_descending_magnitude(prices):
    assert [
        abs(row.pct_change)
        for row in monitors.find_price_anomalies(prices, 5).collect()
    ] == [25, 25, 20]


def test_presence_and_completeness(prices, watchlist):
    assert collect_sorted_rows(
        monitors.check_ticker_presence(prices, watchlist), "status"
    ) == [("MISSING ✗",), *[("PRESENT ✓",)] * 2]
    assert collect_sorted_rows(
        monitors.find_incomplete_days(prices, expected_tickers=2)
    ) == [("2024-01-04", 1, "INCOMPLETE ✗")]


def test_tied_users_share_rank_and_top_n_breaks_ties_by_lowest_id(trades, prices):
    portfolio_values = marts.daily_portfolio_value(trades, prices)
    assert collect_sorted_rows(
        monitors.portfolio_rank(portfolio_values), "user_id", "rank"
    ) == [("u1", 1), ("u3", 1)]
    assert collect_sorted_rows(
        monitors.top_users(portfolio_values, count=1), "user_id", "rank"
    ) == [("u1", 1)]


def test_trade_summary(trades):
    assert collect_sorted_rows(monitors.summarize_trades(trades)) == [
        ("BUY", 6, 3270, 545, 4.5),
        ("SELL", 4, 1290, 322.5, 3),
    ]


def test_moving_average_signals_with_two_day_window(prices):
    assert collect_sorted_rows(
        signals.ma_signal(prices, window=2),
        "ticker",
        "price_date",
        "moving_avg",
        "signal",
    ) == [
        ("AAA", "2024-01-02", 100, "HOLD"),
        ("AAA", "2024-01-03", 110, "SELL"),
        ("AAA", "2024-01-04", 105, "BUY"),
        ("MMM", "2024-01-02", 200, "HOLD"),
        ("MMM", "2024-01-03", 225, "SELL"),
    ]


def test_cash_balance_accumulates_across_tickers(trades):
    ledger = positions.cash_ledger(trades).where("user_id = 'u1'")
    balances = collect_sorted_rows(ledger, "transaction_date", "ticker", "cash_balance")
    assert [balance for *_, balance in balances] == [49000, 48000, 48480, 48300, 48050]


def test_validation_suites_report_exactly_the_injected_errors(
    warehouse, raw, watchlist
):
    def collect_failures(results):
        return collect_sorted_rows(
            results.where("NOT success"), "check_name", "column_name", "observed"
        )

    assert collect_failures(check_table(BARS, raw[BARS], watchlist)) == [
        ("between", "close", 1),
        ("between", "open", 1),
        ("not_null", "ticker", 1),
        ("row_count", "table", 7),
    ]
    assert collect_failures(check_table(TRADES, raw[TRADES], watchlist)) == [
        ("between", "shares", 1),
        ("between", "value", 1),
        ("row_count", "table", 11),
    ]
    models = refresh_models(warehouse, raw, as_views=True)
    assert collect_failures(check_models(models, watchlist)) == [
        ("prices_positive", "table", 1)
    ]
