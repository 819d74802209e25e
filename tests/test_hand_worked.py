"""Tests on small ledgers, with expected values calculated by hand or with Python's exact fractions."""

from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerlake.operators import (
    accounting,
    corporate_actions,
    holdings,
    marts,
    performance,
    signals,
)
from ledgerlake.operators.staging import stage_prices, clean_bars, clean_trades
from tests.builders import make_bar, collect_sorted_rows, table, make_trade


def make_valid_trades(spark, *rows):
    return clean_trades(table(spark, "raw_trades", rows))


def make_valid_bars(spark, *rows):
    return clean_bars(table(spark, "raw_prices", rows))


def make_corporate_actions(spark, *rows):
    return table(
        spark,
        "corporate_actions",
        [
            (run_id, "AAA", f"{day} 00:00:00+09:00", *rest)
            for run_id, day, *rest in rows
        ],
    )


def test_wash_sales_require_replacement_shares_within_thirty_days(spark):
    loss_trades = [("01-01", 10, 100), ("03-01", -10, 90)]
    trades_by_user = {
        "rest_of_own_lot": [("01-01", 10, 100), ("01-02", -5, 90), ("01-03", -5, 90)],
        "all_sold_together": [
            ("01-01", 10, 100),
            ("01-02", 10, 50),
            ("01-03", -20, 80),
        ],
        "sold_at_a_gain": [("01-01", 10, 100), ("01-02", -10, 110), ("01-03", 10, 90)],
        "day_30_after": [*loss_trades, ("03-31", 4, 80)],
        "day_31_after": [*loss_trades, ("04-01", 4, 80)],
        "day_30_before": [*loss_trades, ("01-31", 15, 80)],
        "day_31_before": [*loss_trades, ("01-30", 15, 80)],
        "partly_still_held": [
            ("01-01", 10, 100),
            ("01-02", 10, 50),
            ("01-03", -17, 80),
        ],
    }
    rows = [
        make_trade(f"2024-{day}", user, "AAA", *trade_args)
        for user, trades in trades_by_user.items()
        for day, *trade_args in trades
    ]
    assert collect_sorted_rows(
        accounting.wash_sales(make_valid_trades(spark, *rows)).drop("ticker")
    ) == [
        ("day_30_after", "2024-03-01", 10, 100, 4, 40),
        ("day_30_before", "2024-03-01", 10, 100, 15, 100),
        ("partly_still_held", "2024-01-03", 10, 200, 3, 60),
    ]


def test_dividend_income_uses_shares_held_at_start_of_ex_date(spark):
    trades = make_valid_trades(
        spark,
        make_trade("2023-11-01", "holder", "AAA", 10),
        make_trade("2024-02-01", "holder", "AAA", -7),
        make_trade("2024-02-01", "latecomer", "AAA", 100),
        make_trade("2024-07-31", "latecomer", "AAA", -100),
        make_trade("2024-01-01", "short", "AAA", -5),
    )
    actions = make_corporate_actions(
        spark,
        *[
            (1, "2024-02-01", 0.5, 0),
            (2, "2024-02-01", 0.23999999463558197, 0),
            (3, "2024-02-01", float("nan"), 0),
        ],
        *[
            (1, "2024-05-01", 9.0, 0),
            (2, "2024-05-01", 0.0, 0),
            (3, "2024-08-01", 0.125, 0),
        ],
    )
    assert collect_sorted_rows(
        corporate_actions.dividend_income(trades, actions).drop("ticker")
    ) == [
        ("holder", "2024-02-01", 10, 0.24, 2.4),
        ("holder", "2024-08-01", 3, 0.125, 0.38),
    ]


def test_adjusted_closes_and_total_returns_reflect_corporate_actions(spark):
    closes = {"2024-01-04": 100, "2024-01-05": 110, "2024-01-08": 54, "2024-01-09": 27}
    bars = make_valid_bars(
        spark, *(make_bar(day, "AAA", close) for day, close in closes.items())
    )
    on_first_day = (1, "2024-01-04", 7.0, 3.0)
    after_last_day = (1, "2024-01-10", 7.0, 0)
    weekend_actions = [(1, "2024-01-06", 0.25, 2.0), (1, "2024-01-07", 0.75, -1.0)]
    actions = make_corporate_actions(
        spark, on_first_day, *weekend_actions, after_last_day
    )

    adjusted_df = corporate_actions.split_adjusted_closes(bars, actions)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            adjusted_df, "price_date", "split_factor", "adjusted_close"
        )
    ] == [
        (2, 50),
        (2, 55),
        (1, 54),
        (1, 27),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(corporate_actions.total_returns(bars, actions))
    ] == [
        (0, 1, None, 100),
        pytest.approx((0, 1, 1.1, 110)),
        pytest.approx((1, 2, 1, 110)),
        pytest.approx((0, 1, 0.5, 55)),
    ]


def test_holdings_and_closes_are_forward_filled_across_days_and_months(spark):
    bars = make_valid_bars(
        spark,
        *[
            make_bar("2024-01-30", "AAA", 10),
            make_bar("2024-01-31", "AAA", 11),
            make_bar("2024-03-04", "AAA", 15),
        ],
        *[make_bar("2024-01-31", "BBB", 2), make_bar("2024-03-01", "BBB", 3)],
    )
    trades = make_valid_trades(
        spark,
        make_trade("2024-01-30", "u1", "AAA", 5, 10),
        make_trade("2024-01-30", "u1", "BBB", 100, 2),
        make_trade("2024-03-02", "u1", "AAA", -5, 14),
    )
    assert collect_sorted_rows(
        holdings.carried_portfolio_value(trades, bars).drop("user_id")
    ) == [
        ("2024-01-30", 50, 1),
        ("2024-01-31", 255, 2),
        ("2024-03-01", 355, 2),
        ("2024-03-04", 300, 1),
    ]
    assert collect_sorted_rows(
        holdings.monthly_statements(trades, bars, starting_cash=1000).drop("user_id")
    ) == [
        ("2024-01-01", 250, 0, 750, 255, 1005),
        ("2024-02-01", 0, 0, 750, 255, 1005),
        ("2024-03-01", 0, 70, 820, 300, 1120),
    ]


def test_value_at_risk_equals_worst_loss_with_few_scenarios(spark):
    closes = {"AAA": [100, 110, 99, 99], "BBB": [50, 40, 50, 50]}
    bars = [
        make_bar(f"2024-01-0{day}", ticker, close)
        for ticker in closes
        for day, close in enumerate(closes[ticker], 1)
    ]
    trades = make_valid_trades(
        spark,
        make_trade("2024-01-01", "u1", "AAA", 10),
        make_trade("2024-01-01", "u1", "BBB", 20),
    )
    # For positions worth 990 and 1,000, the historical scenario losses are 200 - 99, 99 - 250 and 0.
    (row,) = collect_sorted_rows(
        performance.portfolio_value_at_risk(trades, make_valid_bars(spark, *bars)).drop(
            "user_id"
        )
    )
    assert row == pytest.approx((1990, 101, 101))


def test_trade_audit_checks_signal_cash_and_size_rules(spark):
    bars = make_valid_bars(
        spark,
        make_bar("2024-01-01", "AAA", 10),
        make_bar("2024-01-02", "AAA", 8),
        make_bar("2024-01-03", "AAA", 12),
    )
    trades = make_valid_trades(
        spark,
        make_trade("2024-01-01", "u1", "AAA", 10, 10),
        make_trade("2024-01-02", "u1", "AAA", 110, 8),
        make_trade("2024-01-03", "u1", "AAA", 1, 12),
        make_trade("2024-01-03", "u1", "AAA", -51, 12),
        make_trade("2024-01-04", "u1", "BBB", -1, 5),
    )
    audit = signals.trade_rule_audit(trades, bars, starting_cash=1000)
    assert collect_sorted_rows(
        audit, "cash_before", "shares_before", "signal_ok", "funded", "size_ok"
    ) == [
        (8, 121, True, True, False),
        (20, 120, False, False, False),
        (620, 0, None, False, False),
        (900, 10, True, True, False),
        (1000, 0, False, True, True),
    ]


def test_large_volumes_and_positions_do_not_lose_precision(spark):
    raw_bars = [
        make_bar("2024-01-01", "AAA", 1000, volume=10**18),
        make_bar("2024-01-02", "AAA", 999.99, volume=9 * 10**18 + 1),
    ]
    prices = stage_prices(table(spark, "raw_prices", raw_bars))
    assert marts.dim_stocks(prices).first().avg_daily_volume == 5 * 10**18 + 1

    cost = Decimal("9999999999999.99")
    proceeds = Decimal("7777777777777.77")
    trades = make_valid_trades(
        spark,
        ("2024-01-01", "u1", "AAA", 10**14 + 3, 1000, "BUY", cost),
        ("2024-01-02", "u1", "AAA", 2, 1000, "SELL", proceeds),
    )
    market_value = (10**14 + 1) * Fraction("999.99")
    cost = Fraction(cost)
    proceeds = Fraction(proceeds)
    total_pnl = market_value + proceeds - cost
    latest_pnl = marts.user_pnl(trades, prices).orderBy("value_date").collect()[-1]
    assert [Fraction(value) for value in latest_pnl[-4:]] == [
        market_value,
        total_pnl,
        round(total_pnl * proceeds / (market_value + proceeds), 2),
        round(total_pnl * market_value / (market_value + proceeds), 2),
    ]
    portfolio_rows = (
        holdings.carried_portfolio_value(trades, make_valid_bars(spark, *raw_bars))
        .orderBy("value_date")
        .collect()
    )
    assert [Fraction(row.total_portfolio_value) for row in portfolio_rows] == [
        (10**14 + 3) * 1000,
        market_value,
    ]
    assert (
        Fraction(
            holdings.monthly_statements(
                trades, make_valid_bars(spark, *raw_bars), starting_cash=0
            )
            .first()
            .equity
        )
        == total_pnl
    )
