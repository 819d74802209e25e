"""Tests for restating stored portfolio values with late-arriving data. Expected values are calculated by hand."""

import pytest

from ledgerlake.operators.marts import daily_portfolio_value
from ledgerlake.operators.staging import clean_bars, clean_trades
from ledgerlake.plans import restatement
from ledgerlake.plans.restatement import LIVE_VALUES
from ledgerlake.schemas import BARS, TRADES
from tests.builders import (
    assert_same_rows,
    make_bar,
    to_local_path,
    collect_sorted_rows,
    table,
    make_trade,
)

EARLIER, LATER = "2024-05-01", "2024-07-01"
DAYS = ["2024-01-02", "2024-02-01", "2024-03-01"]
EXISTING_BARS = [
    *(make_bar(day, "AAA", 10, EARLIER) for day in DAYS),
    make_bar("2024-04-01", "ZZZ", 1),
]
EXISTING_TRADES = [
    *(
        make_trade(day, user, "AAA", 1, landed=EARLIER)
        for day in DAYS[:2]
        for user in ("u1", "u2")
    ),
    make_trade("2024-04-01", "u3", "ZZZ", 1),
]


def run_restatement(warehouse, bars=(), trades=()):
    raw_bars = table(warehouse.spark, "raw_prices", [*EXISTING_BARS, *bars])
    raw_trades = table(warehouse.spark, "raw_trades", [*EXISTING_TRADES, *trades])
    change_log = restatement.restate_portfolio_value(
        warehouse, {BARS: raw_bars, TRADES: raw_trades}
    )
    assert_same_rows(
        warehouse.read(LIVE_VALUES),
        daily_portfolio_value(clean_trades(raw_trades), clean_bars(raw_bars)),
    )
    return collect_sorted_rows(change_log)


def test_changes_are_logged_and_applied_exactly_once_after_crash(
    warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    def list_january_files():
        return set(
            to_local_path(warehouse.path(LIVE_VALUES)).glob("month=202401/*.parquet")
        )

    assert run_restatement(warehouse) == []
    january_files_before = list_january_files()
    bars = [make_bar("2024-02-01", "AAA", 5, LATER)]
    trades = [
        make_trade("2024-01-15", "u1", "AAA", -2, landed=LATER),
        make_trade("2024-03-01", "u1", "AAA", 3, landed=LATER),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(restatement, "_apply", simulate_crash)
        run_restatement(warehouse, bars, trades)
    for _ in range(2):
        assert run_restatement(warehouse, bars, trades) == [
            ("u1", "2024-02-01", "delete", 20, 1, None, None, 1),
            ("u1", "2024-03-01", "insert", None, None, 30, 1, 1),
            ("u2", "2024-02-01", "update", 20, 1, 30, 1, 1),
        ]
    assert list_january_files() == january_files_before


def test_restatement_can_delete_last_row_in_partition(warehouse):
    run_restatement(warehouse)
    late_sale = make_trade("2024-03-30", "u3", "ZZZ", -1, landed=LATER)
    assert run_restatement(warehouse, trades=[late_sale]) == [
        ("u3", "2024-04-01", "delete", 1, 1, None, None, 1)
    ]
