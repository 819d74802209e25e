"""Test average-cost and FIFO accounting against sequential reference implementations."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.operators.accounting import average_cost_positions, fifo_realized_gains
from ledgerlake.operators.staging import clean_trades
from tests.builders import collect_sorted_rows, table, make_trade

ledger_strategy = st.lists(
    st.tuples(st.integers(-9, 9).filter(bool), st.integers(1, 50)),
    min_size=12,
    max_size=40,
)
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def make_position_trades(spark, ledger):
    rows = [
        make_trade(f"2024-01-02 10:{minute:02}:00", "u1", "AAA", *entry)
        for minute, entry in enumerate(ledger)
    ]
    return clean_trades(table(spark, "raw_trades", rows[::-1]))


@hypothesis_settings
@given(ledger_strategy, st.sampled_from([2, 3, 10_000]))
def test_average_cost_is_independent_of_chunk_size(spark, ledger, chunk_size):
    position = 0
    avg_cost = Fraction(0)
    realized = Fraction(0)
    unmatched = 0
    for shares, price in ledger:
        if shares > 0:
            avg_cost = (position * avg_cost + shares * price) / (position + shares)
            position = position + shares
        else:
            matched = min(position, -shares)
            realized += matched * (price - avg_cost)
            position = position - matched
            unmatched = unmatched - shares - matched

    (result,) = collect_sorted_rows(
        average_cost_positions(make_position_trades(spark, ledger), chunk_size)
    )
    assert result[2:] == pytest.approx(
        (position, float(avg_cost) if position else None, float(realized), unmatched),
        abs=1e-6,
    )


@hypothesis_settings
@given(ledger_strategy)
def test_fifo_matches_shares_in_purchase_order(spark, ledger):
    def explode_lots(sign):
        lots = [(abs(shares), price) for shares, price in ledger if shares * sign > 0]
        return [
            (lot_no, price)
            for lot_no, (shares, price) in enumerate(lots, start=1)
            for _ in range(shares)
        ]

    matches = Counter(zip(explode_lots(+1), explode_lots(-1)))
    expected = [
        (buy[0], sale[0], count, count * (sale[1] - buy[1]))
        for (buy, sale), count in matches.items()
    ]
    gains = fifo_realized_gains(make_position_trades(spark, ledger))
    assert (
        collect_sorted_rows(
            gains, "buy_no", "sell_no", "matched_shares", "realized_gain"
        )
        == expected
    )
