"""Edge case tests for the market statistics."""

import numpy as np
import pytest

from ledgerlake.functions.numerics import solve_irr_growth_factor, pairwise_correlation
from ledgerlake.operators import market
from ledgerlake.operators.peers import correlated_peers
from ledgerlake.operators.staging import clean_bars
from ledgerlake.queries.common import read_bars
from ledgerlake.queries.plain_sql import build_statement
from tests.builders import make_bar, collect_sorted_rows, table
from tests.comparison import assert_matches_sql


def make_price_series(spark, **closes):
    rows = [
        make_bar(f"2024-01-{day:02}", ticker, close)
        for ticker in closes
        for day, close in enumerate(closes[ticker], 1)
    ]
    return clean_bars(table(spark, "raw_prices", rows))


def test_peers_are_independent_of_block_size(spark, larger_dir):
    peers = correlated_peers(read_bars(spark, larger_dir), block_size=4)
    assert_matches_sql(peers, build_statement("correlated_peers"), larger_dir)


@pytest.mark.parametrize("block_size", [2, 1000])
def test_correlation_ties_are_broken_by_peer_name(spark, block_size):
    correlated_closes = {
        ticker: [scale * close for close in (10, 12, 11, 15)]
        for scale, ticker in enumerate("EDCBA", 1)
    }
    peers = correlated_peers(
        make_price_series(spark, **correlated_closes),
        count=2,
        min_common_days=3,
        block_size=block_size,
    )
    assert (
        "".join(
            peer for _, _, peer in collect_sorted_rows(peers, "ticker", "place", "peer")
        )
        == "BC" + "AC" + "AB" * 3
    )


def test_correlation_is_numerically_stable_when_overlap_is_far_from_series_mean():
    offset, missing = 1e6, [np.nan] * 4
    left = np.array(
        [
            [0, 0, 0, 0, offset + 0.001, offset + 0.002, offset + 0.004],
            [0, 0, 0, 0, 0.1, 0.1, 0.1],
        ]
    )
    overlap, correlation = pairwise_correlation(
        left, np.array([[*missing, 1, 2, 4], [*missing, np.nan, 2, 4]]), 3
    )
    assert overlap.tolist() == [[3, 2], [3, 2]]
    np.testing.assert_allclose(correlation, [[1, np.nan], [np.nan, np.nan]], rtol=1e-9)


def test_irr_growth_factor_matches_known_values():
    cash_flows = np.array([-100, 121, -100, 50, -100, -5.0])
    years = np.array([2, 0, 1, 0, 1, 0.0])
    np.testing.assert_allclose(
        solve_irr_growth_factor(cash_flows, years, np.array([2, 2, 2]), (0.01, 10), 40),
        [1.1, 0.5, np.nan],
    )


def test_max_drawdown_picks_earliest_on_ties(spark):
    bars = make_price_series(
        spark, TWICE=[1.1, 1.1, 0.77, 1.1, 3.3, 2.31], RISING=[1, 1, 2]
    )
    assert collect_sorted_rows(market.compute_max_drawdown(bars)) == [
        ("RISING", 0, None, None, None),
        ("TWICE", pytest.approx(0.3), "2024-01-01", "2024-01-03", "2024-01-04"),
    ]


def test_beta_is_null_when_market_variance_is_zero(spark):
    bars = make_price_series(spark, A=[5, 5, 5], B=[7, 7, 7], C=[1, 2, 3])
    assert (
        collect_sorted_rows(
            market.compute_ticker_beta(bars, min_returns=2), "beta", "correlation"
        )
        == [(None, None)] * 3
    )
