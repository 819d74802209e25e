"""Tests comparing sketch estimates with exact results, on enough rows to force sketch compression."""

import bisect
from collections import Counter, defaultdict

import pytest

from ledgerlake.queries import activity
from ledgerlake.queries.common import read_trades
from tests.builders import collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "largest_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        activity.approx_active_traders,
        activity.approx_trade_value_quantiles,
        activity.approx_heavy_hitters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_distinct_traders_are_within_five_percent_at_every_grain(spark, data_dir):
    exact_counts = collect_sorted_rows(
        activity.trade_rollup(spark, data_dir).drop("bought", "sold")
    )
    expected = [
        (*group, pytest.approx(user_count, rel=0.05, abs=2))
        for *group, user_count in exact_counts
    ]
    assert (
        collect_sorted_rows(activity.approx_active_traders(spark, data_dir)) == expected
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for ticker, side, value in collect_sorted_rows(
        read_trades(spark, data_dir), "ticker", "transaction_type", "trade_value"
    ):
        if side in ("BUY", "SELL") and value is not None:
            groups[ticker, side].append(value)

    estimates = collect_sorted_rows(
        activity.approx_trade_value_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in estimates] == [
        (*group, len(values)) for group, values in groups.items()
    ]
    for ticker, side, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            values, tolerance = groups[ticker, side], 0.001 * count + 1
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_heavy_hitters_include_all_frequent_groups_and_exclude_rare_ones(
    spark, data_dir
):
    trades = read_trades(spark, data_dir).select("user_id", "ticker").collect()
    exact_counts = Counter()
    for user, ticker in trades:
        exact_counts.update(
            [
                ("user", user, None),
                ("ticker", None, ticker),
                ("user_ticker", user, ticker),
            ]
        )

    heavy_hitters = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(activity.approx_heavy_hitters(spark, data_dir))
    }
    assert {
        group for group, count in exact_counts.items() if count >= 0.002 * len(trades)
    } <= heavy_hitters.keys()
    for group, (estimate, total) in heavy_hitters.items():
        assert total == len(trades)
        assert exact_counts[group] >= 0.001 * total
        assert abs(estimate - exact_counts[group]) <= 0.001 * total
