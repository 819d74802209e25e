"""Tests for the physical plan properties that determine performance on large tables."""

import datetime as dt
import re

import pytest

from ledgerlake.operators import marts
from ledgerlake.operators.merging import filter_after_high_water_mark
from ledgerlake.operators.staging import stage_prices
from ledgerlake.plans.models import STAGED_PRICES, refresh_staging
from ledgerlake.queries.catalog import get_all_queries
from ledgerlake.queries.common import read_bars, read_trades
from ledgerlake.schemas import BARS
from ledgerlake.sources.inputs import InputTables
from ledgerlake.streaming import landing
from ledgerlake.streaming.control import drain_queries
from ledgerlake.toolkit.joins import broadcast_if_small


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, sample_dir, plan_of):
    return lambda name: plan_of(get_all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize("fact", [marts.user_pnl, marts.daily_portfolio_value])
def test_fact_plans_use_pushdown_and_avoid_python_udfs_and_broadcasts(
    spark, sample_dir, plan_of, fact
):
    plan = plan_of(fact(read_trades(spark, sample_dir), read_bars(spark, sample_dir)))
    assert not re.search("Python|Pandas|Broadcast|Cartesian", plan)
    assert "GreaterThan(close,0.00)" in plan
    assert (
        "ReadSchema: struct<date:timestamp_ntz,ticker:string,close:decimal(10,2)>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "carried_portfolio_value",
        "portfolio_value_at_risk",
        "correlated_peers",
        "ticker_daily_flow",
        "price_gaps",
    ],
)
def test_no_cartesian_or_nested_loop_joins(query_plan, name):
    assert not re.search("Cartesian|NestedLoop", query_plan(name))


@pytest.mark.parametrize(
    "name",
    ["fifo_realized_gains", "average_cost_positions", "ma_signal", "cash_ledger"],
)
def test_chained_windows_share_one_shuffle(query_plan, name):
    assert query_plan(name).count("Exchange") == 1


def test_validation_suite_scans_table_once(query_plan):
    assert query_plan("validate_trades").count("raw_trades.parquet") == 1


def test_staging_and_dimension_row_counts_share_one_scan(query_plan):
    plan = query_plan("table_row_counts")
    assert (plan.count("raw_trades.parquet"), plan.count("raw_prices.parquet")) == (
        2,
        2,
    )


def test_top_n_limit_is_applied_before_shuffle(query_plan):
    assert re.search(r"WindowGroupLimit .* Partial", query_plan("pnl_leaderboard"))
    assert "TakeOrderedAndProject" in query_plan("top_users")


def test_filters_do_not_duplicate_json_parsing(query_plan):
    assert query_plan("batch_stream_reconciliation").count("from_json") == 1


def test_high_water_mark_is_pushed_down_and_partitions_are_pruned(
    spark, warehouse, sample_dir, plan_of
):
    drain_queries(
        landing.start_consumers(
            warehouse, {BARS: InputTables(spark, sample_dir).topic(BARS)}
        )
    )
    raw_bars = landing.landed_rows(warehouse, BARS)
    assert "GreaterThan(day,2024-01-03)" in plan_of(
        stage_prices(filter_after_high_water_mark(raw_bars, dt.date(2024, 1, 3)))
    )
    refresh_staging(warehouse, STAGED_PRICES, raw_bars)
    assert re.search(
        r"PartitionFilters: \[[^\]]*202401",
        plan_of(warehouse.read(STAGED_PRICES.table, [202401])),
    )
    input_files = warehouse.read(STAGED_PRICES.table, [202504]).inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {"month=202504"}


def test_join_side_is_broadcast_only_below_size_limit(spark, plan_of):
    right_dfs = (
        spark.range(5).selectExpr("id", f"repeat('x', {width}) AS text")
        for width in (1, 1000)
    )
    small_plan, large_plan = (
        plan_of(spark.range(9).join(broadcast_if_small(df, byte_limit=2000), "id"))
        for df in right_dfs
    )
    assert "Broadcast" in small_plan
    assert "Broadcast" not in large_plan
