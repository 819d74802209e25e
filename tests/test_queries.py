"""Tests comparing every catalog query that has a SQL equivalent with its DuckDB result."""

import pytest

from ledgerlake.queries.catalog import get_all_queries
from ledgerlake.queries.plain_sql import SQL_FOLDER, build_statement
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]

# These queries use a different code path for hot keys.
SLICED = [
    "running_positions",
    "cash_ledger",
    "daily_portfolio_value",
    "trade_rule_audit",
    "fifo_realized_gains",
    "wash_sales",
    "average_cost_positions",
    "ma_signal",
    "daily_price_change",
]

# These queries depend on an intermediate count, date or stored schema that may be missing for an empty table.
SENSITIVE_TO_EMPTY = [
    "refresh_marts_full",
    "table_row_counts",
    "validation_summary",
    "price_profile",
    "trade_profile",
    "portfolio_rank",
    "carried_portfolio_value",
    "monthly_statements",
    "money_weighted_return",
    "portfolio_value_at_risk",
    "correlated_peers",
    "total_returns",
    "dividend_income",
    "stream_positions",
    "stream_trade_windows",
    "stream_trade_bar_join",
    "copy_trading_groups",
    "reload_trades",
    "stream_ingest_all",
    "stream_price_alerts",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sample_dir), build_statement(name), sample_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), build_statement(name), awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", SLICED)
def test_matches_sql_when_hot_keys_are_sliced(spark, awkward_dir, hot_keys, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), build_statement(name), awkward_dir
    )
