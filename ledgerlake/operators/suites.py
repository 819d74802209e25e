"""Data quality suites for the ingestion quality gate, source validation and model tests."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, least, when

from ledgerlake.functions.sides import SIDES
from ledgerlake.operators import checks
from ledgerlake.operators.checks import Check
from ledgerlake.operators.staging import BAR_COLUMNS, PRICE_COLUMNS, TRADE_COLUMNS
from ledgerlake.schemas import BARS, TRADES, RecordSchema

RowBounds = Mapping[RecordSchema, tuple[int, int]]

# Expected row count range for a small input batch. Larger deployments pass their own bounds.
DEFAULT_ROW_BOUNDS: RowBounds = {BARS: (2000, 4000), TRADES: (2000, 5000)}

# Expected price range.
LOWEST_PRICE = Decimal("0.01")
HIGHEST_PRICE = 100_000

# The columns of each model that must never be null.
REQUIRED_COLUMNS = {
    "stg_stock_prices": BAR_COLUMNS,
    "stg_portfolio_transactions": TRADE_COLUMNS,
    "dim_stocks": ("ticker", "avg_close_price", "trading_days"),
    "dim_users": (
        "user_id",
        "first_trade_date",
        "last_trade_date",
        "total_trades",
        "unique_stocks_traded",
    ),
    "fct_daily_portfolio_value": (
        "user_id",
        "value_date",
        "total_portfolio_value",
        "stocks_held",
    ),
    "fct_user_pnl": ("user_id", "ticker", "value_date", "total_pnl", "shares_held"),
}


def _violation_unless(condition: Column) -> Column:
    return when(condition, 0).otherwise(1)


def quality_gate_rules(layout: RecordSchema) -> dict[str, Column]:
    """Map each quality gate rule to its per-row violation count. Nulls always count as violations."""
    rules = {"no_null_cells": checks.count_null_cells(layout.columns)}
    if layout == BARS:
        return rules | {"close_positive": _violation_unless(col("close") > 0)}
    return rules | {
        "known_action": _violation_unless(col("action").isin(*SIDES)),
        "shares_positive": _violation_unless(col("shares") > 0),
        "price_positive": _violation_unless(col("price") > 0),
    }


def format_violated_rules(violations: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the violated rules, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(count > 0, name) for name, count in violations.items())
    )


def quality_gate_suite(layout: RecordSchema) -> list[Check]:
    return [
        Check(name, checks.WHOLE_TABLE, count, layout.columns)
        for name, count in quality_gate_rules(layout).items()
    ]


def header_suite(layout: RecordSchema) -> list[Check]:
    """Return checks that every data column exists."""
    return [checks.column_exists(name) for name in layout.columns]


def bar_completeness_suite() -> list[Check]:
    """Return not-null checks for the required bar columns."""
    return [checks.not_null(name) for name in ("date", "ticker", "close", "volume")]


def content_suite(
    layout: RecordSchema,
    watchlist: DataFrame,
    row_bounds: RowBounds = DEFAULT_ROW_BOUNDS,
) -> list[Check]:
    """Return the row count and column value checks for a source."""
    common_checks = [
        checks.row_count(*row_bounds[layout]),
        checks.expect_values_in_table("ticker", watchlist, "watchlist"),
    ]
    if layout == BARS:
        return [
            *common_checks,
            *bar_completeness_suite(),
            *(
                checks.between(name, LOWEST_PRICE, HIGHEST_PRICE)
                for name in BARS.money_columns
            ),
            checks.between("volume", 0),
        ]
    return [
        *common_checks,
        *map(checks.not_null, ("date", "user_id", "ticker", "action")),
        checks.accepted_values("action", SIDES),
        checks.between("shares", 1),
        *(checks.between(name, LOWEST_PRICE) for name in TRADES.money_columns),
    ]


def _bar_violations() -> dict[str, Column]:
    return {
        "high_gte_low": col("high_price") < col("low_price"),
        "prices_positive": least(*PRICE_COLUMNS) <= 0,
    }


def model_suites(watchlist: DataFrame) -> dict[str, list[Check]]:
    """Return the checks for the staging tables and marts, keyed by model name."""
    watchlist_check = checks.expect_values_in_table("ticker", watchlist, "watchlist")
    price_checks = (
        checks.expect_no_rows_where(name, is_invalid, PRICE_COLUMNS)
        for name, is_invalid in _bar_violations().items()
    )
    value_column = "total_portfolio_value"
    model_checks = {
        "stg_stock_prices": [watchlist_check, *price_checks],
        "stg_portfolio_transactions": [
            watchlist_check,
            checks.accepted_values("transaction_type", SIDES),
        ],
        "dim_stocks": [checks.expect_unique("ticker")],
        "dim_users": [checks.expect_unique("user_id")],
        "fct_daily_portfolio_value": [
            checks.expect_no_rows_where(
                "non_negative", col(value_column) < 0, [value_column]
            )
        ],
    }
    return {
        model: [*map(checks.not_null, required_columns), *model_checks.get(model, [])]
        for model, required_columns in REQUIRED_COLUMNS.items()
    }


def find_failing_bars(prices: DataFrame) -> DataFrame:
    """Return the staged bars that fail a price sanity check, with one row per bar and failed check."""
    failed_checks = array(
        *(when(is_invalid, name) for name, is_invalid in _bar_violations().items())
    )
    return prices.select(
        explode(failed_checks).alias("check_name"), *BAR_COLUMNS
    ).where(col("check_name").isNotNull())
