"""Build the models: two incremental staging tables and four marts fully rebuilt from them."""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, datediff, lit

from ledgerlake.functions.money import zero_if_null
from ledgerlake.operators import marts, staging
from ledgerlake.operators.merging import find_drifted_days, filter_after_high_water_mark
from ledgerlake.plans.incremental import get_high_water_mark, sync_columns, upsert_into
from ledgerlake.schemas import BARS, TRADES, RecordSchema
from ledgerlake.sources.warehouse import Table, Warehouse, partition_by_month
from ledgerlake.toolkit import files
from ledgerlake.toolkit.joins import union_all
from ledgerlake.toolkit.scratch import truncate_lineage, persisted
from ledgerlake.toolkit.session import run_concurrently

_LATE_ARRIVAL_THRESHOLD_DAYS = 7


class BuildFailed(Exception):
    """Raised when one or more tables fail to build. A table that was being overwritten keeps its previous rows."""

    def __init__(self, tables: Sequence[str]) -> None:
        super().__init__(f"Could not build {', '.join(tables)}")
        self.tables = list(tables)


@dataclass(frozen=True)
class StagingModel:
    """A staging table definition: `clean` transforms the raw rows, and `key` is the merge key."""

    name: str
    clean: Callable[[DataFrame], DataFrame]
    date_column: str
    key: Sequence[str]

    @property
    def table(self) -> Table:
        return Table("staging", self.name, partition_by_month(self.date_column))


@dataclass(frozen=True)
class Mart:
    """A table computed in full by `build` from the staging models in `inputs`."""

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[StagingModel]

    @property
    def table(self) -> Table:
        return Table("marts", self.name)


STAGED_PRICES = StagingModel(
    "stg_stock_prices", staging.stage_prices, "price_date", staging.BAR_KEY
)
STAGED_TRADES = StagingModel(
    "stg_portfolio_transactions",
    staging.stage_trades,
    "transaction_date",
    staging.TRADE_KEY,
)
STAGING = {BARS: STAGED_PRICES, TRADES: STAGED_TRADES}

DIM_STOCKS = Mart("dim_stocks", marts.dim_stocks, [STAGED_PRICES])
DIM_USERS = Mart("dim_users", marts.dim_users, [STAGED_TRADES])
PORTFOLIO_VALUE = Mart(
    "fct_daily_portfolio_value",
    marts.daily_portfolio_value,
    [STAGED_TRADES, STAGED_PRICES],
)
USER_PNL = Mart("fct_user_pnl", marts.user_pnl, [STAGED_TRADES, STAGED_PRICES])
DIMENSIONS = (DIM_STOCKS, DIM_USERS)
FACTS = (PORTFOLIO_VALUE, USER_PNL)
MARTS = (*DIMENSIONS, *FACTS)

MODELS = (STAGED_PRICES, STAGED_TRADES, *MARTS)

# The column summed for each table's control total, which is reported after a run for reconciliation across runs.
CONTROL_COLUMNS = {
    BARS.name: "close",
    TRADES.name: "value",
    STAGED_PRICES.name: "close_price",
    STAGED_TRADES.name: "cash_impact",
    DIM_STOCKS.name: "avg_close_price",
    DIM_USERS.name: "total_trade_volume",
    PORTFOLIO_VALUE.name: "total_portfolio_value",
    USER_PNL.name: "total_pnl",
}


def compute_models(raw: Mapping[RecordSchema, DataFrame]) -> dict[str, DataFrame]:
    """Compute all six models from the raw data without writing tables, and return them keyed by name."""
    staging_dfs = {
        model.name: model.clean(raw[layout]) for layout, model in STAGING.items()
    }
    priced_positions = marts.priced_positions(
        staging_dfs[STAGED_TRADES.name], staging_dfs[STAGED_PRICES.name]
    )

    def build_marts(
        selected_marts: Sequence[Mart], **shared_inputs: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            mart.name: mart.build(
                *(staging_dfs[model.name] for model in mart.inputs), **shared_inputs
            )
            for mart in selected_marts
        }

    return (
        staging_dfs
        | build_marts(DIMENSIONS)
        | build_marts(FACTS, priced=priced_positions)
    )


def refresh_staging(
    warehouse: Warehouse,
    model: StagingModel,
    raw: DataFrame,
    *,
    full_refresh: bool = False,
    lookback_days: int = 0,
) -> DataFrame:
    """Refresh a staging table and return it.

    The first run and a full refresh load all rows. Incremental runs apply schema changes and append
    the dates after the high-water mark, so they skip late-arriving rows. With `lookback_days`,
    that many previously loaded days are reprocessed and upserted on the merge key.
    """
    spark, table = warehouse.spark, model.table
    warehouse.recover(table)
    high_water_mark = (
        None
        if full_refresh or not warehouse.exists(table)
        else get_high_water_mark(warehouse, table, model.date_column)
    )
    if high_water_mark is None:
        warehouse.overwrite(table, _repartition_late_rows(model, raw))
        return warehouse.read(table)

    # A crash while committing files can advance the high-water mark past unwritten rows. Keep the starting value
    # in a marker file until the run completes, so that the next run can upsert from that date after a failure.
    marker_path = f"{warehouse.path(table)}/_unfinished_since"
    if unfinished_since := files.read_text(spark, marker_path):
        high_water_mark = dt.date.fromisoformat(unfinished_since)
    batch = model.clean(
        filter_after_high_water_mark(raw, high_water_mark, lookback_days)
    )
    sync_columns(warehouse, table, batch.schema)
    files.write_text(spark, marker_path, high_water_mark.isoformat())
    if lookback_days or unfinished_since:
        upsert_into(warehouse, table, batch, model.key)
    else:
        warehouse.append(table, batch)
    files.write_text(spark, marker_path, "")
    return warehouse.read(table)


def _repartition_late_rows(model: StagingModel, raw: DataFrame) -> DataFrame:
    """Return all cleaned rows, with late-arriving ones repartitioned for a write partitioned by month.

    Raw rows are stored in ingestion order, so a task's on-time rows span a month or two and need no shuffle.
    Only the few late rows are shuffled, since each would otherwise create a small file in another partition.
    """
    if "consumed_at" not in raw.columns:
        return model.clean(raw)
    is_late = coalesce(
        datediff("consumed_at", "date") > _LATE_ARRIVAL_THRESHOLD_DAYS, lit(False)
    )
    return model.clean(raw.where(~is_late)).unionByName(
        model.table.gather(model.clean(raw.where(is_late)))
    )


def repair_staging(
    warehouse: Warehouse, model: StagingModel, raw: DataFrame
) -> DataFrame:
    """Reprocess only the days where staging differs from the raw data, regardless of age, and return those days.

    This backfills rows skipped by incremental runs without rewriting unaffected partitions. Staged days
    that are no longer in the raw table are kept.
    """
    expected_rows = model.clean(raw)
    sync_columns(warehouse, model.table, expected_rows.schema)
    drifted_days = truncate_lineage(
        find_drifted_days(warehouse.read(model.table), expected_rows, model.date_column)
    )
    # Safe to broadcast: at most one row per calendar day.
    batch = expected_rows.join(
        broadcast(drifted_days), col(model.date_column) == col("day"), "left_semi"
    )
    upsert_into(warehouse, model.table, batch, [model.date_column])
    warehouse.register(model.table)
    return drifted_days


def rebuild_mart(
    warehouse: Warehouse,
    mart: Mart,
    *staging_dfs: DataFrame,
    **shared_inputs: DataFrame,
) -> DataFrame:
    """Rebuild a mart from its inputs, overwrite its table and return it."""
    warehouse.overwrite(mart.table, mart.build(*staging_dfs, **shared_inputs))
    return warehouse.read(mart.table)


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild all four marts from the staging tables. The two fact tables share one pass over trades and bars."""
    persist_stack = ExitStack()
    positions_lock = threading.Lock()

    @cache
    def get_priced_positions() -> DataFrame:
        positions = marts.priced_positions(
            warehouse.read(STAGED_TRADES.table), warehouse.read(STAGED_PRICES.table)
        )
        return persist_stack.enter_context(persisted(positions))

    def rebuild(mart: Mart) -> None:
        shared_inputs = {}
        if mart in FACTS:
            with positions_lock:
                shared_inputs["priced"] = get_priced_positions()
        rebuild_mart(
            warehouse,
            mart,
            *(warehouse.read(model.table) for model in mart.inputs),
            **shared_inputs,
        )

    with persist_stack:
        _build_concurrently(
            warehouse, {mart.table: partial(rebuild, mart) for mart in MARTS}
        )


def _build_concurrently(
    warehouse: Warehouse, builders: Mapping[Table, Callable[[], object]]
) -> None:
    """Build independent tables concurrently and register them for SQL. One failure does not block the others."""

    def try_build(table: Table) -> Exception | None:
        try:
            builders[table]()
            warehouse.register(table)
        except Exception as error:
            return error
        return None

    errors = run_concurrently(warehouse.spark, try_build, builders)
    if failures := {
        table.name: error for table, error in zip(builders, errors) if error
    }:
        raise BuildFailed(list(failures)) from next(iter(failures.values()))


def refresh_models(
    warehouse: Warehouse,
    raw: Mapping[RecordSchema, DataFrame],
    *,
    full_refresh: bool = False,
    lookback_days: int = 0,
    as_views: bool = False,
) -> dict[str, DataFrame]:
    """Refresh the staging tables, rebuild the marts from them, and return all six models keyed by name.

    Tables are registered as `staging.<name>` and `marts.<name>`. A failure raises `BuildFailed`; repeat the call
    to retry. With `as_views`, nothing is written and each model is registered under its unqualified name as a
    temporary view that is recomputed on every read.
    """
    if as_views:
        views = compute_models(raw)
        for name, df in views.items():
            df.createOrReplaceTempView(f"{warehouse.prefix}{name}")
        return views

    refresh = partial(
        refresh_staging,
        warehouse,
        full_refresh=full_refresh,
        lookback_days=lookback_days,
    )
    _build_concurrently(
        warehouse,
        {
            model.table: partial(refresh, model, raw[layout])
            for layout, model in STAGING.items()
        },
    )
    rebuild_marts(warehouse)
    return read_stored_models(warehouse)


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the staging tables and marts that exist in the warehouse, keyed by name."""
    return {
        model.name: warehouse.read(model.table)
        for model in MODELS
        if warehouse.exists(model.table)
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the exact sum of its control column."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(CONTROL_COLUMNS[name]))
            .cast("decimal(38,4)")
            .alias("control_total"),
        )
        for name, df in tables.items()
    )
