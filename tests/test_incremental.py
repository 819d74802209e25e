"""Tests for incremental loads: idempotency, data and schema changes, and failure recovery."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from ledgerlake.operators.staging import stage_prices
from ledgerlake.plans import models
from ledgerlake.plans.incremental import sync_columns, upsert_into
from ledgerlake.plans.models import (
    STAGED_PRICES,
    STAGED_TRADES,
    compute_control_totals,
    refresh_models,
    refresh_staging,
)
from ledgerlake.queries.common import read_raw
from ledgerlake.schemas import BARS, TRADES
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.toolkit.joins import union_all
from tests.builders import (
    assert_same_rows,
    make_bar,
    to_local_path,
    collect_sorted_rows,
    table,
    make_trade,
)

TABLE = STAGED_PRICES.table
EXISTING_BARS = [
    make_bar("2023-12-29", "AAA", 9),
    make_bar("2024-01-02", "AAA", 10),
    make_bar("2024-01-03", "AAA", 11),
]


@pytest.fixture
def cataloged(spark, warehouse):
    """Return a warehouse that registers its tables in the catalog, as a persistent warehouse does."""
    return Warehouse(spark, warehouse.root, warehouse.prefix)


def stage_bars(warehouse, bars, **options):
    staged_df = refresh_staging(
        warehouse, STAGED_PRICES, table(warehouse.spark, "raw_prices", bars), **options
    )
    return [
        close
        for _, close in collect_sorted_rows(staged_df, "price_date", "close_price")
    ]


def list_data_files(warehouse, pattern="*"):
    return set(to_local_path(warehouse.path(TABLE)).glob(f"month={pattern}/*.parquet"))


def test_incremental_load_appends_only_days_after_watermark_and_preserves_files(
    warehouse,
):
    stage_bars(warehouse, EXISTING_BARS)
    initial_files = list_data_files(warehouse)
    updated_bars = [
        *EXISTING_BARS,
        make_bar("2024-01-01", "BBB", 1),
        make_bar("2024-01-03 15:00:00", "BBB", 2),
        make_bar("2024-01-04", "AAA", 12),
    ]
    assert stage_bars(warehouse, updated_bars) == [9, 10, 11, 12]
    assert stage_bars(warehouse, updated_bars) == [9, 10, 11, 12]
    assert initial_files < list_data_files(warehouse)
    assert stage_bars(warehouse, updated_bars[1:], full_refresh=True) == [
        1,
        10,
        2,
        11,
        12,
    ]


def test_incremental_load_into_empty_table_inserts_all_rows(warehouse):
    assert stage_bars(warehouse, []) == []
    assert stage_bars(warehouse, EXISTING_BARS) == [9, 10, 11]


def test_lookback_applies_corrections_and_rewrites_only_affected_partitions(warehouse):
    stage_bars(warehouse, EXISTING_BARS)
    december_files = list_data_files(warehouse, "202312")
    corrected_bars = [
        make_bar("2024-01-02", "AAA", 20),
        make_bar("2024-01-03", "AAA", 21),
    ]
    assert stage_bars(warehouse, corrected_bars, lookback_days=1) == [9, 10, 21]
    assert stage_bars(warehouse, corrected_bars, lookback_days=1) == [9, 10, 21]
    assert list_data_files(warehouse, "202312") == december_files


def test_repair_restages_only_mismatched_days(spark, warehouse):
    stage_bars(warehouse, EXISTING_BARS)
    december_files = list_data_files(warehouse, "202312")
    raw_df = table(
        spark,
        "raw_prices",
        [
            make_bar("2023-11-01", "LATE", 1),
            EXISTING_BARS[0],
            make_bar("2024-01-02", "AAA", 20),
        ],
    )
    assert collect_sorted_rows(
        models.repair_staging(warehouse, STAGED_PRICES, raw_df)
    ) == [("2023-11-01", 0, 1), ("2024-01-02", 1, 1)]
    assert collect_sorted_rows(warehouse.read(TABLE), "close_price") == [
        (1,),
        (9,),
        (11,),
        (20,),
    ]
    assert list_data_files(warehouse, "202312") == december_files
    assert models.repair_staging(warehouse, STAGED_PRICES, raw_df).isEmpty()


def test_trade_upsert_preserves_duplicate_keys_and_is_null_safe(spark, warehouse):
    duplicate_trades = [make_trade("2024-01-02", "u1", "AAA", 5)] * 2
    raw_df = table(
        spark,
        "raw_trades",
        [*duplicate_trades, ("2024-01-02", "u1", "AAA", 5, 10, None, 50)],
    )
    for _ in range(2):
        staged_df = refresh_staging(warehouse, STAGED_TRADES, raw_df, lookback_days=7)
        assert collect_sorted_rows(staged_df, "transaction_type") == [
            (None,),
            ("BUY",),
            ("BUY",),
        ]


def test_upsert_recovers_from_failed_partition_swap_without_data_loss(
    spark, warehouse, monkeypatch
):
    stage_bars(warehouse, EXISTING_BARS)
    batch = stage_prices(
        table(spark, "raw_prices", [make_bar("2024-01-03", "AAA", 21)])
    )

    def delete_partition_and_fail(*_, **__):
        for path in list_data_files(warehouse, "202401"):
            path.unlink()
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_replace", delete_partition_and_fail)
        with pytest.raises(OSError):
            upsert_into(warehouse, TABLE, batch, STAGED_PRICES.key)

    restarted_warehouse = Warehouse(spark, warehouse.root)
    upsert_into(restarted_warehouse, TABLE, batch, STAGED_PRICES.key)
    assert collect_sorted_rows(restarted_warehouse.read(TABLE), "close_price") == [
        (9,),
        (10,),
        (21,),
    ]


def test_upsert_writes_new_partitions_once_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    stage_bars(warehouse, EXISTING_BARS)
    batch = stage_prices(
        table(
            spark,
            "raw_prices",
            [make_bar("2024-01-03", "AAA", 21), make_bar("2024-02-01", "AAA", 22)],
        )
    )
    rewritten_batches = []

    def spy_rewrite(target, df):
        rewritten_batches.append(collect_sorted_rows(df, "close_price"))
        Warehouse.rewrite(warehouse, target, df)

    monkeypatch.setattr(warehouse, "rewrite", spy_rewrite)
    for _ in range(2):
        upsert_into(warehouse, TABLE, batch, STAGED_PRICES.key)
        assert collect_sorted_rows(warehouse.read(TABLE), "close_price") == [
            (9,),
            (10,),
            (21,),
            (22,),
        ]
    assert rewritten_batches[0] == [(10,), (21,)]


def test_late_arriving_rows_from_multiple_tasks_are_written_to_one_file(
    spark, warehouse
):
    load_date = "2024-06-04"
    batches = [
        [
            make_bar("2024-06-03", ticker, 2, load_date),
            make_bar("2024-01-02", ticker, 1, load_date),
        ]
        for ticker in "ABCD"
    ]
    staged_df = refresh_staging(
        warehouse,
        STAGED_PRICES,
        union_all(table(spark, "raw_prices", batch) for batch in batches),
    )
    assert collect_sorted_rows(staged_df, "close_price") == [(1,)] * 4 + [(2,)] * 4
    assert (
        len(list_data_files(warehouse, "202401")),
        len(list_data_files(warehouse, "202406")),
    ) == (1, 4)


def test_retry_completes_partial_append_without_duplicates(warehouse, monkeypatch):
    stage_bars(warehouse, EXISTING_BARS)
    updated_bars = [
        *EXISTING_BARS,
        make_bar("2024-02-01", "AAA", 12),
        make_bar("2024-03-01", "AAA", 13),
    ]

    def fail_after_partial_append(*args):
        Warehouse.append(warehouse, *args)
        for path in list_data_files(warehouse, "202402"):
            path.unlink()
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append", fail_after_partial_append)
        stage_bars(warehouse, updated_bars)
    assert stage_bars(warehouse, updated_bars) == [9, 10, 11, 12, 13]


def test_orphaned_task_output_is_not_committed(warehouse):
    stage_bars(warehouse, EXISTING_BARS)
    orphaned_dir = (
        to_local_path(warehouse.path(TABLE))
        / "_temporary/0/task_202401010000_0001_m_000000/month=202312"
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-0.parquet").write_bytes(
        list_data_files(warehouse, "202312").pop().read_bytes()
    )
    assert stage_bars(
        warehouse, [*EXISTING_BARS, make_bar("2024-01-04", "AAA", 12)]
    ) == [9, 10, 11, 12]


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    failing_df = spark.range(1).selectExpr("int(assert_true(id > 0)) AS volume")
    for initial_bars in (None, EXISTING_BARS, EXISTING_BARS[:1], EXISTING_BARS[1:]):
        closes = initial_bars and stage_bars(warehouse, initial_bars, full_refresh=True)
        with pytest.raises(Exception, match="is not true"):
            warehouse.overwrite(replace(TABLE, partitioning=None), failing_df)
        assert warehouse.exists(TABLE) == bool(initial_bars)
        assert not initial_bars or collect_sorted_rows(
            warehouse.read(TABLE), "close_price"
        ) == [(close,) for close in closes]


def test_failed_rebuild_reports_table_name_and_keeps_previous_rows_queryable(
    spark, cataloged, monkeypatch
):
    def make_raw_sources(shares):
        trades = table(
            spark, "raw_trades", [make_trade("2024-01-02", "u1", "AAA", shares)]
        )
        return {BARS: table(spark, "raw_prices", EXISTING_BARS), TRADES: trades}

    def read_mart_metrics():
        volume = (
            spark.table(cataloged.sql_name(models.DIM_USERS.table))
            .first()
            .total_trade_volume
        )
        return volume, collect_sorted_rows(
            spark.table(cataloged.sql_name(models.USER_PNL.table)), "shares_held"
        )

    def build_failing_pnl(*staged):
        return models.USER_PNL.build(*staged).withColumn(
            "ticker", raise_error(col("ticker")).cast("string")
        )

    refresh_models(cataloged, make_raw_sources(1), full_refresh=True)
    with monkeypatch.context() as patch, pytest.raises(
        models.BuildFailed, match="build fct_user_pnl$"
    ):
        patch.setattr(
            models,
            "MARTS",
            [models.DIM_USERS, replace(models.USER_PNL, build=build_failing_pnl)],
        )
        refresh_models(cataloged, make_raw_sources(2), full_refresh=True)
    assert read_mart_metrics() == (20, [(1,)])
    refresh_models(cataloged, make_raw_sources(2), full_refresh=True)
    assert read_mart_metrics() == (20, [(2,)])
    assert not list(to_local_path(cataloged.root).rglob("_temporary"))


def test_repaired_partition_is_visible_in_catalog(spark, cataloged):
    stage_bars(cataloged, EXISTING_BARS)
    cataloged.register(TABLE)
    models.repair_staging(
        cataloged,
        STAGED_PRICES,
        table(spark, "raw_prices", [make_bar("2023-11-01", "LATE", 1)]),
    )
    assert spark.table(cataloged.sql_name(TABLE)).count() == 4


def test_scratch_warehouse_cleans_up_on_exit(spark):
    databases = spark.catalog.listDatabases()
    with Warehouse.scratch(spark) as scratch:
        stage_bars(scratch, EXISTING_BARS)
        scratch.register(TABLE)
        assert spark.table(scratch.sql_name(TABLE)).count() == 3
        assert spark.catalog.listDatabases() == databases
    assert (
        not spark.catalog.tableExists(scratch.sql_name(TABLE))
        and not to_local_path(scratch.root).exists()
    )


def test_sync_columns_evolves_table_to_target_schema(warehouse):
    stage_bars(warehouse, EXISTING_BARS[:1])
    target_schema = (
        warehouse.read(TABLE)
        .select("price_date", col("volume").cast("string"), lit(1).alias("flag"))
        .schema
    )
    changes = sync_columns(warehouse, TABLE, target_schema)
    assert (changes.added, changes.retyped) == (["flag"], ["volume"])
    assert "ticker" in changes.removed
    assert collect_sorted_rows(warehouse.read(TABLE)) == [("2023-12-29", "100", None)]
    assert not sync_columns(warehouse, TABLE, target_schema)


def test_incremental_load_of_complete_days_matches_full_refresh_after_failure(
    spark, warehouse, awkward_dir, monkeypatch
):
    raw_sources = read_raw(spark, awkward_dir)
    refresh_models(
        warehouse,
        {layout: df.where("date < '2025-01-15'") for layout, df in raw_sources.items()},
    )

    def fail_rebuild(*_):
        raise OSError("stopped between staging and marts")

    with monkeypatch.context() as patch:
        patch.setattr(models, "rebuild_marts", fail_rebuild)
        with pytest.raises(OSError):
            refresh_models(warehouse, raw_sources)

    expected = refresh_models(Warehouse.scratch(spark), raw_sources, as_views=True)
    assert_same_rows(
        compute_control_totals(refresh_models(warehouse, raw_sources)),
        compute_control_totals(expected),
    )
    for model in models.MODELS:
        assert_same_rows(
            expected[model.name], spark.table(warehouse.sql_name(model.table))
        )


def test_register_does_not_drop_managed_table(spark, cataloged):
    stage_bars(cataloged, EXISTING_BARS)
    spark.sql(f"CREATE DATABASE {cataloged.prefix}staging")
    spark.range(3).write.saveAsTable(cataloged.sql_name(TABLE))
    with pytest.raises(ValueError, match="another prefix"):
        cataloged.register(TABLE)
    assert spark.table(cataloged.sql_name(TABLE)).count() == 3
