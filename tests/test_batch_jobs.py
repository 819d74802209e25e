"""Tests for batch job outputs, quarantined records and reports. All feeds and files are synthetic."""

import datetime as dt

import pytest
from pyspark.sql.functions import raise_error

from ledgerlake.plans import exports, loading, nightly
from ledgerlake.plans.models import refresh_models
from ledgerlake.plans.monitoring import run_monitors
from ledgerlake.queries.common import read_raw
from ledgerlake.queries.monitoring import REPORT_DAY
from ledgerlake.queries.plain_sql import build_statement
from ledgerlake.schemas import BARS, PRICE, TRADES
from ledgerlake.sources.inputs import InputTables
from tests.builders import (
    make_bar,
    csv_lines,
    to_local_path,
    collect_sorted_rows,
    table,
    make_trade,
)
from tests.comparison import assert_matches_sql

HEADER = ",".join(BARS.columns)


def make_feed_row(download_id, symbol, day, close=1.5):
    return (download_id, symbol, f"{day} 00:00:00+09:00", 1.0, 2.0, 0.125, close, 7)


def test_reload_overwrites_table_and_quarantines_malformed_lines(spark, warehouse):
    first_batch = csv_lines(spark, a=[HEADER, "2024-01-02,OLD,1,1,1,1,1"])
    second_batch = csv_lines(
        spark,
        a=[HEADER, *["2024-01-03,NEW,1,1,1,1,1"] * 2, "2024-01-03,NEW,1,1,1,tbd,1"],
    )
    assert [
        loading.reload_raw(warehouse, BARS, lines)
        for lines in (first_batch, second_batch, second_batch)
    ] == [1, 2, 2]

    loaded_df = loading.loaded_rows(warehouse, BARS)
    assert collect_sorted_rows(loaded_df, "ticker") == [("NEW",)] * 2
    assert loaded_df.schema["close"].dataType == PRICE
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert (
        dt.timedelta(0)
        <= now - loaded_df.first()["_loaded_at"]
        < dt.timedelta(minutes=5)
    )
    assert collect_sorted_rows(warehouse.read(loading.rejected_lines_table(BARS))) == [
        ("a", 4, "bad_field", "close", "2024-01-03,NEW,1,1,1,tbd,1")
    ]


def test_rejected_dataset_does_not_overwrite_existing_data(spark, warehouse):
    valid_rows = [make_bar("2024-01-02", "AAA", 10)]
    invalid_rows = [make_bar("2024-01-03", "AAA", 0)]
    accepted = loading.validate_and_load(
        warehouse, BARS, table(spark, "raw_prices", valid_rows)
    )
    rejected = loading.validate_and_load(
        warehouse, BARS, table(spark, "raw_prices", valid_rows + invalid_rows)
    )
    assert (accepted.failed_checks, rejected.failed_checks) == ([], ["close_positive"])
    assert collect_sorted_rows(accepted.results, "admitted") == [(True,)] * 2
    assert collect_sorted_rows(loading.loaded_rows(warehouse, BARS), "close") == [(10,)]


def test_export_skips_unreadable_feeds_and_rejects_invalid_downloads_independently(
    spark, warehouse
):
    feed = [
        make_feed_row(1, "AAA", "2024-01-03"),
        *[make_feed_row(1, "BBB", "2024-01-02")] * 2,
        make_feed_row(1, "BAD", "2024-02-30"),
        make_feed_row(1, "BAD", "2024-01-02", close=0.0),
        make_feed_row(2, "AAA", "2024-01-02", close=float("nan")),
    ]
    exports.export_feeds(
        warehouse, table(spark, "price_feed", [make_feed_row(9, "OLD", "2024-01-01")])
    )
    exports.export_feeds(warehouse, table(spark, "price_feed", feed))

    (output_file,) = to_local_path(exports.export_path(warehouse, BARS)).glob("*/*.csv")
    assert output_file.parent.name == "download_id=1"
    assert output_file.read_text().splitlines() == [
        HEADER,
        *["2024-01-02 00:00:00,BBB,1.0,2.0,0.125,1.5,7"] * 2,
        "2024-01-03 00:00:00,AAA,1.0,2.0,0.125,1.5,7",
    ]
    assert collect_sorted_rows(
        warehouse.read(exports.SKIPPED_FEEDS), "download_id", "symbol"
    ) == [(1, "BAD")]
    assert collect_sorted_rows(warehouse.read(exports.DOWNLOAD_REPORT)) == [
        (1, 3, 2, "2024-01-02", "2024-01-03", 0, 1, ""),
        (2, 1, 1, "2024-01-02", "2024-01-02", 1, 0, "no_null_cells,close_positive"),
    ]
    ticker_counts = collect_sorted_rows(
        warehouse.read(exports.DOWNLOAD_TICKER_REPORT),
        "download_id",
        "ticker",
        "row_count",
    )
    assert ticker_counts == [(1, "AAA", 1), (1, "BBB", 2), (2, "AAA", 1)]


def test_export_is_empty_if_all_downloads_are_rejected_and_raises_if_no_feed_is_readable(
    spark, warehouse
):
    zero_close_df = table(
        spark, "price_feed", [make_feed_row(1, "AAA", "2024-01-02", close=0.0)]
    )
    assert exports.export_feeds(warehouse, zero_close_df).isEmpty()
    with pytest.raises(exports.NoReadableFeed):
        exports.export_feeds(
            warehouse, table(spark, "price_feed", [make_feed_row(1, "AAA", "soon")])
        )


def test_invalid_trades_are_quarantined_with_failed_checks(spark, warehouse):
    rows = [
        make_trade("2024-01-02", "u1", "AAA", 5),
        ("2024-01-02", "u2", "AAA", 0, 10, None, 0),
    ]
    assert collect_sorted_rows(
        exports.export_trades(warehouse, table(spark, "raw_trades", rows)), "user_id"
    ) == [("u1",)]
    assert collect_sorted_rows(
        warehouse.read(exports.REJECTED_TRADES), "user_id", "refused_for"
    ) == [("u2", "no_null_cells,known_action,shares_positive")]


def test_nightly_run_reports_and_resumes_from_failed_step(spark, warehouse, sample_dir):
    inputs = InputTables(spark, sample_dir)
    lines = inputs.csv_lines(TRADES)
    unreadable_lines = lines.withColumn(
        "line_text", raise_error("disk fault").cast("string")
    )
    with pytest.raises(nightly.StepFailed) as exc_info:
        nightly.run_nightly(
            warehouse,
            "monday",
            inputs.price_feed(),
            unreadable_lines,
            inputs.watchlist(),
        )
    assert exc_info.value.step == "load"
    assert not to_local_path(f"{warehouse.root}/staging").exists()

    # An empty feed would fail the export, so the retry only succeeds if it skips that completed step.
    retry_run = nightly.run_nightly(
        warehouse, "monday", inputs.price_feed().limit(0), lines, inputs.watchlist()
    )
    assert_matches_sql(retry_run.tables, build_statement("daily_ingestion"), sample_dir)
    next_run = nightly.run_nightly(
        warehouse, "tuesday", inputs.price_feed(), lines, inputs.watchlist()
    )
    assert_matches_sql(next_run.tables, build_statement("daily_ingestion"), sample_dir)


def test_monitoring_report_includes_full_results_for_each_monitor(
    spark, warehouse, sample_dir
):
    refresh_models(warehouse, read_raw(spark, sample_dir))
    report = run_monitors(
        warehouse, InputTables(spark, sample_dir).watchlist(), REPORT_DAY
    )
    assert len(report.results) == 7
    for name, result in report.results.items():
        assert_matches_sql(result, build_statement(name), sample_dir)
