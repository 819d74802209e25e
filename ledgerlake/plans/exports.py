"""Export data that passes the quality gate to CSV files for downstream loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.operators.profiles import combine_ticker_profiles, profile_tickers
from ledgerlake.operators.suites import format_violated_rules, quality_gate_rules
from ledgerlake.schemas import BARS, TRADES, RecordSchema
from ledgerlake.sources.csv_files import read_csv, write_csv
from ledgerlake.sources.feeds import union_feeds, find_unreadable_feeds
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage
from ledgerlake.toolkit.session import run_concurrently

SKIPPED_FEEDS = Table("rejects", "skipped_feeds")
REJECTED_TRADES = Table("rejects", "gated_trades")
DOWNLOAD_REPORT = Table("reports", "downloads")
DOWNLOAD_TICKER_REPORT = Table("reports", "download_tickers")

# Exported prices are not rounded yet; that happens when they are loaded.
_EXPORTED_BARS_SCHEMA = (
    "date timestamp_ntz, ticker string, open double, high double, low double, close double, volume long, "
    "download_id long"
)


class NoReadableFeed(Exception):
    """Raised when none of the vendor's feeds can be read."""


def export_path(warehouse: Warehouse, layout: RecordSchema) -> str:
    return f"{warehouse.root}/exports/{layout.name}"


def export_feeds(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Write each download that passes the quality gate to CSV in date order, and return the rows read back.

    Unreadable feeds are skipped and recorded in `SKIPPED_FEEDS`. `DOWNLOAD_REPORT` profiles every download
    and lists the violated rules for rejected ones; `DOWNLOAD_TICKER_REPORT` holds the per-ticker profiles.
    """
    warehouse.overwrite(SKIPPED_FEEDS, find_unreadable_feeds(feed))
    bars = union_feeds(feed, skipped=warehouse.read(SKIPPED_FEEDS))
    violations = {
        name: F.sum(count) for name, count in quality_gate_rules(BARS).items()
    }
    verdicts = truncate_lineage(
        bars.groupBy("download_id").agg(
            format_violated_rules(violations).alias("refused_for")
        )
    )
    if verdicts.isEmpty():
        raise NoReadableFeed(
            f"No feed is readable; see {warehouse.path(SKIPPED_FEEDS)}"
        )

    writers = [_write_download_reports, _write_accepted_downloads]
    run_concurrently(
        warehouse.spark, lambda write: write(warehouse, bars, verdicts), writers
    )
    exported_bars = read_csv(
        warehouse.spark, export_path(warehouse, BARS), _EXPORTED_BARS_SCHEMA
    )
    # The quality gate rejects null tickers, so any null read back from CSV was originally an empty string.
    return exported_bars.select("download_id", *BARS.columns).fillna("", "ticker")


def _write_download_reports(
    warehouse: Warehouse, bars: DataFrame, verdicts: DataFrame
) -> None:
    warehouse.overwrite(
        DOWNLOAD_TICKER_REPORT, profile_tickers(bars, per=["download_id"])
    )
    profiles = combine_ticker_profiles(
        warehouse.read(DOWNLOAD_TICKER_REPORT), per=["download_id"]
    ).drop("tickers")
    warehouse.overwrite(DOWNLOAD_REPORT, profiles.join(verdicts, "download_id"))


def _write_accepted_downloads(
    warehouse: Warehouse, bars: DataFrame, verdicts: DataFrame
) -> None:
    rejected_downloads = broadcast_if_small(verdicts.where(col("refused_for") != ""))
    # A global sort lets a large download span several files while preserving row order across them.
    sorted_bars = skew_safe_join(
        bars, rejected_downloads, ["download_id"], "left_anti"
    ).orderBy("download_id", "date", "ticker")
    write_csv(
        sorted_bars,
        export_path(warehouse, BARS),
        folder_per=["download_id"],
        mode="overwrite",
    )


def export_trades(warehouse: Warehouse, raw_trades: DataFrame) -> DataFrame:
    """Write the trades that pass the quality gate to CSV, and return the rows read back.

    Failing rows are written to `REJECTED_TRADES` with their violated rules. Empty strings are read back as null.
    """
    checked_trades = raw_trades.withColumn(
        "refused_for", format_violated_rules(quality_gate_rules(TRADES))
    )
    is_valid = col("refused_for") == ""
    warehouse.overwrite(REJECTED_TRADES, checked_trades.where(~is_valid))
    write_csv(
        checked_trades.where(is_valid).select(*TRADES.columns),
        export_path(warehouse, TRADES),
        mode="overwrite",
    )
    return read_csv(warehouse.spark, export_path(warehouse, TRADES), TRADES.schema)
