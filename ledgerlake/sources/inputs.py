"""Input tables in a data directory, each stored as a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import BARS, TRADES, RecordSchema
from ledgerlake.sources.topics import FolderTopic
from ledgerlake.toolkit import files

_RAW_TABLES = {BARS: "raw_prices", TRADES: "raw_trades"}
_CSV_LINE_TABLES = {BARS: "price_csv", TRADES: "trade_csv"}
_MESSAGE_TABLES = {BARS: "price_messages", TRADES: "trade_messages"}


@dataclass(frozen=True)
class InputTables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has_raw(self, record_schema: RecordSchema) -> bool:
        return files.exists(self.spark, self.raw_path(record_schema))

    def raw(self, record_schema: RecordSchema) -> DataFrame:
        """Read the append-only raw table, which has the data columns and `consumed_at`."""
        return self.table(_RAW_TABLES[record_schema])

    def raw_path(self, record_schema: RecordSchema) -> str:
        return self.path(_RAW_TABLES[record_schema])

    def has_csv_lines(self, record_schema: RecordSchema) -> bool:
        return files.exists(self.spark, self.path(_CSV_LINE_TABLES[record_schema]))

    def csv_lines(self, record_schema: RecordSchema) -> DataFrame:
        """Read the lines of the source CSV files, with the same schema as `csv_files.read_lines`."""
        return self.table(_CSV_LINE_TABLES[record_schema])

    def topic(self, record_schema: RecordSchema) -> FolderTopic:
        return FolderTopic(self.path(_MESSAGE_TABLES[record_schema]))

    def price_feed(self) -> DataFrame:
        """Read the vendor responses for each download and symbol."""
        return self.table("price_feed")

    def vendor_reports(self) -> DataFrame:
        """Return the dividends and splits reported by earlier downloads and the current feed."""
        columns = ("download_id", "symbol", "date", "dividends", "stock_splits")
        return (
            self.table("corporate_actions")
            .select(*columns)
            .union(self.price_feed().select(*columns))
        )

    def watchlist(self) -> DataFrame:
        """Read the tickers that checks and monitors expect."""
        return self.table("watchlist")
