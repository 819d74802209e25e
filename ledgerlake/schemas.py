"""Schemas for the two record types the library ingests: daily price bars and portfolio trades."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(15, 2)


@dataclass(frozen=True)
class Field:
    """A data column definition. `max_length` is the maximum string length, in characters."""

    name: str
    type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class RecordSchema:
    """The data columns of a record type, shared by files, messages and raw tables.

    `dataset` is the label used in reports; `name` is the name of the raw table and the topic.
    """

    dataset: str
    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def money_columns(self) -> list[str]:
        return [
            field.name for field in self.fields if isinstance(field.type, DecimalType)
        ]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


BARS = RecordSchema(
    dataset="stock_prices",
    name="stock_prices",
    fields=(
        Field("date", TimestampNTZType()),
        Field("ticker", StringType(), max_length=10),
        Field("open", PRICE),
        Field("high", PRICE),
        Field("low", PRICE),
        Field("close", PRICE),
        Field("volume", LongType()),
    ),
)

TRADES = RecordSchema(
    dataset="transactions",
    name="portfolio_transactions",
    fields=(
        Field("date", TimestampNTZType()),
        Field("user_id", StringType(), max_length=20),
        Field("ticker", StringType(), max_length=10),
        Field("shares", LongType()),
        Field("price", PRICE),
        Field("action", StringType(), max_length=10),
        Field("value", AMOUNT),
    ),
)

RECORD_SCHEMAS = (BARS, TRADES)
