"""A small synthetic test dataset with ties, duplicates, nulls and malformed records."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_PRICE = pa.decimal128(10, 2)
_STAMP = pa.timestamp("us")
_TEXT = pa.string()
_WHOLE = pa.int64()
_OHLC = ("open", "high", "low", "close")
_CSV_LINE_SCHEMA = {"file_name": _TEXT, "line_no": _WHOLE, "line_text": _TEXT}
_MESSAGE_SCHEMA = {
    "msg_offset": _WHOLE,
    "partition_no": _WHOLE,
    "sent_at": _STAMP,
    "payload": _TEXT,
}

SCHEMAS = {
    "raw_prices": {
        "date": _STAMP,
        "ticker": _TEXT,
        **dict.fromkeys(_OHLC, _PRICE),
        "volume": _WHOLE,
        "consumed_at": _STAMP,
    },
    "raw_trades": {
        "date": _STAMP,
        "user_id": _TEXT,
        "ticker": _TEXT,
        "shares": _WHOLE,
        "price": _PRICE,
        "action": _TEXT,
        "value": pa.decimal128(15, 2),
        "consumed_at": _STAMP,
    },
    "watchlist": {"ticker": _TEXT},
    "price_feed": {
        "download_id": _WHOLE,
        "symbol": _TEXT,
        "date": _TEXT,
        **dict.fromkeys(_OHLC, pa.float64()),
        "volume": _WHOLE,
        "dividends": pa.float64(),
        "stock_splits": pa.float64(),
    },
    "corporate_actions": {
        "download_id": _WHOLE,
        "symbol": _TEXT,
        "date": _TEXT,
        "dividends": pa.float64(),
        "stock_splits": pa.float64(),
    },
    "price_csv": _CSV_LINE_SCHEMA,
    "trade_csv": _CSV_LINE_SCHEMA,
    "price_messages": _MESSAGE_SCHEMA,
    "trade_messages": _MESSAGE_SCHEMA,
}

# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
TICKERS = ["AAA", "aaa", "AAA ", "", "NULL", 'Q"X,Y', "FLAT", "Ｚ", "😀"]
USERS = ["user_1", "user_2", "USER_2", " user_3", "", "user,4", "usér_5", "user_6"]

# This 150-day range includes the DST transition on which 02:30 does not exist in New York.
FIRST_DAY = dt.datetime(2024, 10, 20)
NUM_DAYS = 150

EDGE_CASE_NUMBERS = [
    "1.005",
    "-0.005",
    "2.675e1",
    "12.7",
    "-12.7",
    ".5",
    "5.",
    "+7",
    "007",
    "NaN",
    "1e8",
    "1e19",
    " 5",
    "x",
]
EDGE_CASE_DATES = [
    "2025-02-30",
    "2025-03",
    "2025-03-09 02:30:00.75",
    "2025-03-09T10:00:00",
    "2025-03-09 24:00:00",
    "soon",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[{}]",
    "{}",
    '{"ticker": "A"',
    '{"ticker": "A"} x',
    "{}{}",
    "{'a': 1}",
]


def write_table(data_dir: Path, name: str, rows: list) -> None:
    schema = pa.schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")


def write_empty_dataset(data_dir: Path) -> None:
    for name in SCHEMAS:
        write_table(data_dir, name, [])


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    bars = _inject_nulls_and_duplicates(rng, _generate_bars(rng))
    trades = _inject_nulls_and_duplicates(rng, _generate_trades(rng))
    write_table(data_dir, "raw_prices", bars)
    write_table(data_dir, "raw_trades", trades)
    write_table(data_dir, "watchlist", [["AAA"], ["FLAT"], [""], ["NEVER"]])
    write_table(data_dir, "price_feed", _generate_feed(rng))
    for record_type, rows in (("price", bars), ("trade", trades)):
        columns = list(SCHEMAS[f"raw_{record_type}s"])[:-1]
        recent_rows = [
            row
            for row in rows
            if row[0] is None or row[0] > FIRST_DAY + dt.timedelta(NUM_DAYS - 25)
        ]
        records = [
            _to_corrupted_strings(rng, dict(zip(columns, row))) for row in recent_rows
        ]
        write_table(
            data_dir, f"{record_type}_csv", _generate_csv_lines(rng, columns, records)
        )
        write_table(data_dir, f"{record_type}_messages", _messages(rng, records))
    write_table(data_dir, "corporate_actions", _generate_corporate_actions(rng))


def _generate_corporate_actions(rng: random.Random) -> list[list]:
    amounts = [0.0, 0.0, 0.23999999463558197, 0.1275, 1.5, -1.0, None, float("nan")]
    dates = [
        f"{FIRST_DAY + dt.timedelta(day, hours=23)}-05:00"
        for day in range(-9, NUM_DAYS + 9, 9)
    ]
    dates += [None, "rate limit", "2025-02-30 00:00:00"]
    download_ids = rng.choices([-3, -2, -1], k=200)
    return [
        [
            download_id,
            rng.choice(TICKERS),
            rng.choice(dates),
            *rng.choices(amounts, k=2),
        ]
        for download_id in download_ids
    ]


def _random_ingestion_time(rng: random.Random, event_time: dt.datetime) -> dt.datetime:
    return event_time + dt.timedelta(
        hours=rng.choice([26, 26, 26, 26, 26, 48, 49, 98, 99, -9, -200, 900])
    )


def _generate_bars(rng: random.Random) -> list[list]:
    rows = []
    for ticker in TICKERS:
        for day in range(rng.choice([3, 10]), NUM_DAYS - rng.choice([2, 15])):
            for _ in range(rng.choice([0, *[1] * 16, 2, 2, 3]) if day % 37 else 0):
                event_time = FIRST_DAY + dt.timedelta(
                    day, hours=rng.choice([0, 0, 0, 16])
                )
                close = Decimal(
                    "10"
                    if ticker == "FLAT"
                    else rng.choice(["8", "10", "12", "12.01", "9.6", "0.16"])
                )
                open_high_low = (
                    Decimal(
                        rng.choice(
                            ["0", "-3.2", "6.4", "10", "12", "12", "99999999.99"]
                        )
                    )
                    for _ in range(3)
                )
                rows.append(
                    [
                        event_time,
                        ticker,
                        *open_high_low,
                        close,
                        rng.choice([-5, 0, 10, 11, 2**40]),
                        _random_ingestion_time(rng, event_time),
                    ]
                )
    return [*rows, [FIRST_DAY, "ZERO", *[Decimal(0)] * 4, 1, FIRST_DAY]]


def _generate_trades(rng: random.Random) -> list[list]:
    rows = []
    for _ in range(1200):
        event_time = FIRST_DAY + dt.timedelta(
            rng.randrange(0, NUM_DAYS + 5, 5), hours=rng.choice([0, 2.5, 10])
        )
        shares = rng.choice([1, 1, 5, 5, 60, 900, 0, -1])
        price = Decimal(rng.choice(["10", "10", "9.99", "0.01", "0"]))
        action = rng.choice(["BUY"] * 5 + ["SELL"] * 3 + ["buy", "HOLD"])
        value = shares * price * rng.choice([1, 1, 1, 1, 1, 10, 0, -1])
        ticker = rng.choice([*TICKERS, *["AAA"] * 6, "UNPRICED"])
        for user_id in rng.choice(
            [[rng.choice(USERS)]] * 20 + [USERS[:1]] * 10 + [USERS[5:7]]
        ):
            rows.append(
                [
                    event_time,
                    user_id,
                    ticker,
                    shares,
                    price,
                    action,
                    value,
                    _random_ingestion_time(rng, event_time),
                ]
            )
    return rows


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[list]) -> list[list]:
    with_nulls = [
        [*(None if rng.random() < 0.02 else value for value in row[:-1]), row[-1]]
        for row in rows
    ]
    with_duplicates = (
        with_nulls
        + rng.sample(with_nulls, 100)
        + [with_nulls[len(with_nulls) // 2]] * 60
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_feed(rng: random.Random) -> list[list]:
    rows = []
    faults = [
        None,
        None,
        None,
        (2, "rate limit"),
        (2, "2025-02-30 00:00:00"),
        (2, None),
        (4, float("nan")),
        (6, 0.0),
    ]
    for download_id, fault in enumerate(faults):
        for symbol in rng.sample([*TICKERS, "FAR.TOO.LONG.A.NAME"], 5):
            for day in range(NUM_DAYS - 15, NUM_DAYS):
                date_str = f"{FIRST_DAY + dt.timedelta(day, hours=2.5)}{rng.choice(['', '+09:00', '-05:00'])}"
                prices = (
                    rng.choice([10.0, 10.005, 10.0061, 2.675, 1e-4, 1.5e7])
                    for _ in _OHLC
                )
                actions = (
                    rng.choice([*[0.0] * 12, 0.25, 2.0, None, float("nan")])
                    for _ in range(2)
                )
                rows.append([download_id, symbol, date_str, *prices, 2**33, *actions])
        if fault:
            rows[-1][fault[0]] = fault[1]
    return rows + rows[:3]


def _to_corrupted_strings(rng: random.Random, record: dict) -> dict:
    fields = {
        name: None if value is None else str(value) for name, value in record.items()
    }
    if rng.random() < 0.4:
        name = rng.choice(list(fields))
        edge_case_strings = ["NaN", "😀" * 10, "W" * 11, "W" * 21, "back\\slash"]
        is_string = name in ("ticker", "user_id", "action")
        fields[name] = rng.choice(
            EDGE_CASE_DATES
            if name == "date"
            else edge_case_strings if is_string else EDGE_CASE_NUMBERS
        )
    return fields


def _generate_csv_lines(
    rng: random.Random, columns: list[str], records: list[dict]
) -> list[list]:
    def format_field(text: str | None) -> str:
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.05
            else text
        )

    headers = {
        "plain.csv": columns,
        "reversed.csv": columns[::-1],
        "extra.csv": ["note", *columns, "date"],
        "short.csv": columns[:-1],
        "headless.csv": columns,
    }
    rows = [["header_only.csv", 1, ",".join(columns)]]
    for offset, (file_name, header) in enumerate(headers.items()):
        file_records = (
            {"note": 'see "log", later', **record}
            for record in records[offset :: len(headers)]
        )
        body = [
            ",".join(format_field(record[name]) for name in header)
            for record in file_records
        ]
        lines = [
            ",".join(header),
            *body,
            "",
            ",".join(header),
            body[0],
            body[1] + ",",
            body[2][:12],
            '"cut,,,,,,',
        ]
        file_rows = [
            [file_name, line_no, line] for line_no, line in enumerate(lines, start=1)
        ]
        rows += file_rows[1:] if file_name == "headless.csv" else file_rows
    return rows


def _messages(rng: random.Random, records: list[dict]) -> list[list]:
    def to_json_value(text: str | None) -> str:
        try:
            is_json_number = (
                isinstance(json.loads(text), int | float) and text == text.strip()
            )
        except (TypeError, ValueError):
            is_json_number = False
        return (
            text
            if is_json_number and rng.random() < 0.7
            else json.dumps(text, ensure_ascii=rng.random() < 0.5)
        )

    payloads = list(EDGE_CASE_PAYLOADS)
    for record in records:
        fields = [
            f'"{name}": {to_json_value(text)}'
            for name, text in record.items()
            if rng.random() < 0.98
        ]
        extra_fields = rng.choice(
            [
                [],
                [],
                ['"ticker": "OVERRIDDEN"'],
                ['"note": {"close": [1, "}"], "x": "\\": 5,"}'],
            ]
        )
        payloads.append("{" + ", ".join(extra_fields + fields) + "}")
    start_time = dt.datetime(2025, 4, 1)
    return [
        [2**33 + i, i % 3, start_time + dt.timedelta(hours=i), payload]
        for i, payload in enumerate(payloads)
    ]
