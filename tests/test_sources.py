"""Tests for CSV files, JSON messages and topics. All records, including the malformed ones, are synthetic."""

import csv
import datetime as dt
import json
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from ledgerlake.queries import ingestion
from ledgerlake.schemas import BARS, TRADES
from ledgerlake.sources import csv_files
from ledgerlake.sources.inputs import InputTables
from ledgerlake.sources.messages import decode_messages, encode_messages
from ledgerlake.sources.records import filter_accepted
from ledgerlake.sources.topics import FolderTopic, from_kafka_records
from ledgerlake.toolkit import scratch
from tests.builders import (
    assert_same_rows,
    csv_lines,
    make_df,
    to_local_path,
    collect_sorted_rows,
    table,
    make_trade,
)

HEADER = ",".join(BARS.columns)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    contents = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(1, 300)],
        "sub/b.csv": ["é" * n for n in range(1, 60)],
    }
    (tmp_path / "sub").mkdir()
    for name, file_lines in contents.items():
        (tmp_path / name).write_text("\r\n".join(file_lines), encoding="utf-8-sig")
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = csv_files.read_lines(spark, str(tmp_path))
    actual = [
        (str(to_local_path(name).relative_to(tmp_path)), line_no, text)
        for name, line_no, text in collect_sorted_rows(lines)
    ]
    assert actual == [
        (name, line_no, text)
        for name, file_lines in contents.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]


def test_missing_files_raise_but_empty_export_returns_no_rows(spark, tmp_path):
    for path in (tmp_path / "absent", tmp_path):
        with pytest.raises(FileNotFoundError):
            csv_files.read_lines(spark, str(path))
    (tmp_path / "_SUCCESS").touch()
    assert csv_files.read_lines(spark, str(tmp_path)).count() == 0


def test_split_fields_matches_strict_csv_parser(spark):
    valid_lines = [
        "a,b",
        ",",
        " a , b ",
        '"a,b",c',
        '"",""""',
        'a"b,"c""d"',
        'x,"' + 'long, ""text"" ' * 5000 + '"',
        "\\,\\",
    ]
    malformed_lines = ['"cut', 'a,"b"c', '"a"",b']
    fields_df = make_df(spark, line=valid_lines + malformed_lines).select(
        csv_files.split_fields(col("line"))
    )
    assert [row[0] for row in fields_df.collect()] == [
        *csv.reader(valid_lines, strict=True),
        None,
        None,
        None,
    ]


def test_parse_records_uses_per_file_headers_and_reports_reject_reasons(spark):
    lines = csv_lines(
        spark,
        a=[
            "close,ticker,close",
            "1.005,AAA,9",
            "",
            '"",NaN,9',
            "NaN,,9",
            "1,AAA",
            '1,"AAA,9',
            "x,TICKER.TOO.LONG,9",
        ],
        b=[HEADER, HEADER],
    ).union(table(spark, "price_csv", [("c", 2, "1,2")]))
    parsed = csv_files.parse_records(lines, BARS)
    assert collect_sorted_rows(
        filter_accepted(parsed), "line_no", "ticker", "close", "volume"
    ) == [
        (2, "AAA", 1.01, None),
        (4, "NaN", None, None),
        (5, None, None, None),
    ]
    assert collect_sorted_rows(
        parsed.where("reason IS NOT NULL"),
        "file_name",
        "line_no",
        "reason",
        "field_name",
    ) == [
        ("a", 6, "field_count", None),
        ("a", 7, "bad_quoting", None),
        ("a", 8, "bad_field", "ticker"),
        ("b", 2, "bad_field", "date"),
        ("c", 2, "no_header", None),
    ]


def test_csv_round_trip_preserves_special_characters_and_timestamps(spark, tmp_path):
    users = [
        " pad ",
        "a,b",
        'q"q',
        '"',
        "NULL",
        "試験",
        "back\\",
        '\\"',
        "#hash",
        "two\nlines",
        "cr\r\nlf",
        " ",
        "\t",
    ]
    trades = table(
        spark,
        "raw_trades",
        [make_trade("2024-03-10 02:30:00.000250", user, user, 3) for user in users],
    )
    csv_files.write_csv(trades.select(*TRADES.columns), str(tmp_path / "out"))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path / "out"), TRADES.schema), trades
    )


PAYLOADS = {
    None: ("empty", None, None),
    "": ("empty", None, None),
    " ": ("not_object", None, None),
    "null": ("not_object", None, None),
    '[{"close": 1}]': ("not_object", None, None),
    '{"close": 1': ("not_object", None, None),
    '{"close": 1} x': ("not_object", None, None),
    '{"close": 1},{"close": 2}': ("not_object", None, None),
    '{"close": 1}]': ("not_object", None, None),
    "{'close': 1}": ("not_object", None, None),
    '{"close": 01}': ("not_object", None, None),
    '{"close": Infinity}': ("not_object", None, None),
    '{"close": true}': ("bad_field", None, None),
    '{"close": ""}': ("bad_field", None, None),
    '{"close": [1]}': ("bad_field", None, None),
    " {} ": (None, None, None),
    '{"close": NaN, "ticker": "NaN"}': (None, "NaN", None),
    '{"close": "NaN", "ticker": "INF", "extra": [NaN]}': (None, "INF", None),
    '{"close": 1.00499999999999999999, "ticker": 1.50}': (None, "1.50", 1.0),
    '{"close": 1, "close": "2.675e0", "Close": 3, "ticker": true}': (
        None,
        "true",
        2.68,
    ),
    '{"close": 1, "close": null, "ticker": "a\\": 5,"}': (None, 'a": 5,', None),
    '{"clos\\u0065": -1, "ticker": ":5,"}': (None, ":5,", -1),
}


def test_payloads_are_decoded_strictly(spark):
    decoded = decode_messages(make_df(spark, payload=list(PAYLOADS)), BARS)
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(decoded, "payload", "reason", "ticker", "close")
    } == PAYLOADS


@pytest.mark.parametrize("layout", [BARS, TRADES], ids=lambda layout: layout.name)
def test_message_round_trip_preserves_records(spark, awkward_dir, layout):
    records = filter_accepted(
        csv_files.parse_records(
            InputTables(spark, awkward_dir).csv_lines(layout), layout
        )
    )
    decoded = decode_messages(encode_messages(records, layout), layout)
    assert_same_rows(decoded.select(*layout.columns, "reason"), records)


def test_encoded_message_has_all_fields_and_unrounded_amounts(spark):
    lines = csv_lines(
        spark, a=[HEADER, '2024-01-02,"é"",""low"":""",+01.005,.5,5.,NaN,12.7']
    )
    (payload,) = encode_messages(csv_files.parse_records(lines, BARS), BARS).first()
    assert json.loads(payload, parse_float=Decimal) == {
        "date": "2024-01-02 00:00:00",
        "ticker": 'é","low":"',
        "open": Decimal("1.005"),
        "high": Decimal("0.5"),
        "low": 5,
        "close": None,
        "volume": 12,
    }


@pytest.mark.parametrize(
    ("publish", "reload"),
    [
        (ingestion.publish_prices, ingestion.reload_prices),
        (ingestion.publish_trades, ingestion.reload_trades),
    ],
)
def test_publishes_one_json_message_per_valid_record(
    spark, sample_dir, publish, reload
):
    published = [row.asDict() for row in publish(spark, sample_dir).collect()]
    assert len(published) == reload(spark, sample_dir).count()
    for row in published:
        assert json.loads(row.pop("message")) == row


def test_nested_json_in_string_field_is_preserved_verbatim(spark):
    values = ['{"a":1}', '{"ab":12}', "[1.50]", "[ 1,\n[2] ]", '["]\\""]', '{"":{}}']
    payloads = [
        f'{{"note": [{{"x": 1}}], "ticker": {value}, "close": 1.005}}'
        for value in values
    ]
    decoded = decode_messages(
        make_df(spark, payload=[*payloads, '{"ticker": "[text"}', '{"close": [1]}']),
        BARS,
    )
    assert [(row.ticker, row.close, row.field_name) for row in decoded.collect()] == [
        *((value, Decimal("1.01"), None) for value in values),
        ("[text", None, None),
        (None, None, "close"),
    ]


def test_folder_topic_never_reuses_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), segment_messages=10)
    payloads = spark.range(45, numPartitions=2).select(lit("{}").alias("payload"))
    assert [
        topic.publish(payloads),
        topic.publish(payloads),
        topic.publish(payloads.where("false")),
    ] == [45, 45, 0]
    assert (
        topic.read(spark).select("partition_no", "msg_offset").distinct().count() == 90
    )


def test_converts_kafka_records_to_messages(spark):
    sent_at = dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc)
    records = make_df(
        spark,
        partition=[2],
        offset=[7],
        timestamp=[sent_at],
        value=['{"ticker": "é"}'.encode()],
    )
    assert collect_sorted_rows(from_kafka_records(records)) == [
        (2, 7, "2024-03-10 02:30:00", '{"ticker": "é"}')
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert to_local_path(scratch.new_scratch_path(spark, "x")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_export_respects_max_rows_per_file(spark, tmp_path):
    trades = table(
        spark,
        "raw_trades",
        [make_trade("2024-01-02", f"two\nlines {i}", "AAA", 1) for i in range(5)],
    )
    export_df = trades.select(*TRADES.columns).coalesce(1)
    output_dir = tmp_path / "export"
    csv_files.write_csv(export_df, str(output_dir), file_rows=2)
    assert len(list(output_dir.glob("*.csv"))) == 3
    assert_same_rows(
        csv_files.read_csv(spark, str(output_dir), export_df.schema), export_df
    )
