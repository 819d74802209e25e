"""Test streaming queries across micro-batches, restarts and crashes, using synthetic messages."""

import datetime as dt
import threading
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when, xxhash64

from ledgerlake.operators.merging import filter_after_high_water_mark
from ledgerlake.plans import routes
from ledgerlake.queries.common import read_trades
from ledgerlake.queries.plain_sql import build_statement
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES
from ledgerlake.sources.inputs import InputTables
from ledgerlake.sources.topics import FolderTopic, stream_parquet
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming import aggregates, landing, marking, merges
from ledgerlake.streaming.control import drain_queries
from ledgerlake.streaming.replay import replay
from ledgerlake.toolkit.skew import HotKeys
from tests.builders import (
    assert_same_rows,
    make_bar,
    make_df,
    to_local_path,
    collect_sorted_rows,
    table,
    make_trade,
)
from tests.comparison import assert_matches_sql


def make_incremental_streams(spark, data_dir, *record_schemas):
    """Replay the raw tables as streams in three increments."""
    return replay(
        spark,
        [
            InputTables(spark, data_dir).raw_path(record_schema)
            for record_schema in record_schemas
        ],
    )


def simulate_crash_before_commit(warehouse, sink_table):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = to_local_path(warehouse.progress_path(sink_table)) / "commits"
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink()


def make_numbered_messages(spark, start, end):
    """Build bar messages with the sequence number as volume. Every tenth payload is truncated JSON."""
    payload = format_string(
        '{"volume": %d%s', "id", when(col("id") % 10 == 0, "").otherwise("}")
    )
    return spark.range(start, end, numPartitions=2).select(payload.alias("payload"))


def assert_exactly_once_delivery(warehouse, message_count):
    assert collect_sorted_rows(landing.landed_rows(warehouse, BARS), "volume") == [
        (n,) for n in range(message_count) if n % 10
    ]
    assert landing.read_dead_letters(warehouse, BARS).count() == message_count / 10


def test_replay_delivers_each_row_once_in_ingestion_order(
    spark, warehouse, awkward_dir
):
    sink_table = Table("raw", "copy")
    for batch_id, (bars,) in enumerate(
        make_incremental_streams(spark, awkward_dir, BARS)
    ):
        drain_queries(
            [
                warehouse.append_stream(
                    sink_table, bars.withColumn("batch", lit(batch_id))
                ).start()
            ]
        )
    assert_same_rows(
        InputTables(spark, awkward_dir).raw(BARS), warehouse.read(sink_table)
    )
    batch_timestamps = collect_sorted_rows(
        warehouse.read(sink_table).select("batch", "consumed_at").distinct()
    )
    assert batch_timestamps[-1][0] == 2
    assert [timestamp for _, timestamp in batch_timestamps] == sorted(
        {timestamp for _, timestamp in batch_timestamps}
    )


STREAMING_TABLES = {
    "stream_dedup_trades": (
        merges.start_deduplicating_trades,
        TRADES,
        merges.DISTINCT_TRADES,
    ),
    "stream_upsert_bars": (merges.start_upserting_bars, BARS, merges.CURRENT_BARS),
    "stream_price_alerts": (merges.start_price_alerts, BARS, merges.PRICE_ALERTS),
}


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_streaming_writes_are_idempotent_on_batch_replay(
    spark, warehouse, awkward_dir, name
):
    start_query, record_schema, sink_table = STREAMING_TABLES[name]
    for (stream,) in make_incremental_streams(spark, awkward_dir, record_schema):
        drain_queries([start_query(warehouse, stream)])
        simulate_crash_before_commit(warehouse, sink_table)
    drain_queries([start_query(warehouse, stream)])
    assert_matches_sql(warehouse.read(sink_table), build_statement(name), awkward_dir)


def test_positions_are_correct_after_replay_and_compaction(
    spark, warehouse, awkward_dir, monkeypatch
):
    positions = replace(aggregates.LIVE_POSITIONS, compact_every=2)
    monkeypatch.setattr(aggregates, "LIVE_POSITIONS", positions)
    for batch_number, (trades,) in enumerate(
        make_incremental_streams(spark, awkward_dir, TRADES), start=1
    ):
        drain_queries([aggregates.start_positions(warehouse, trades)])
        simulate_crash_before_commit(warehouse, positions.table)
        if batch_number == positions.compact_every:
            assert (
                warehouse.read(positions.table).count()
                == positions.read(warehouse).count()
            )
    drain_queries([aggregates.start_positions(warehouse, trades)])
    assert_matches_sql(
        positions.read(warehouse), build_statement("stream_positions"), awkward_dir
    )


def test_windows_evict_state_without_dropping_on_time_trades(
    spark, warehouse, awkward_dir
):
    for (trades,) in make_incremental_streams(spark, awkward_dir, TRADES):
        queries = aggregates.start_trade_windows(warehouse, trades)
        drain_queries(queries)
    windows = aggregates.trade_windows(warehouse)
    total_windows = assert_matches_sql(
        windows, build_statement("stream_trade_windows"), awkward_dir
    )
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal < total_windows / 5

    late_trade_count = warehouse.read(aggregates.TOO_LATE_TRADES).count()
    assert late_trade_count > 0
    assert (
        windows.agg(F.sum("trade_count")).first()[0] + late_trade_count
        == read_trades(spark, awkward_dir).count()
    )


def test_salted_join_matches_rows_across_restarts(
    spark, warehouse, awkward_dir, configure
):
    configure("spark.ledgerlake.hotKeyMinRows", 1)
    history = {
        BARS: make_df(spark, ticker=["AAA", "FLAT"] * 9),
        TRADES: make_df(spark, ticker=["AAA", "NULL"] * 9),
    }
    hot_keys = marking.find_hot_tickers(history)
    assert all(hot_keys.values())
    for trades, bars in make_incremental_streams(spark, awkward_dir, TRADES, BARS):
        query = marking.start_marking_trades(warehouse, trades, bars, hot_keys)
        drain_queries([query])
        # Restarts pass no hot keys and must reuse the salting from the first run.
        hot_keys = None
    assert_matches_sql(
        warehouse.read(marking.MARKED_TRADES),
        build_statement("stream_trade_bar_join"),
        awkward_dir,
    )
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal
        < InputTables(spark, awkward_dir).raw(TRADES).count() / 5
    )


def test_new_hot_key_is_salted_without_losing_matches(
    spark, warehouse, tmp_path, monkeypatch
):
    def ingest_and_join(hot_keys, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            batch_df = table(spark, name, rows)
            source_dir = str(tmp_path / name)
            batch_df.write.mode("append").parquet(source_dir)
            streams.append(stream_parquet(spark, source_dir, batch_df.schema))
        query = marking.start_marking_trades(warehouse, *streams, hot_keys)
        drain_queries([query])
        return sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )

    def make_trades(day, ingestion_date):
        return [
            make_trade(day, f"u{i}", "AAA", 1, landed=ingestion_date) for i in range(20)
        ]

    ingest_and_join(
        None,
        raw_trades=make_trades("2024-01-01", "2024-01-01"),
        raw_prices=[make_bar("2024-01-01", "AAA", 11, "2024-01-02")],
    )
    restart_time = dt.datetime(2024, 1, 3, tzinfo=dt.UTC)
    monkeypatch.setattr(marking, "time", SimpleNamespace(time=restart_time.timestamp))
    ticker_hash = make_df(spark, ticker=["AAA"]).select(xxhash64("ticker")).first()[0]
    state_rows_added = ingest_and_join(
        {TRADES: HotKeys(["ticker"], [ticker_hash], [4])},
        raw_trades=make_trades("2024-01-01", "2024-01-05")
        + make_trades("2024-01-07", "2024-01-07"),
        raw_prices=[make_bar("2024-01-07", "AAA", 12, "2024-01-08")],
    )
    assert collect_sorted_rows(
        warehouse.read(marking.MARKED_TRADES).groupBy("close_price").count()
    ) == [(11, 40), (12, 20)]
    assert state_rows_added == 40 + 4


def test_failure_before_state_upsert_does_not_duplicate_alerts(
    spark, warehouse, awkward_dir, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    for (bars,) in make_incremental_streams(spark, awkward_dir, BARS):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="disk full"
        ):
            patch.setattr(merges, "upsert_into", raise_disk_full)
            drain_queries([merges.start_price_alerts(warehouse, bars)])
        drain_queries([merges.start_price_alerts(warehouse, bars)])
    assert_matches_sql(
        warehouse.read(merges.PRICE_ALERTS),
        build_statement("stream_price_alerts"),
        awkward_dir,
    )


def test_ingestion_is_rate_limited_and_exactly_once_after_crash(spark, warehouse):
    topic = FolderTopic(f"{warehouse.root}/topic", segment_messages=50)
    topic.publish(make_numbered_messages(spark, 0, 200))
    (consumer,) = landing.start_consumers(warehouse, {BARS: topic}, max_messages=100)
    drain_queries([consumer])
    assert [progress.numInputRows for progress in consumer.recentProgress] == [100, 100]

    simulate_crash_before_commit(warehouse, landing.landing_table(BARS))
    topic.publish(make_numbered_messages(spark, 200, 260))
    for _ in range(2):
        drain_queries(
            landing.start_consumers(warehouse, {BARS: topic}, max_messages=100)
        )
        assert_exactly_once_delivery(warehouse, 260)

    consumed_at = landing.landed_rows(warehouse, BARS).first().consumed_at
    assert consumed_at.microsecond == 0
    assert abs(
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - consumed_at
    ) < dt.timedelta(minutes=5)


def test_batches_respect_max_messages_regardless_of_segment_size(spark, warehouse):
    topic = routes.get_folder_topics(warehouse)[BARS]
    topic.publish(make_numbered_messages(spark, 0, 450).coalesce(1))
    (consumer,) = landing.start_consumers(warehouse, {BARS: topic}, max_messages=100)
    drain_queries([consumer])
    assert sorted(progress.numInputRows for progress in consumer.recentProgress) == [
        50,
        100,
        100,
        100,
        100,
    ]
    assert_exactly_once_delivery(warehouse, 450)


def test_uncommitted_batch_files_are_ignored(spark, warehouse):
    topic = routes.get_folder_topics(warehouse)[BARS]
    topic.publish(make_numbered_messages(spark, 0, 20))
    drain_queries(landing.start_consumers(warehouse, {BARS: topic}))
    for path in list(
        to_local_path(warehouse.path(landing.landing_table(BARS))).glob(
            "month=*/*.parquet"
        )
    ):
        path.with_name(f"stray-{path.name}").write_bytes(path.read_bytes())
    assert_exactly_once_delivery(warehouse, 20)


def test_incremental_read_prunes_old_landing_partitions(spark, warehouse):
    topic = routes.get_folder_topics(warehouse)[BARS]
    topic.publish(
        make_df(
            spark,
            payload=[
                f'{{"date": "2024-{day}"}}'
                for day in ("01-31", "02-01", "02-02", "03-01")
            ],
        )
    )
    drain_queries(landing.start_consumers(warehouse, {BARS: topic}))
    (january_file,) = to_local_path(warehouse.path(landing.landing_table(BARS))).glob(
        "month=202401/*.parquet"
    )
    january_file.write_text("made unreadable for the test")
    incremental_df = filter_after_high_water_mark(
        landing.landed_rows(warehouse, BARS), dt.date(2024, 2, 1)
    )
    assert collect_sorted_rows(incremental_df, "day") == [
        ("2024-02-02",),
        ("2024-03-01",),
    ]


def test_late_bar_rewrites_only_its_day_partition(spark, warehouse):
    def upsert_and_list_files(*bars):
        raw_df = table(spark, "raw_prices", bars)
        raw_df.write.mode("append").parquet(f"{warehouse.root}/bars")
        drain_queries(
            [
                merges.start_upserting_bars(
                    warehouse,
                    stream_parquet(spark, f"{warehouse.root}/bars", raw_df.schema),
                )
            ]
        )
        return set(
            to_local_path(warehouse.path(merges.CURRENT_BARS)).glob("*/*.parquet")
        )

    files_before = upsert_and_list_files(
        *(make_bar(f"2024-01-0{day}", "AAA", day) for day in (1, 2, 3))
    )
    files_after = upsert_and_list_files(
        make_bar("2024-01-02", "AAA", 9, landed="2024-07-01")
    )
    assert {path.parent.name for path in files_before ^ files_after} == {"day=20240102"}
    assert collect_sorted_rows(warehouse.read(merges.CURRENT_BARS), "close_price") == [
        (1,),
        (3,),
        (9,),
    ]


def test_pipeline_retry_ingests_each_record_once(
    spark, warehouse, sample_dir, monkeypatch
):
    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    inputs = InputTables(spark, sample_dir)
    csv_lines = {
        record_schema: inputs.csv_lines(record_schema)
        for record_schema in RECORD_SCHEMAS
    }
    run_pipeline = partial(
        routes.files_to_marts,
        warehouse,
        csv_lines,
        routes.get_folder_topics(warehouse),
        inputs.watchlist(),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(routes, "refresh_models", raise_disk_full)
        run_pipeline()
    assert_matches_sql(
        run_pipeline().models["fct_daily_portfolio_value"],
        build_statement("files_to_marts"),
        sample_dir,
    )


def test_graceful_shutdown_drains_pending_messages(spark, warehouse):
    topic = FolderTopic(f"{warehouse.root}/topic")
    stop_requested = threading.Event()
    topic.publish(make_numbered_messages(spark, 0, 20))
    # With a one-hour trigger interval, only the shutdown drain can ingest the later messages.
    consume_hourly = partial(
        landing.consume_until,
        stop_requested,
        warehouse,
        {BARS: topic},
        interval_seconds=3600,
    )
    consumer_thread = threading.Thread(target=consume_hourly)
    consumer_thread.start()
    topic.publish(make_numbered_messages(spark, 20, 50))
    stop_requested.set()
    consumer_thread.join(timeout=120)
    assert not spark.streams.active
    assert_exactly_once_delivery(warehouse, 50)


def test_rerun_without_new_messages_is_idempotent(spark, warehouse, sample_dir):
    topics = {
        record_schema: InputTables(spark, sample_dir).topic(record_schema)
        for record_schema in RECORD_SCHEMAS
    }
    for _ in range(2):
        models = routes.stream_to_marts(warehouse, topics)
    assert_matches_sql(
        models["fct_user_pnl"], build_statement("stream_to_marts"), sample_dir
    )
