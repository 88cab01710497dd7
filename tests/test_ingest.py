import json
from dataclasses import replace
from decimal import Decimal
from itertools import batched
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapelens.ingest import consumer
from tapelens.ingest.bars import minute_bars
from tapelens.ingest.compaction import compact, compact_bronze, get_folder_sizes
from tapelens.ingest.consumer import consume, ingest_bronze
from tapelens.ingest.partials import (
    SYMBOL_BITS,
    merge_partial_bars,
    partial_bars,
    bars_from_partials,
)
from tapelens.ingest.producer import extract_completed_quotes, publish_polls
from tapelens.ingest.quotes import parse_quotes
from tapelens.ingest.silver import BatchBounds, load_bars, merge_revisions
from tapelens.sources.inputs import read_input
from tapelens.sources.table import Table
from tapelens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tapelens.streaming.runner import StreamRun
from tests import odd_data
from tests.compare import assert_matches_sql, assert_same_rows, expected_rows, rows_of
from tests.rows import (
    NOW,
    at,
    by_key,
    collect_column,
    append_stream_file,
    make_df,
    minutes,
    quote,
    write_data,
)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    """Return a topic of edge-case messages, split into files mid-minute and written newest first."""
    for messages in reversed(list(batched(odd_data.quote_messages(), 18))):
        append_stream_file(tmp_path / "topic", "quote_messages", list(messages))
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), read_size=1)


def test_publishes_last_bar_with_volume(spark, odd_dir):
    polls, watchlist = (
        read_input(spark, odd_dir, name) for name in ("quote_polls", "watchlist")
    )
    quotes = by_key(extract_completed_quotes(polls, watchlist), "poll_id")
    assert sorted(quotes) == [0, 1, 5]
    assert (quotes[0]["volume"], quotes[0]["market_price"]) == (6, 2.0001)
    assert quotes[5]["sector"] == "Unknown"
    assert json.loads(quotes[1]["payload"])["close"] is None


def test_published_quotes_round_trip_without_duplicates(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    polls, watchlist = (
        read_input(spark, data_dir, name) for name in ("quote_polls", "watchlist")
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_polls(polls.filter("poll_id % 3 = 0"), watchlist, topic)
    sent = publish_polls(polls, watchlist, topic).drop("poll_id", "payload")
    received = parse_quotes(topic.read(spark)).withColumnRenamed(
        "source_bar_time", "bar_time"
    )
    assert_same_rows(rows_of(received.select(*sent.columns)), rows_of(sent))


def test_kafka_records_become_messages_with_unique_ids(spark):
    messages = make_df(spark, "quote_messages", [quote(1, NOW)])
    records = to_kafka_records(messages).selectExpr(
        "CAST(key AS BINARY) AS key",
        "CAST(value AS BINARY) AS value",
        "inline(array(struct(0, 5L), struct(1, 5L), struct(0, 6L))) AS (`partition`, `offset`)",
        "current_timestamp() AS `timestamp`",
    )
    quotes = by_key(parse_quotes(from_kafka_records(records)), "message_id")
    assert [row["fetched_at"] for row in quotes.values()] == [NOW] * 3
    assert open_topic("kafka://a:1,b:2/quotes") == KafkaTopic("a:1,b:2", "quotes")


def test_bar_open_and_close_follow_arrival_order(spark):
    messages = [
        quote(1, at("17:00:50"), None, volume=None),
        quote(2, at("17:00:40"), 2.00005),
        quote(3, at("17:00:30"), 9),
        quote(4, at("17:00:20"), 3),
        quote(5, at("17:00:10"), None),
    ]
    [bar] = rows_of(
        minute_bars(parse_quotes(make_df(spark, "quote_messages", messages)))
    )
    prices = [bar[f"{price}_price"] for price in ("open", "high", "low", "close")]
    assert (prices, bar["volume"], bar["tick_count"]) == ([2.0001, 9, 2.0001, 3], 40, 3)
    assert (bar["bar_start"], bar["bar_end"]) == (at("17:00:10"), at("17:00:50"))


@pytest.mark.parametrize("table", ["bronze/quotes", "bronze/quarantine"])
def test_bronze_ingest_is_exactly_once_across_restart(
    topic, lake, run, odd_dir, stop_before_commit, table
):
    stop_before_commit(table)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        ingest_bronze(topic, lake, run)
    ingest_bronze(topic, lake, run)
    quotes = lake.bronze().read().drop("quote_date", "quote_hour")
    assert_matches_sql("bronze_ingest", quotes, odd_dir)
    assert_matches_sql(
        "quote_rejects", lake.quarantine().read().drop("received_date"), odd_dir
    )
    files = Path(lake.bronze().path).glob(
        "*/quote_date=*/quote_hour=*/symbol=*/*.parquet"
    )
    assert len({tuple(pq.read_schema(file).types) for file in files}) == 1


@pytest.mark.parametrize(
    ("table", "checkpoint"),
    [
        ("bronze/quotes", "checkpoint"),
        ("bronze/quotes", "new"),
        ("silver/partial_bars", "checkpoint"),
        ("silver/bars", "checkpoint"),
        ("silver/bars", "new"),
        ("silver/unstorable_bars", "new"),
    ],
)
def test_bars_include_all_quotes_across_batches_and_restarts(
    spark, topic, lake, run, odd_dir, tmp_path, stop_before_commit, table, checkpoint
):
    load_bars(lake, read_input(spark, odd_dir, "silver_bars"))
    stop_before_commit(table)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        consume(topic, lake, run)
    consume(
        topic, lake, replace(run, checkpoint=str(tmp_path / checkpoint), read_size=3)
    )
    assert_matches_sql("consume_quotes", lake.silver_bars(), odd_dir)
    rejected_bars = lake.unstorable_bars().read().drop("trade_date", "slot")
    assert_matches_sql("unstorable_bars", rejected_bars, odd_dir)
    assert collect_column(rejected_bars, "reason") == [
        "no_close",
        "price_too_large",
        *["sector_conflict"] * 2,
    ]


def test_reload_inserts_only_missing_bars(spark, odd_dir, lake):
    bars = read_input(spark, odd_dir, "silver_bars")
    load_bars(lake, bars.filter("bar_minute % 2 = 0"))
    load_bars(lake, bars)
    assert_same_rows(rows_of(lake.silver_bars().drop("is_new")), rows_of(bars))


def test_late_quotes_rewrite_only_affected_bars(
    lake, run, tmp_path, stop_before_commit
):
    messages = [
        quote(10 * m + s, NOW + minutes(m), symbol=f"S{s}")
        for m in range(3)
        for s in range(8)
    ]
    for m in (1, 2):
        messages.append(quote(10 * m + 8, NOW, m, NOW + minutes(m), symbol="S0"))
    messages.append(quote(29, NOW, 1e9, NOW + minutes(2), symbol="S1"))
    data_dir = write_data(tmp_path / "data", quote_messages=messages)
    topic = FolderTopic(str(data_dir / "quote_messages.parquet"))
    stop_before_commit("silver/bar_revisions")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        consume(topic, lake, run, batch_seconds=60)
    consume(topic, lake, run, batch_seconds=60)

    assert_matches_sql("consume_quotes", lake.silver_bars(), data_dir)
    files = Path(lake.path("silver")).glob("bar*/**/*.parquet")
    # One row per bar, three revisions, and one uncommitted revision from the failed run.
    assert sum(pq.read_metadata(file).num_rows for file in files) == 24 + 3 + 1
    log = rows_of(lake.batch_log().read().orderBy("batch_at"))
    assert [tuple(row.values())[1:5] for row in log] == [
        (8, 8, 0, 8),
        (9, 8, 1, 16),
        (10, 8, 1, 23),
    ]

    stop_before_commit("silver/bar_revisions")
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        merge_revisions(lake)
    assert_matches_sql("consume_quotes", lake.silver_bars(), data_dir)
    merge_revisions(lake)
    assert not lake.bar_revisions().partitions
    assert_matches_sql(
        "consume_quotes", lake.silver().read().drop("trade_date", "slot"), data_dir
    )


def test_batch_log_records_hourly_silver_changes(spark, data_root, lake, run, tmp_path):
    data_dir = data_root / "sf0.001"
    initial_bars, messages = (
        rows_of(read_input(spark, data_dir, n))
        for n in ("silver_bars", "quote_messages")
    )
    load_bars(lake, read_input(spark, data_dir, "silver_bars"))
    topic = FolderTopic(str(data_dir / "quote_messages.parquet"))
    consume(topic, lake, replace(run, upkeep_every=4), batch_seconds=3600)
    log = by_key(lake.batch_log().read(), "batch_at")
    assert sum(row["message_count"] for row in log.values()) == len(messages)

    before = {
        (bar["symbol"], bar["bar_time"]): bar | {"is_new": False}
        for bar in initial_bars
    }
    for hour, row in sorted(log.items()):
        received = [
            message
            for message in messages
            if message["received_at"] < hour + minutes(60)
        ]
        snapshot_dir = write_data(
            tmp_path / "so far", silver_bars=initial_bars, quote_messages=received
        )
        after = {
            (bar["symbol"], bar["bar_time"]): bar
            for bar in expected_rows("consume_quotes", snapshot_dir)
        }
        updated_count = sum(
            after[key] != before[key] for key in after.keys() & before.keys()
        )
        assert tuple(row.values())[2:5] == (
            len(after.keys() - before.keys()),
            updated_count,
            len(after),
        )
        assert row["duration_seconds"] > 0
        before = after


def test_large_hourly_batch_is_range_partitioned_across_writers(
    lake, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(consumer, "QUOTES_PER_WRITER", (20, 20))
    messages = [quote(n, NOW + minutes(n), symbol=f"S{n}") for n in range(61)]
    data_dir = write_data(tmp_path / "data", quote_messages=messages)
    consume(
        FolderTopic(str(data_dir / "quote_messages.parquet")),
        lake,
        run,
        batch_seconds=3600,
    )
    for table in (lake.bronze(), lake.partial_bars(), lake.silver()):
        files = Path(table.path).rglob("*.parquet")
        assert sorted(pq.read_metadata(file).num_rows for file in files) == [
            1,
            20,
            20,
            20,
        ]
    assert collect_column(lake.read("batch_log"), "message_count", "batch_at") == [
        60,
        1,
    ]
    assert_matches_sql("consume_quotes", lake.silver_bars(), data_dir)


def test_batch_bounds_cover_many_sparse_minutes(spark):
    sparse_minutes = [n * n for n in range(200)]
    bounds = BatchBounds(
        [
            (minute << SYMBOL_BITS, (minute << SYMBOL_BITS) + 9)
            for minute in sparse_minutes
        ]
    )
    bars = spark.range(40_000).selectExpr(
        "id",
        "timestamp_seconds(60 * id) AS bar_time",
        f"shiftleft(id, {SYMBOL_BITS}) + 9 bar_key",
    )
    for predicate in (bounds.by_time(), bounds.by_key()):
        covered = collect_column(bars.filter(predicate), "id")
        assert set(sparse_minutes) <= set(covered) and len(covered) < 25_000


def test_partial_bar_merge_is_independent_of_quote_partitioning(spark, odd_dir):
    quotes = parse_quotes(read_input(spark, odd_dir, "quote_messages"))
    splits = (
        quotes.filter(f"pmod(hash(message_id), 3) = {bucket}") for bucket in range(3)
    )
    first, second, third = map(partial_bars, splits)
    assert_matches_sql(
        "minute_bars",
        bars_from_partials(merge_partial_bars(third.union(first)).union(second)),
        odd_dir,
    )


def test_late_quote_skips_bronze_scan_and_reads_one_page_of_partial_bars(
    spark, lake, run, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages = [
        quote(n, NOW + minutes(n % 3), symbol=f"S{n // 6}") for n in range(6000)
    ]
    append_stream_file(tmp_path / "topic", "quote_messages", messages)
    consume(topic, lake, run)

    read_paths, original_read = set(), Table.read

    def spy_read(table, partitions=None):
        read_paths.update(table.path for _ in table.folders(partitions))
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    append_stream_file(
        tmp_path / "topic",
        "quote_messages",
        [quote(6000, NOW, 7, at("19:00"), symbol="S5")],
    )
    consume(topic, lake, run)
    assert (
        lake.partial_bars().path in read_paths and lake.bronze().path not in read_paths
    )
    assert collect_column(lake.silver_bars().filter("symbol = 'S5'"), "volume") == [
        20,
        20,
        30,
    ]

    [key] = collect_column(
        lake.read("partial_bars").filter("close_price = 7"), "bar_key"
    )
    matching_partials = lake.read("partial_bars").filter(
        BatchBounds([(key, key)]).by_key()
    )
    assert len(matching_partials.collect()) == 2
    scan = matching_partials._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 33


def test_first_parquet_page_of_partial_bars_respects_row_limit(spark, lake):
    messages = [quote(n, NOW + minutes(n > 0), symbol=f"S{n}") for n in range(300)]
    lake.partial_bars().append(
        partial_bars(parse_quotes(make_df(spark, "quote_messages", messages)))
    )
    key = collect_column(lake.read("partial_bars"), "bar_key")[0]
    matching_partials = lake.read("partial_bars").filter(
        BatchBounds([(key, key)]).by_key()
    )
    assert [row.symbol for row in matching_partials.collect()] == ["S0"]
    scan = matching_partials._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 33


def test_bars_are_complete_when_bronze_is_already_populated(topic, lake, run, tmp_path):
    ingest_bronze(topic, lake, replace(run, read_size=None), symbol_folders=False)
    consume(topic, lake, replace(run, batch_size=40))
    data_dir = write_data(tmp_path / "data", quote_messages=odd_data.quote_messages())
    assert_matches_sql("consume_quotes", lake.silver_bars(), data_dir)
    assert collect_column(lake.read("batch_log"), "message_count", "batch_at")[0] == 40


def test_long_running_ingest_compacts_files(topic, lake, run, odd_dir):
    batch_count = len(list(Path(topic.path).glob("*.parquet")))
    ingest_bronze(topic, lake, replace(run, upkeep_every=batch_count))
    assert set(collect_column(get_folder_sizes(lake.bronze()), "files")) == {1}
    assert_matches_sql(
        "bronze_ingest", lake.read("bronze").drop("quote_date", "quote_hour"), odd_dir
    )


def test_compaction_skips_single_file_partitions(spark, lake):
    def list_active_files(symbol: str) -> set[str]:
        stale_paths = tuple(lake.bronze().stale_paths())
        all_files = Path(lake.bronze().path).rglob("*.parquet")
        symbol_files = (
            str(file)
            for file in all_files
            if unquote(file.parent.name) == f"symbol={symbol}"
        )
        return {file for file in symbol_files if not file.startswith(stale_paths)}

    batches = [["A", "B", "{C} *%"], ["A", "D"], ["A", "B"]]
    for batch_index, symbols in enumerate(batches):
        messages = [
            quote(10 * batch_index + n, NOW, symbol=symbol)
            for n, symbol in enumerate(symbols)
        ]
        lake.bronze(symbol_folders=True).append(
            parse_quotes(make_df(spark, "quote_messages", messages))
        )
        files_before = list_active_files("{C} *%") | list_active_files("D")
        compact(lake.bronze())
        assert list_active_files("{C} *%") | list_active_files("D") == files_before
        assert (
            len(list_active_files("A"))
            == len(list_active_files("B"))
            == len(list_active_files("{C} *%"))
            == 1
        )
        assert set(collect_column(get_folder_sizes(lake.bronze()), "files")) == {1}
    assert collect_column(lake.bronze().read(), "message_id") == [
        0,
        1,
        2,
        10,
        11,
        20,
        21,
    ]
    stale_paths = lake.bronze().stale_paths()
    all_files = map(str, Path(lake.bronze().path).rglob("*.parquet"))
    assert sum(not file.startswith(tuple(stale_paths)) for file in all_files) == 4


def test_consume_is_idempotent_even_without_checkpoint(topic, lake, tmp_path):
    def snapshot_tables() -> list[list[dict]]:
        return [
            rows_of(lake.named(name).read())
            for name in ("silver", "bronze", "quarantine")
        ]

    consume(topic, lake, StreamRun(str(tmp_path / "first")))
    before = snapshot_tables()
    consume(topic, lake, StreamRun(str(tmp_path / "first")))
    consume(topic, lake, StreamRun(str(tmp_path / "second"), read_size=2))
    for actual, expected in zip(snapshot_tables(), before, strict=True):
        assert_same_rows(actual, expected)


def test_late_quote_revises_bar_and_volume_overflow_yields_null(lake, run, tmp_path):
    overflow_quotes = [quote(i, NOW, symbol="BIG", volume=2**63 - 1) for i in (8, 9)]
    append_stream_file(
        tmp_path / "late", "quote_messages", [quote(1, NOW, None), *overflow_quotes]
    )
    consume(FolderTopic(str(tmp_path / "late")), lake, run)
    assert collect_column(lake.unstorable_bars().read(), "reason") == ["no_close"]
    append_stream_file(
        tmp_path / "late", "quote_messages", [quote(10, NOW, 7, NOW + minutes(600))]
    )
    consume(FolderTopic(str(tmp_path / "late")), lake, run)
    bars = by_key(lake.silver_bars(), "symbol")
    assert (bars["AAA"]["close_price"], bars["AAA"]["volume"]) == (Decimal(7), 20)
    assert bars["BIG"]["volume"] is None
    assert lake.unstorable_bars().read().isEmpty()


def test_compaction_merges_files_and_preserves_rows(
    topic, lake, run, stop_before_commit
):
    ingest_bronze(topic, lake, run)
    before = rows_of(lake.bronze().read())
    stop_before_commit("bronze/quotes")
    with pytest.raises(RuntimeError):
        compact(lake.bronze())
    assert_same_rows(rows_of(lake.bronze().read()), before)

    partition_stats = rows_of(compact_bronze(lake.bronze()))
    assert_same_rows(rows_of(lake.bronze().read()), before)
    assert {"007", "aaa", "AAA", "É/X", " "} <= {
        stats["symbol"] for stats in partition_stats
    }
    assert max(stats["files_before"] for stats in partition_stats) > 1
    assert {stats["files_after"] for stats in partition_stats} == {1}
    assert sum(stats["quote_count"] for stats in partition_stats) == len(before)

    files = set(lake.bronze().read().inputFiles())
    compact(lake.bronze())
    assert set(lake.bronze().read().inputFiles()) == files


def test_compaction_splits_large_partition_into_multiple_files(spark, lake):
    base_quote = parse_quotes(make_df(spark, "quote_messages", [quote(1, NOW)])).drop(
        "message_id"
    )
    quotes = base_quote.selectExpr("*", "explode(sequence(1, 40000)) AS n").selectExpr(
        "* EXCEPT (n)", "xxhash64(n) AS message_id"
    )
    bronze = lake.bronze(symbol_folders=True)
    bronze.append(quotes.repartition(16), rebalance=False)
    compact(bronze, file_bytes=100_000)
    assert 1 < collect_column(get_folder_sizes(bronze), "files")[0] <= 4
    assert collect_column(bronze.read(), "message_id") == collect_column(
        quotes, "message_id"
    )
