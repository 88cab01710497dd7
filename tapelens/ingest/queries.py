"""Named queries over the polls and quote messages in a data directory."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tapelens.functions.clock import HOUR
from tapelens.ingest import bars, consumer, counters, producer, quotes, silver
from tapelens.session import new_workspace_path
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import Lake
from tapelens.sources.topics import FolderTopic, input_topic
from tapelens.streaming.runner import StreamRun

__all__ = [
    "bronze_ingest",
    "consume_quotes",
    "consumer_batch_log",
    "consumer_metrics",
    "ingest_counters",
    "minute_bars",
    "poll_cycle_stats",
    "publish_counters",
    "publish_quotes",
    "quote_rejects",
    "symbol_write_counters",
    "unstorable_bars",
]


def publish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each poll's last completed bar as a JSON quote, keyed by symbol."""
    return producer.publish_polls(
        read_input(spark, data_dir, "quote_polls"),
        read_input(spark, data_dir, "watchlist"),
        FolderTopic(new_workspace_path(spark, "publish_quotes")),
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Bronze, partitioned by date, hour and symbol, and return the table."""
    lake = Lake.scratch(spark, "bronze_ingest")
    consumer.ingest_bronze(
        input_topic(data_dir), lake, StreamRun(lake.path("checkpoints"))
    )
    return lake.bronze().sweep().drop("quote_date", "quote_hour")


def _consume_into_lake(
    spark: SparkSession, data_dir: str, batch_seconds: int | None = None
) -> Lake:
    lake = Lake.scratch(spark, "consume_quotes")
    silver.load_bars(lake, read_input(spark, data_dir, "silver_bars"))
    run = StreamRun(lake.path("checkpoints"))
    consumer.consume(input_topic(data_dir), lake, run, batch_seconds=batch_seconds)
    return lake


def consume_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the Silver bars, and return the table."""
    return _consume_into_lake(spark, data_dir).silver_bars()


def unstorable_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars quarantined by the consumer, each with its Silver rejection reason."""
    return (
        _consume_into_lake(spark, data_dir)
        .unstorable_bars()
        .read()
        .drop("trade_date", "slot")
    )


def consumer_batch_log(
    spark: SparkSession, data_dir: str, batch_seconds: int = HOUR
) -> DataFrame:
    """Consume the backlog in hourly batches, and return each batch's size, effect and duration."""
    batch_log = _consume_into_lake(spark, data_dir, batch_seconds).batch_log()
    return batch_log.read().drop("batch_date", "first_message_id")


def consumer_metrics(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Consume the topic in equal-sized batches, and return the counts recorded for each batch."""
    lake = Lake.scratch(spark, "consumer_metrics")
    topic = input_topic(data_dir)
    batch_size = max(1, ceil(topic.read(spark).count() / batches))
    consumer.consume(
        topic, lake, StreamRun(lake.path("checkpoints"), batch_size=batch_size)
    )
    count_columns = "message_count", "reject_count", "late_count"
    metrics = lake.stream_metrics().filter("message_count IS NOT NULL")
    return metrics.select("batch_id", *count_columns, "arrived_through")


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all quotes into one-minute OHLCV bars."""
    return bars.minute_bars(
        quotes.parse_quotes(input_topic(data_dir).read(spark), quotes.TICK_FIELDS)
    )


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages with their rejection reason, for repair and replay."""
    return quotes.filter_rejected_messages(
        quotes.decode(input_topic(data_dir).read(spark), wanted=())
    )


def publish_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls, published quotes and failures per symbol."""
    return counters.count_polls_by_symbol(
        read_input(spark, data_dir, "quote_polls"),
        read_input(spark, data_dir, "watchlist"),
    )


def poll_cycle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll cycle's duration and its counts of published and missed symbols."""
    return counters.count_polls_by_cycle(
        read_input(spark, data_dir, "quote_polls"),
        read_input(spark, data_dir, "watchlist"),
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, rejects, symbols and bars per arrival minute."""
    return counters.count_messages_by_minute(input_topic(data_dir).read(spark))


def symbol_write_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the one-minute batches that wrote each symbol to Bronze and to Silver."""
    return counters.count_writes_by_symbol(input_topic(data_dir).read(spark))
