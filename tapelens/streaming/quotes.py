"""Streaming quote views: deduplicated quotes, the latest quote per symbol, and sessions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.functions.clock import MINUTE, seconds_between
from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.ingest.quotes import TICK_FIELDS, decode, filter_valid_quotes
from tapelens.operators.merge import upsert_by_min_rank, upsert
from tapelens.operators.sequences import merge_sessions, sessionize
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch
from tapelens.sources.topics import Topic
from tapelens.streaming.admission import run_batches
from tapelens.streaming.metrics import observe_message_counts
from tapelens.streaming.runner import (
    StreamRun,
    build_append_writer,
    foreach_batch,
    run_streams,
)
from tapelens.streaming.windows import WindowJob, run_window_job

STALE_AFTER_SECONDS = 5 * MINUTE
SESSION_GAP_SECONDS = 5 * MINUTE

POLL_KEY = ("symbol", "fetched_at")

_SESSIONS_TABLE = "quote_sessions"


def deduplicate_quotes(quotes: DataFrame, *windows: Column) -> DataFrame:
    """Keep the quote with the lowest message ID per poll. Streams buffer it in ``windows``."""
    quote_struct = "struct(message_id, received_at, sector, close_price, volume)"
    polls = quotes.groupBy(*POLL_KEY, *windows)
    deduplicated = polls.agg(*exprs(f"min_by({quote_struct}, message_id) AS quote"))
    return deduplicated.select("*", "quote.*").drop("quote")


def keep_unique_quotes(topic: Topic, lake: Lake, run: StreamRun) -> DataFrame:
    """Upsert each poll's first quote into the lake and return the table.

    Duplicates can arrive arbitrarily late, which rules out a watermark and would need unbounded
    state, so each batch is deduplicated against the hourly partitions it affects. An original
    quote read after its duplicate replaces it, so the result does not depend on file order.
    """

    def write_batch(messages: DataFrame, batch: Batch) -> None:
        deduplicated = deduplicate_quotes(filter_valid_quotes(messages))
        upsert_by_min_rank(lake.unique_quotes(), deduplicated, POLL_KEY, "message_id")
        if run.upkeep_after(batch.number):
            compact_appended_partitions(lake.unique_quotes())

    run_batches("unique_quotes", topic, lake, run, write_batch, TICK_FIELDS)
    return lake.unique_quotes().read().drop("quote_date", "quote_hour")


def keep_latest_quotes(topic: Topic, lake: Lake, run: StreamRun) -> DataFrame:
    """Upsert each symbol's latest quote with a close price into the lake and return the table."""
    quote_struct = (
        "struct(message_id, fetched_at, sector, close_price, volume, market_price)"
    )
    latest_quote_expr = f"max_by({quote_struct}, struct(fetched_at, message_id))"
    latest_quotes = (
        _decode_quotes_with_metrics(
            topic.stream(lake.spark, run.read_size), [*TICK_FIELDS, "market_price"]
        )
        .filter("close_price IS NOT NULL")
        .groupBy("symbol")
        .agg(*exprs(f"{latest_quote_expr} AS quote", "count(*) AS quote_count"))
        .select("symbol", "quote.*", "quote_count")
    )
    writer = foreach_batch(
        latest_quotes,
        lambda batch_df, _: upsert(lake.latest_quotes(), batch_df, ["symbol"]),
    )
    run_streams(lake, run, latest_quotes=writer.outputMode("update"))
    return lake.latest_quotes().read()


def with_staleness(
    latest_quotes: DataFrame, threshold_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Add ``is_stale``, true if a quote lags the latest overall by ``threshold_seconds`` or more."""
    with_max_time = latest_quotes.withColumn(
        "newest", latest_quotes.selectExpr("max(fetched_at)").scalar()
    )
    lag_expr = seconds_between("fetched_at", "newest")
    return with_max_time.selectExpr(
        "* EXCEPT (newest)", f"{lag_expr} >= {threshold_seconds} AS is_stale"
    )


def quote_sessions(quotes: DataFrame) -> DataFrame:
    """Aggregate a quote stream into session windows per symbol, each emitted when it closes."""
    sessions = quotes.groupBy(
        "symbol", F.session_window("event_time", f"{SESSION_GAP_SECONDS} seconds")
    )
    aggregations = exprs(
        "min(received_at) AS first_received_at",
        "max(received_at) AS last_received_at",
        "count(*) AS quote_count",
        f"max({seconds_between('fetched_at', 'received_at')}) AS max_delay_seconds",
    )
    return sessions.agg(*aggregations).drop("session_window")


def keep_quote_sessions(topic: Topic, lake: Lake, run: StreamRun) -> DataFrame:
    """Append closed sessions to the lake and return the result of ``get_corrected_sessions``.

    A quote that arrives exactly at the gap boundary extends its session, so the watermark is held
    just behind the stream time. Any quote older than the watermark may belong to an emitted session.
    """
    job = WindowJob(
        _SESSIONS_TABLE,
        event_time="received_at",
        needs_open="received_at",
        watermark_at=lambda stream_time: stream_time - 1,
        writer=lambda quotes: build_append_writer(
            quote_sessions(quotes), lake.quote_sessions, run
        ),
    )
    run_window_job(job, topic, lake, run)
    return get_corrected_sessions(lake)


def get_corrected_sessions(lake: Lake) -> DataFrame:
    """Return the emitted sessions merged with stragglers, which may extend or bridge sessions."""
    emitted = lake.quote_sessions().read().drop("received_date")
    stragglers = lake.stragglers()
    if not stragglers.exists:
        return emitted
    delay_expr = f"{seconds_between('fetched_at', 'received_at')} AS max_delay_seconds"
    missed_quotes = stragglers.read().filter(F.col("job") == _SESSIONS_TABLE)
    missed_quotes = missed_quotes.selectExpr(
        "symbol", "received_at", "1L AS quote_count", delay_expr
    )
    session_args = SESSION_GAP_SECONDS, {
        "quote_count": "sum",
        "max_delay_seconds": "max",
    }
    partial_sessions = sessionize(
        missed_quotes, "symbol", "received_at", *session_args
    ).union(emitted)
    return merge_sessions(partial_sessions, ["symbol"], *session_args).toDF(
        *emitted.columns
    )


def _decode_quotes_with_metrics(
    messages: DataFrame, fields: Collection[str] = TICK_FIELDS
) -> DataFrame:
    return filter_valid_quotes(observe_message_counts(decode(messages, fields)))
