"""Consume the quote topic into the Bronze and Silver tables with exactly-once semantics.

Bronze writes are idempotent: the table tracks committed batches and deduplicates by message ID once
a second checkpoint writes to it. Partial bars are updated per batch, and any hour that another
stream has appended to is rebuilt from Bronze. Silver is written only after both have committed, so
restarting after a failure at any point produces the same tables, from the old or a new checkpoint.
"""

import time
from collections import Counter, defaultdict

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import MICROS, floor_timestamp
from tapelens.ingest import silver
from tapelens.ingest.batch_log import BatchSummary, BatchLog
from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.ingest.partials import SYMBOL_BITS, bar_key, partial_bars
from tapelens.ingest.quotes import filter_rejected_messages, filter_valid_quotes
from tapelens.operators.merge import serialize_sources, digest, find_stale_partitions
from tapelens.session import cached, run_concurrently, compute_num_tasks
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch, Table
from tapelens.sources.topics import Topic
from tapelens.streaming.admission import run_batches
from tapelens.streaming.runner import StreamRun

# Range of batch numbers reserved for each batch's time-based sub-batches.
_PARTS = 1 << 32

# Minimum and maximum number of quotes to target per writer task.
QUOTES_PER_WRITER = 40_000, 1_000_000


def ingest_bronze(
    topic: Topic, lake: Lake, run: StreamRun, symbol_folders: bool = True
) -> None:
    """Append the topic's valid quotes to Bronze and its rejected messages to the quarantine."""

    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        # Write sequentially: concurrent writes would both miss the cache and decode every message.
        _append_idempotent(
            lake.bronze(symbol_folders), filter_valid_quotes(decoded), batch
        )
        _append_idempotent(lake.quarantine(), filter_rejected_messages(decoded), batch)
        if run.upkeep_after(batch.number):
            compact_appended_partitions(lake.bronze(), lake.quarantine())

    run_batches("bronze", topic, lake, run, write_batch)


def consume(
    topic: Topic,
    lake: Lake,
    run: StreamRun,
    symbol_folders: bool = False,
    batch_seconds: int | None = None,
) -> None:
    """Ingest messages as ``ingest_bronze`` does, write their bars to Silver and log every batch.

    Each bar includes all its quotes, however late they arrive. With ``batch_seconds``, the backlog
    is processed in order, with one batch per non-empty arrival window of that length.
    """
    if batch_seconds is not None and batch_seconds < 1:
        raise ValueError("a batch must be at least one second long")
    log = BatchLog(lake)

    def write_batch(decoded: DataFrame, summary: BatchSummary, batch: Batch) -> None:
        def write_quotes_and_bars() -> None:
            if summary.rejects == summary.messages:
                log.expect(summary, added=0, changed=0, removed=0)
                return
            quotes = filter_valid_quotes(decoded)
            _store_quotes(
                lake, lake.bronze(symbol_folders), quotes, summary, batch, log
            )

        def write_rejects() -> None:
            if summary.rejects:
                _append_idempotent(
                    lake.quarantine(), filter_rejected_messages(decoded), batch
                )

        run_concurrently(lake.spark, write_quotes_and_bars, write_rejects)

    def process_batch(decoded: DataFrame, batch: Batch) -> None:
        window_expr = (
            f"unix_micros({floor_timestamp('received_at', batch_seconds)})"
            if batch_seconds
            else None
        )
        start_time = time.monotonic()
        for index, summary in enumerate(_summarize_arrivals(decoded, window_expr)):
            sub_batch = Batch(
                f"{batch.stream}/{batch_seconds}", batch.number * _PARTS + index
            )
            window_filter = (
                _arrival_range_filter(summary.start_micros, batch_seconds)
                if window_expr
                else "true"
            )
            write_batch(decoded.filter(window_filter), summary, sub_batch)
            log.finish(summary, time.monotonic() - start_time)
            if run.upkeep_after(batch.number + index):
                run_maintenance(lake)
            start_time = time.monotonic()

    run_batches("silver", topic, lake, run, process_batch)


def run_maintenance(lake: Lake) -> None:
    """Merge bar revisions into Silver and compact the small files left by batch appends."""
    silver.merge_revisions(lake)
    table_names = "bronze", "quarantine", "partial_bars", "silver", "batch_log"
    compact_appended_partitions(*map(lake.named, table_names))


def _arrival_range_filter(start_micros: int, seconds: int) -> str:
    """Build a range predicate on the raw column, so cached backlog scans skip other windows."""
    start, end = (
        f"timestamp_micros({start_micros + n * seconds * MICROS})" for n in (0, 1)
    )
    return f"received_at >= {start} AND received_at < {end}"


def _summarize_arrivals(
    decoded: DataFrame, window_expr: str | None
) -> list[BatchSummary]:
    """Summarize each arrival window, collecting only one row per window and quote minute."""
    keyed = decoded.selectExpr(
        "*", f"IF(reason IS NULL, {bar_key('fetched_at')}, NULL) AS key"
    )
    minute_stats = keyed.groupBy(
        *exprs(
            f"{window_expr or 'bigint(NULL)'} AS span",
            f"shiftright(key, {SYMBOL_BITS}) AS minute",
        )
    ).agg(
        *exprs(
            "count(*) AS messages",
            "min(message_id) AS first_id",
            "min(unix_micros(received_at)) AS first_arrival",
            "struct(min(key), max(key)) AS keys",
        )
    )
    rows_by_window = defaultdict(list)
    for row in minute_stats.collect():
        rows_by_window[row.span].append(row)
    return [
        BatchSummary(
            start_micros=(
                window_start if window_expr else min(row.first_arrival for row in rows)
            ),
            first_message_id=min(row.first_id for row in rows),
            messages=sum(row.messages for row in rows),
            rejects=sum(row.messages for row in rows if row.minute is None),
            reach=silver.BatchBounds(
                [tuple(row.keys) for row in rows if row.minute is not None]
            ),
        )
        for window_start, rows in sorted(rows_by_window.items())
    ]


def _store_quotes(
    lake: Lake,
    bronze: Table,
    quotes: DataFrame,
    summary: BatchSummary,
    batch: Batch,
    log: BatchLog,
) -> None:
    """Write a batch's quotes to Bronze and the partial bars, then write their bars to Silver."""
    partials = lake.partial_bars()
    hours = summary.reach.hours
    other_stream_batches = sorted(
        last for last in bronze.last_batches if last.stream != batch.stream
    )
    lineage = dict.fromkeys(hours, digest(batch.stream, *other_stream_batches))
    sources = partials.sources | serialize_sources(lineage)
    stale_partitions = find_stale_partitions(partials, lineage) & (
        bronze.partitions | partials.partitions
    )
    if stale_partitions or (
        other_stream_batches and _has_stored_quotes(bronze, quotes, summary)
    ):
        _append_idempotent(bronze, quotes, batch)
        uncommitted_batch = None if partials.has_batch(batch) else batch
        partials.replace(
            partial_bars(bronze.read(hours)), hours, uncommitted_batch, sources=sources
        )

    num_writers = _estimate_writer_count(lake, summary.messages - summary.rejects)
    classify_bars = (
        silver.judge_again if partials.has_batch(batch) else silver.judge_additions
    )
    with cached(partial_bars(quotes)) as new_partials, cached(
        classify_bars(lake, new_partials, summary.reach)
    ) as bars:
        change_counts, *_ = run_concurrently(
            lake.spark,
            bars.groupBy("effect", "revises").count().dropna().collect,
            lambda: bronze.append(quotes, batch, writers=num_writers),
            lambda: partials.replace(
                new_partials, (), batch, sources=sources, writers=num_writers
            ),
        )
        totals = sum(
            (Counter({change_type: count}) for change_type, _, count in change_counts),
            Counter(),
        )
        log.expect(summary, totals["added"], totals["changed"], totals["removed"])
        writes = [lambda: silver.quarantine_bars(lake, bars, hours)]
        if not all(row.revises for row in change_counts):
            writes.append(lambda: silver.append_bars(lake, bars, num_writers))
        if any(row.revises for row in change_counts):
            writes.append(lambda: silver.append_bar_revisions(lake, bars))
        run_concurrently(lake.spark, *writes)


def _estimate_writer_count(lake: Lake, num_quotes: int) -> int:
    """Choose write parallelism; batches skew to one hour, which would get only a task or two."""
    min_quotes, max_quotes = QUOTES_PER_WRITER
    return max(
        1,
        min(
            num_quotes // min_quotes,
            compute_num_tasks(lake.spark, num_quotes, max_quotes),
        ),
    )


def _has_stored_quotes(bronze: Table, quotes: DataFrame, summary: BatchSummary) -> bool:
    """Check if any quote is already in Bronze. Once past all stored IDs, every file is skipped."""
    candidates = bronze.read(summary.reach.hours).filter(
        f"message_id >= {summary.first_message_id}"
    )
    return not candidates.join(quotes, "message_id", "left_semi").isEmpty()


def _append_idempotent(table: Table, messages: DataFrame, batch: Batch) -> None:
    """Append messages without creating duplicates.

    Batch numbers are per stream, so deduplicate by ID once another stream has written to the table.
    """
    if table.streams - {batch.stream}:
        existing = table.read(table.partitions_of(messages))
        messages = messages.join(existing, "message_id", "left_anti")
    table.append(messages, batch)
