"""Aggregate the quote stream into one-minute bars that are final once closed.

A bar stays open for a one-minute grace period after its end. Quotes that arrive later are
excluded. Lateness depends only on a quote's own fetch and arrival times, so the result is
independent of batch boundaries.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapelens.functions import exprs
from tapelens.functions.clock import MICROS, MINUTE, add_seconds
from tapelens.ingest.bars import (
    BAR_TIME,
    BAR_CLOSE_TIME,
    GRACE_PERIOD_SECONDS,
    ROUNDED_PRICES,
    bar_aggregates,
)
from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.session import cached, run_concurrently
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch
from tapelens.sources.topics import Topic
from tapelens.streaming.progress import account_for
from tapelens.streaming.quotes import deduplicate_quotes
from tapelens.streaming.runner import StreamRun, foreach_batch
from tapelens.streaming.windows import WindowJob, run_window_job

BAR_COLUMNS = (
    "symbol",
    "bar_time",
    "sector",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "tick_count",
)

# Maps each output table to a function that derives its rows from a batch of closed bars.
Outputs = Mapping[str, Callable[[DataFrame], DataFrame]]

CLOSED_BAR_OUTPUTS: Outputs = {
    "closed_bars": lambda bars: bars.select(*BAR_COLUMNS, "last_received_at")
}

_EXCLUSION_REASON_EXPR = f"""CASE
    WHEN sector IS NULL THEN 'no_sector'
    WHEN received_at >= {BAR_CLOSE_TIME} THEN 'late'
END"""


def build_deduplicated_bars(quotes: DataFrame) -> DataFrame:
    """Deduplicate the quotes and aggregate them into bars per symbol."""
    return _aggregate_polls_to_bars(deduplicate_quotes(quotes))


def _aggregate_polls_to_bars(polls: DataFrame) -> DataFrame:
    """Aggregate deduplicated quotes into bars. Streaming input must have a ``window`` column."""
    group_keys = exprs(
        "symbol", f"{BAR_TIME} AS bar_time", *({"window"} & set(polls.columns))
    )
    extra_aggregates = exprs(
        "min(sector) AS sector", "max(received_at) AS last_received_at"
    )
    bars = polls.groupBy(*group_keys).agg(*extra_aggregates, *bar_aggregates())
    return bars.filter("tick_count > 0").selectExpr(
        "symbol",
        "bar_time",
        "sector",
        *ROUNDED_PRICES,
        "volume",
        "CAST(tick_count AS INT) AS tick_count",
        "last_received_at",
    )


def build_bar_job(
    name: str,
    lake: Lake,
    run: StreamRun,
    outputs: Outputs,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> WindowJob:
    """Build a job that closes bars, applies ``enrich`` to them, and appends each output exactly once.

    State is held only for the polls of open bars. A job that writes the bars themselves also
    stores their quotes and logs its progress.
    """

    def write_batch(bars: DataFrame, batch: Batch) -> None:
        def append_output(table_name: str) -> None:
            lake.named(table_name).append(outputs[table_name](bars), batch)

        with cached(bars):
            # State advances only if the batch is evaluated, so force it even for a replayed batch.
            if bars.count():
                run_concurrently(
                    lake.spark,
                    *(partial(append_output, table_name) for table_name in outputs),
                )
        if run.upkeep_after(batch.number):
            compact_appended_partitions(*map(lake.named, outputs))

    def build_writer(quotes: DataFrame) -> DataStreamWriter:
        polls = deduplicate_quotes(quotes, F.window("event_time", "1 minute"))
        if enrich:
            return foreach_batch(enrich(_aggregate_polls_to_bars(polls)), write_batch)
        # A bar's polls are evicted from state together, so aggregating them can be stateless.
        return foreach_batch(
            polls,
            lambda df, batch: write_batch(
                _aggregate_polls_to_bars(df.drop("window")), batch
            ),
        )

    writes_bars = "closed_bars" in outputs
    return WindowJob(
        name,
        event_time=add_seconds("fetched_at", GRACE_PERIOD_SECONDS),
        needs_open=BAR_CLOSE_TIME,
        # Bars close on the minute, and each watermark advance costs a micro-batch.
        watermark_at=lambda time_micros: time_micros - time_micros % (MINUTE * MICROS),
        writer=build_writer,
        refusal=_EXCLUSION_REASON_EXPR,
        on_batch=partial(account_for, lake, run) if writes_bars else WindowJob.on_batch,
    )


def keep_closed_bars(topic: Topic, lake: Lake, run: StreamRun) -> DataFrame:
    """Append closed bars, late quotes and progress to the lake, and return the bars stored so far."""
    run_window_job(
        build_bar_job("closed_bars", lake, run, CLOSED_BAR_OUTPUTS), topic, lake, run
    )
    return lake.closed_bars().read().select(*BAR_COLUMNS)
