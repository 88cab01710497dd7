"""Persist the quotes consumed by the live bars job and log message counts for each batch."""

import time

from pyspark.sql import Row

from tapelens.functions import exprs
from tapelens.functions.clock import HOUR, MICROS, format_epoch_day, seconds_between
from tapelens.ingest.bars import BAR_TIME, BAR_CLOSE_TIME, GRACE_PERIOD_SECONDS
from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.session import run_concurrently
from tapelens.sources.lake import Lake
from tapelens.sources.table import Partition, Table
from tapelens.streaming.runner import StreamRun
from tapelens.streaming.windows import ClassifiedBatch


def account_for(lake: Lake, run: StreamRun, intake: ClassifiedBatch) -> None:
    """Write a batch's timely and late quotes while its bars close, then log its progress.

    Together, the two quote tables hold everything a correction needs to rebuild a bar.
    """
    batch = intake.admission.batch

    def write_timely_quotes() -> Row:
        table = lake.timely_quotes()
        if intake.counts["timely"]:
            timely_quotes = intake.having("timely").selectExpr(
                "*", f"{batch.number}L AS admission"
            )
            table.append(timely_quotes, batch)
        return _compute_batch_counts(table, intake)

    def write_late_quotes() -> None:
        if intake.counts["late"]:
            delay_expr = (
                f"{seconds_between('fetched_at', 'received_at')} AS delay_seconds"
            )
            late_quotes = intake.having("late").selectExpr(
                "*", f"{BAR_TIME} AS bar_time", delay_expr
            )
            lake.late_quotes().append(late_quotes, batch)

    batch_counts, *_ = run_concurrently(
        lake.spark, write_timely_quotes, write_late_quotes, intake.pass_on
    )
    _append_progress_log(lake.progress_log(), intake, batch_counts)
    if run.upkeep_after(batch.number):
        compact_appended_partitions(
            lake.timely_quotes(), lake.late_quotes(), lake.progress_log()
        )


def _compute_batch_counts(timely_table: Table, intake: ClassifiedBatch) -> Row:
    """Count the batch's new polls, the bars it closed, and the bars still open."""
    (old_watermark, new_watermark), batch_id = (
        intake.watermarks,
        intake.admission.batch.number,
    )
    first_open_micros = old_watermark - GRACE_PERIOD_SECONDS * MICROS
    quotes = timely_table.read(
        _get_hour_partitions_since(timely_table, first_open_micros)
    )
    polls = (
        quotes.filter(f"fetched_at >= timestamp_micros({first_open_micros})")
        .selectExpr("*", f"unix_micros({BAR_CLOSE_TIME}) AS closes_at")
        # Nearly every poll has a single quote, so shuffle once by bar for both aggregations.
        .repartition("symbol", "closes_at")
        .groupBy("symbol", "closes_at", "fetched_at")
        .agg(
            *exprs(
                "min_by(close_price, message_id) AS close",
                "min(admission) AS admission",
            )
        )
    )
    bars = polls.groupBy("symbol", "closes_at").agg(
        *exprs(
            "count(close) > 0 AS priced",
            f"count_if(admission = {batch_id}) AS accepted",
        )
    )
    return bars.selectExpr(
        "coalesce(sum(accepted), 0) AS accepted",
        f"count_if(priced AND closes_at <= {new_watermark}) AS closed",
        f"count_if(priced AND closes_at > {new_watermark}) AS open",
    ).first()


def _get_hour_partitions_since(table: Table, start_micros: int) -> set[Partition]:
    epoch_day, start_hour = divmod(start_micros // (HOUR * MICROS), 24)
    start_day = format_epoch_day(epoch_day)
    # Compare by length first, since years beyond 9999 have more digits.
    return {
        (stored_day, stored_hour)
        for stored_day, stored_hour in table.partitions
        if (len(stored_day), stored_day, int(stored_hour))
        >= (len(start_day), start_day, start_hour)
    }


def _append_progress_log(
    log: Table, intake: ClassifiedBatch, batch_counts: Row
) -> None:
    """Append a log row, committing the running total of closed bars with it for the next batch."""
    admission = intake.admission
    counts = intake.counts
    batch = intake.admission.batch
    total_closed = int(log.sources.get(batch.stream, 0)) + batch_counts.closed
    metrics = {
        "message_count": admission.size,
        **{
            f"{status}_count": counts[status]
            for status in ("reject", "no_sector", "late", "straggler")
        },
        "resent_count": counts["timely"] - batch_counts.accepted,
        "accepted_count": batch_counts.accepted,
        "waiting_messages": admission.waiting,
        "closed_bars": total_closed,
        "open_bars": batch_counts.open,
    }
    progress_df = log.spark.range(1, numPartitions=1).selectExpr(
        f"{batch.number + 1} AS batch_number",
        *(f"{count}L AS {name}" for name, count in metrics.items()),
        f"timestamp_micros({admission.arrived_through}) AS arrived_through",
        f"{time.monotonic() - intake.began}D AS duration_seconds",
    )
    log.replace(
        progress_df,
        (),
        batch,
        rebalance=False,
        sources={batch.stream: str(total_closed)},
    )
