"""Message and task throughput. Neither job uses a watermark, so late records are always counted.

Counts accumulate in the lake, so the jobs are stateless. A job with a new checkpoint reprocesses
its input, recomputing the date partitions it encounters and leaving the others unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.detection.feed import SEVERITY_LABEL
from tapelens.functions import exprs
from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.session import cached, compute_num_tasks
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch, Partition, Table
from tapelens.sources.topics import Topic
from tapelens.streaming.metrics import observe_message_counts
from tapelens.streaming.runner import (
    StreamRun,
    foreach_batch,
    run_streams,
    sized_shuffles,
)

RATE_WINDOW_MINUTES = 5
COUNTS_PER_TASK = 500_000

_WINDOW_COLUMNS = ("window.start AS window_start", "window.end AS window_end")


def count_messages(topic: Topic, lake: Lake, run: StreamRun) -> DataFrame:
    """Append each batch's message counts per minute and key, and return the publish rate."""

    def write_batch(messages: DataFrame, batch: Batch) -> None:
        counts = messages.groupBy(
            F.window("received_at", "1 minute"), "message_key"
        ).count()
        table = lake.message_counts()
        with cached(
            counts.selectExpr(*_WINDOW_COLUMNS, "message_key", "count AS messages")
        ) as batch_counts:
            dates = table.partitions_of(batch_counts)
            dates_to_overwrite = dates - _get_owned_partitions(batch, table)
            # Skip rebalancing by date, which would sort most of a backlog in a single task.
            partition_owners = _assign_partition_owners(batch, table, dates)
            table.replace(
                batch_counts,
                dates_to_overwrite,
                batch,
                rebalance=False,
                sources=partition_owners,
            )
        if run.upkeep_after(batch.number):
            compact_appended_partitions(table)

    message_stream = topic.stream(lake.spark, run.read_size).select(
        "received_at", "message_key"
    )
    with sized_shuffles(lake.spark, topic, run):
        run_streams(
            lake,
            run,
            message_counts=foreach_batch(
                observe_message_counts(message_stream, "NULL"), write_batch
            ),
        )
    return publish_rate(lake.message_counts().read())


def publish_rate(counts: DataFrame) -> DataFrame:
    """Compute messages and distinct keys per minute from the stored counts.

    The counts compress so well that a single task can read millions of rows, so they are
    repartitioned before the distinct aggregation.
    """
    num_partitions = compute_num_tasks(
        counts.sparkSession, counts.count(), COUNTS_PER_TASK
    )
    repartitioned = counts.repartition(num_partitions, "window_start", "message_key")
    return repartitioned.groupBy("window_start", "window_end").agg(
        *exprs(
            "sum(messages) AS quotes_per_minute",
            "count(DISTINCT message_key) AS active_keys",
        )
    )


def dispatch_rate(tasks: DataFrame) -> DataFrame:
    """Compute the task rate per severity over five-minute windows with a one-minute slide."""
    window = F.window("dispatched_at", f"{RATE_WINDOW_MINUTES} minutes", "1 minute")
    counts = tasks.groupBy(
        window, *exprs(f"{SEVERITY_LABEL} AS severity_label")
    ).count()
    return _with_tasks_per_minute(
        counts.selectExpr(*_WINDOW_COLUMNS, "severity_label", "count AS task_count")
    )


def run_dispatch_rate(tasks: DataFrame, lake: Lake, run: StreamRun) -> DataFrame:
    """Write the dispatch rates of a task stream to the lake and return the table.

    Each batch overwrites the date partitions of its windows, which hold at most three rows per minute.
    """

    def write_batch(batch_tasks: DataFrame, batch: Batch) -> None:
        table = lake.dispatch_rates()
        with cached(dispatch_rate(batch_tasks)) as batch_rates:
            dates = table.partitions_of(batch_rates)
            existing_rates = table.read(
                dates & _get_owned_partitions(batch, table)
            ).select(batch_rates.columns)
            windows = batch_rates.union(existing_rates).groupBy(
                "window_start", "window_end", "severity_label"
            )
            merged_rates = _with_tasks_per_minute(
                windows.agg(F.sum("task_count").alias("task_count"))
            )
            table.replace(
                merged_rates,
                dates,
                batch,
                sources=_assign_partition_owners(batch, table, dates),
            )

    task_stream = tasks.select("dispatched_at", "severity_score")
    run_streams(lake, run, dispatch_curve=foreach_batch(task_stream, write_batch))
    return lake.dispatch_rates().read().drop("window_date")


def _with_tasks_per_minute(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "tasks_per_minute", F.col("task_count") / RATE_WINDOW_MINUTES
    )


def _get_owned_partitions(batch: Batch, table: Table) -> set[Partition]:
    """Return the date partitions whose counts were written by this batch's stream."""
    return {
        (day,) for day, stream_id in table.sources.items() if stream_id == batch.stream
    }


def _assign_partition_owners(
    batch: Batch, table: Table, dates: set[Partition]
) -> dict[str, str]:
    """Return the table's date-to-stream mapping with ``dates`` assigned to this batch's stream."""
    return table.sources | {day: batch.stream for (day,) in dates}
