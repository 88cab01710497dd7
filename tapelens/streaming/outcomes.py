"""Match the stream of dispatched tasks with the stream of finished reports.

Reports can arrive arbitrarily late, so a stream-stream join would need unbounded state. Both
sides are stored in date-partitioned tables instead, and each batch recomputes the matches for
the dates it may affect.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import add_seconds, seconds_between
from tapelens.operators.joins import lookup_join, with_next_event
from tapelens.session import cached
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch
from tapelens.streaming.runner import StreamRun, foreach_batch, run_streams

# A task times out if it has no report within this limit.
TIME_LIMIT_SECONDS = 420

_TASK_COLUMNS = ("task_id", "anomaly_id", "dispatched_at")
_SAVE_COLUMNS = ("save_id", "anomaly_id", "investigated_at", "severity")


def match_tasks_to_saves(tasks: DataFrame, saves: DataFrame) -> DataFrame:
    """Left join each task to the first report save for its anomaly within the time limit.

    Timestamps are bucketed by the time limit, and each save is replicated to its own bucket and
    the previous one. Repeated dispatches and saves of an anomaly cause no many-to-many join.
    """
    dispatch_keys = ["anomaly_id", "dispatched_at"]
    probes = tasks.selectExpr(
        *dispatch_keys, f"{_time_bucket('dispatched_at')} AS bucket"
    ).distinct()
    save_bucket = _time_bucket("investigated_at")
    events = (
        saves.groupBy("anomaly_id", "investigated_at")
        .agg(*exprs("min(save_id) AS save_id", "min_by(severity, save_id) AS severity"))
        .selectExpr("*", f"explode(array({save_bucket}, {save_bucket} - 1)) AS bucket")
    )
    latency_expr = seconds_between("dispatched_at", "next_event.investigated_at")
    join_keys = ["anomaly_id", "bucket"]
    matches = (
        with_next_event(probes, events, join_keys, "dispatched_at", "investigated_at")
        .filter(f"{latency_expr} <= {TIME_LIMIT_SECONDS}")
        .selectExpr(
            *dispatch_keys,
            "next_event.save_id",
            "next_event.severity",
            f"{latency_expr} AS answer_seconds",
        )
    )
    return lookup_join(tasks.select(*_TASK_COLUMNS), matches, dispatch_keys).selectExpr(
        *_TASK_COLUMNS,
        "save_id IS NOT NULL AS answered",
        "save_id",
        "severity",
        "answer_seconds",
    )


def _time_bucket(timestamp_col: str) -> str:
    return f"floor(unix_seconds({timestamp_col}) / {TIME_LIMIT_SECONDS})"


def run_task_outcomes(
    tasks: DataFrame, saves: DataFrame, lake: Lake, run: StreamRun
) -> DataFrame:
    """Write every streamed task, answered or pending, to the lake and return the table."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        answers = lake.answers()
        outcomes = lake.task_outcomes()
        with cached(batch_df):
            new_tasks = batch_df.filter("task_id IS NOT NULL").select(*_TASK_COLUMNS)
            new_saves = batch_df.filter("save_id IS NOT NULL").select(*_SAVE_COLUMNS)
            answers.append(new_saves, batch)
            earliest_dispatch = add_seconds("investigated_at", -TIME_LIMIT_SECONDS)
            affected_times_expr = f"explode(array_compact(array(dispatched_at, investigated_at, {earliest_dispatch})))"
            days = outcomes.partitions_of(
                batch_df.selectExpr(f"{affected_times_expr} AS dispatched_at")
            )
            next_days = {
                (str(date.fromisoformat(day) + timedelta(1)),) for (day,) in days
            }
            affected_tasks = new_tasks.union(outcomes.read(days).select(*_TASK_COLUMNS))
            outcomes.replace(
                match_tasks_to_saves(affected_tasks, answers.read(days | next_days)),
                days,
                batch,
            )

    events = tasks.select(*_TASK_COLUMNS).unionByName(
        saves.select(*_SAVE_COLUMNS), allowMissingColumns=True
    )
    run_streams(lake, run, task_outcomes=foreach_batch(events, write_batch))
    return lake.task_outcomes().read().drop("dispatch_date")
