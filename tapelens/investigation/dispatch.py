"""Dispatch the most urgent open anomalies to the workers' priority queues."""

from datetime import datetime

from pyspark.sql import DataFrame

from tapelens.config import as_utc
from tapelens.detection.feed import SEVERITY_LABEL, urgency_order
from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal
from tapelens.operators.merge import upsert
from tapelens.operators.ranking import top_n
from tapelens.session import checkpoint_to_shared_dir
from tapelens.sources.lake import Lake

DISPATCH_LIMIT = 20

# A task ID is its cycle's epoch second followed by a counter, so IDs increase in dispatch order.
TASKS_PER_CYCLE = 1_000_000

QUEUE_NAME = (
    "CASE severity_score WHEN 3 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END"
)


def select_most_urgent(feed: DataFrame, limit: int = DISPATCH_LIMIT) -> DataFrame:
    """Return the open anomalies to dispatch next, each with its rank and queue name."""
    return top_n(
        feed.filter("NOT investigated"), urgency_order(), limit, "dispatch_rank"
    ).selectExpr(
        "dispatch_rank",
        "anomaly_id",
        "symbol",
        "anomaly_type",
        "anomaly_score",
        "severity_score",
        "severity_label",
        f"{QUEUE_NAME} AS queue_name",
    )


def dispatch(
    lake: Lake, feed: DataFrame, now: datetime, limit: int = DISPATCH_LIMIT
) -> DataFrame:
    """Enqueue one task per top-ranked anomaly, update dispatch counts, and return the anomalies.

    An anomaly is dispatched again in every cycle until it has a report. ``now`` identifies the
    cycle. Rerunning a cycle keeps its existing tasks and only adds anomalies it has not queued.
    """
    if not 0 <= limit < TASKS_PER_CYCLE:
        raise ValueError(f"the limit must be from 0 to {TASKS_PER_CYCLE - 1}")
    selected = checkpoint_to_shared_dir(select_most_urgent(feed, limit))
    queued = read_queued_tasks(lake, now)
    last_id = queued.selectExpr("max(task_id)").first()[0]
    last_id = last_id or int(as_utc(now).timestamp()) * TASKS_PER_CYCLE
    tasks = selected.join(queued, "anomaly_id", "left_anti").selectExpr(
        f"{last_id}L + dispatch_rank AS task_id",
        "anomaly_id",
        "severity_score",
        f"{timestamp_literal(now)} AS dispatched_at",
        "CAST(NULL AS STRING) AS trace_id",
        "queue_name",
    )
    lake.queues().append(tasks)
    counts = (
        read_queued_tasks(lake, now)
        .groupBy(*exprs("dispatched_at", f"{SEVERITY_LABEL} AS severity_label"))
        .agg(*exprs("count(*) AS dispatch_count"))
    )
    upsert(lake.dispatch_counts(), counts, ["dispatched_at", "severity_label"])
    return selected


def read_queued_tasks(lake: Lake, now: datetime) -> DataFrame:
    """Read the tasks queued by the dispatch cycle at ``now``."""
    queues, day = lake.queues(), as_utc(now).date()
    daily_tasks = queues.read(queues.partitions_between(day, day))
    return daily_tasks.filter(
        f"unix_seconds(dispatched_at) = unix_seconds({timestamp_literal(now)})"
    )
