"""Record micro-batch metrics for running streams without triggering extra Spark jobs.

``observe_message_counts`` attaches message counts to a stream as observed metrics. A listener
combines them with Spark's progress report and writes one JSON line per micro-batch, which
``Lake.stream_metrics`` reads. Fixed-size batches are created within a micro-batch and are not
visible to listeners, so each writes its own line.
"""

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tapelens.functions import exprs
from tapelens.functions.clock import format_iso
from tapelens.ingest.bars import BAR_CLOSE_TIME
from tapelens.session import cached
from tapelens.sources.files import Folder
from tapelens.sources.lake import STREAM_METRICS, Lake
from tapelens.sources.table import Batch

# Status of a decoded message in a non-windowed job. These jobs accept late quotes, but still count
# them because they indicate upstream problems.
QUOTE_STATUS_EXPR = f"""CASE
    WHEN reason IS NOT NULL THEN 'reject'
    WHEN received_at >= {BAR_CLOSE_TIME} THEN 'late'
END"""

_OBSERVATION_NAME = "messages"
_LAST_EVENT_TIMEOUT_SECONDS = 60


def observe_message_counts(
    messages: DataFrame, status_expr: str = QUOTE_STATUS_EXPR
) -> DataFrame:
    """Observe total, reject, late and straggler message counts, classified by ``status_expr``."""
    return messages.observe(_OBSERVATION_NAME, *_build_metric_columns(status_expr))


@contextmanager
def recorded_batch(
    lake: Lake, job: str, batch: Batch, messages: DataFrame, size: int
) -> Iterator[DataFrame]:
    """Cache a batch of ``size`` decoded messages within the context, then write its metrics once.

    Counts are observed as the caller's jobs populate the cache. A separate aggregation runs only
    if the total differs from ``size``, e.g. after a replay with nothing to write or executor loss.
    """
    started_at = datetime.now(UTC)
    with cached(observe_message_counts(messages)) as observed_messages:
        yield observed_messages
        counts = _observed(observed_messages)
        if counts.get("message_count") != size:
            counts = (
                observed_messages.agg(*_build_metric_columns(QUOTE_STATUS_EXPR))
                .first()
                .asDict()
            )
    metrics = {
        "job": job,
        "stream_id": batch.stream,
        "batch_id": batch.number,
        "started_at": started_at.isoformat(),
        "duration_seconds": (datetime.now(UTC) - started_at).total_seconds(),
    }
    # Use the arrival date so that the file name is stable across replays.
    file_name = f"{counts['arrived_through'][:10]}-{batch.stream.replace('/', '-')}-{batch.number}.json"
    Folder(lake.spark, lake.path(STREAM_METRICS)).create_text(
        file_name, json.dumps(metrics | counts)
    )


@contextmanager
def recorded(
    lake: Lake, job: str, writer: DataStreamWriter
) -> Iterator[StreamingQuery]:
    """Start a streaming query. On exit, stop it and wait for its metrics to be written."""
    listener = _get_or_create_listener(lake.spark)
    query_name = f"{job}-{uuid.uuid4().hex}"
    listener.folders[query_name] = Folder(lake.spark, lake.path(STREAM_METRICS))
    try:
        query = writer.queryName(query_name).start()
        try:
            yield query
        finally:
            query.stop()
            listener.await_end(query)
    finally:
        del listener.folders[query_name]


class _MetricsListener(StreamingQueryListener):
    """Writes progress metrics for the queries registered in ``folders`` and ignores all others."""

    def __init__(self) -> None:
        self.folders: dict[str, Folder] = {}
        self._ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        if event.name in self.folders:
            self._ended[str(event.runId)] = threading.Event()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if folder := self.folders.get(progress.name):
            file_name = (
                f"{progress.timestamp[:10]}-{progress.id}-{progress.batchId}.json"
            )
            folder.create_text(
                file_name, json.dumps(_extract_progress_metrics(progress))
            )

    def onQueryTerminated(self, event) -> None:
        if terminated := self._ended.get(str(event.runId)):
            terminated.set()

    def await_end(self, query: StreamingQuery) -> None:
        """Wait for the query's termination event.

        Events are delivered in order on a separate thread, so all earlier ones are handled by then.
        """
        if terminated := self._ended.get(query.runId):
            terminated.wait(_LAST_EVENT_TIMEOUT_SECONDS)
            del self._ended[query.runId]


@cache
def _get_or_create_listener(spark: SparkSession) -> _MetricsListener:
    """Return one shared listener per session, since a listener receives events for all queries."""
    spark.streams.addListener(listener := _MetricsListener())
    return listener


def _build_metric_columns(status_expr: str) -> list[Column]:
    count_exprs = (
        f"count_if({status_expr} = '{status}') AS {status}_count"
        for status in ("reject", "late", "straggler")
    )
    latest_arrival_expr = f"{format_iso('max(received_at)')} AS arrived_through"
    return exprs("count(*) AS message_count", *count_exprs, latest_arrival_expr)


def _observed(cached_messages: DataFrame) -> dict:
    """Return the counts so far. An ``Observation`` would block forever if no job read the rows."""
    counts = (
        cached_messages.select("*")
        ._jdf.queryExecution()
        .observedMetrics()
        .get(_OBSERVATION_NAME)
    )
    return json.loads(counts.get().json()) if counts.isDefined() else {}


def _extract_progress_metrics(progress: StreamingQueryProgress) -> dict:
    observed = progress.observedMetrics.get(_OBSERVATION_NAME)
    operators = progress.stateOperators
    return {
        "job": progress.name.rpartition("-")[0],
        "stream_id": str(progress.id),
        "batch_id": progress.batchId,
        "started_at": progress.timestamp,
        "duration_seconds": progress.batchDuration / 1000,
        "input_rows": progress.numInputRows,
        **(observed.asDict() if observed else {}),
        "watermark": progress.eventTime.get("watermark"),
        "state_rows": sum(operator.numRowsTotal for operator in operators),
        "dropped_rows": sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ),
    }
