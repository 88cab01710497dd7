"""Run windowed streaming jobs with a watermark driven by the topic's arrival time.

Each job consists of two streams. The first reads the topic's messages in arrival order, in bounded
batches. It decodes each batch into a staging directory (the inbox), writes a watermark marker after
it, and waits. The second reads the inbox and holds the open windows in Spark's state store.

Only markers advance the watermark; quotes never do. An arrival time is confirmed once two messages
have arrived at or after it, so a single row with a wrong arrival time cannot close a window. A
quote whose file arrives after its window has closed is stored in full in the lake's ``stragglers``
table and merged back in later. The watermark therefore never drops a row.
"""

import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapelens.functions.clock import MICROS
from tapelens.functions.text import quoted
from tapelens.ingest.quotes import TICK_FIELDS, decode
from tapelens.session import cached, run_concurrently
from tapelens.sources.files import Folder
from tapelens.sources.lake import Lake
from tapelens.sources.schemas import TICKS
from tapelens.sources.topics import Topic
from tapelens.streaming.admission import AdmittedBatch, foreach_admitted_batch
from tapelens.streaming.metrics import observe_message_counts
from tapelens.streaming.runner import StreamRun, run_streams, running, sized_shuffles

# In microseconds; later than any timestamp with a four-digit year.
END_OF_TIME = 10**18

_INBOX_TRIGGER = {"processingTime": "200 milliseconds"}


@dataclass(frozen=True)
class ClassifiedBatch:
    """An admitted batch that has been classified and is ready for the window stream.

    Attributes:
        messages: Decoded messages with their status in ``fate``: reject, a job-specific skip
            reason, straggler (late) or timely.
        counts: Number of messages per ``fate`` value.
        watermarks: The watermark before and after the batch, in microseconds.
        began: Processing start time, from ``time.monotonic``.
        pass_on: Stores the late quotes, forwards the on-time quotes to the window stream, and
            blocks until every window closed by the batch has been written.
    """

    admission: AdmittedBatch
    messages: DataFrame
    counts: Counter[str]
    watermarks: tuple[int, int]
    began: float
    pass_on: Callable[[], object]

    def having(self, status: str) -> DataFrame:
        return self.messages.filter(F.col("fate") == status).drop("fate")


@dataclass(frozen=True)
class WindowJob:
    """A windowed job over quotes. String fields other than ``name`` are SQL expressions on a quote.

    Attributes:
        name: Identifies the job's checkpoint, metrics and rows in the ``stragglers`` table.
        event_time: Expression for the watermarked ``event_time`` column.
        needs_open: A quote is late if the watermark has reached this time.
        watermark_at: Maps the confirmed arrival time to a watermark, in microseconds.
        writer: Builds the job's stream writer from the stream of on-time quotes.
        refusal: The reason the job skips a quote, or null.
        on_batch: Runs job-specific processing on each batch and calls its ``pass_on``.
    """

    name: str
    event_time: str
    needs_open: str
    watermark_at: Callable[[int], int]
    writer: Callable[[DataFrame], DataStreamWriter]
    refusal: str = "NULL"
    on_batch: Callable[[ClassifiedBatch], object] = lambda batch: batch.pass_on()


@dataclass(frozen=True)
class _WatermarkState:
    """The watermark after a batch, and its latest arrival time, used to confirm one in the next."""

    watermark: int = 0
    latest: int = 0


def run_window_job(job: WindowJob, topic: Topic, lake: Lake, run: StreamRun) -> None:
    """Run ``job`` on the topic's available messages, or indefinitely if the run has an interval."""
    with open_windows(job, topic, lake, run) as process_backlog:
        process_backlog()


@contextmanager
def open_windows(
    job: WindowJob, topic: Topic, lake: Lake, run: StreamRun
) -> Iterator[Callable[[], None]]:
    """Keep the job's window stream running and yield a function that processes the backlog."""
    spark = lake.spark
    inbox = _Inbox(spark, f"{run.checkpoint}/{job.name}_inbox")
    if inbox.is_drained and not run.drain:
        raise ValueError(
            f"the stream at {run.checkpoint} was drained and cannot be resumed"
        )

    def process_batch(admitted: AdmittedBatch) -> None:
        start_time = time.monotonic()
        batch_id = admitted.batch.number
        prev_state = (
            _WatermarkState(END_OF_TIME)
            if inbox.is_drained
            else inbox.mark(batch_id - 1, _WatermarkState())
        )
        with cached(
            _classify_messages(job, admitted.rows, prev_state.watermark)
        ) as messages:
            counts = Counter(dict(messages.groupBy("fate").count().collect()))
            arrival_cutoff = (
                _get_confirmed_arrival_time(admitted, messages, prev_state, run)
                - run.disorder_seconds * MICROS
            )
            watermark = max(prev_state.watermark, job.watermark_at(arrival_cutoff))
            new_state = inbox.mark(
                batch_id, _WatermarkState(watermark, admitted.arrived_through)
            )

            def close_windows() -> None:
                inbox.put(batch_id, messages, new_state)
                window_query.processAllAvailable()

            def write_late_quotes() -> None:
                if counts["straggler"]:
                    late_df = messages.filter("fate = 'straggler'")
                    tagged_df = late_df.selectExpr(
                        f"{quoted(job.name)} AS job", "* EXCEPT (fate)"
                    )
                    lake.stragglers().append(tagged_df, admitted.batch)

            def forward_batch() -> None:
                run_concurrently(spark, close_windows, write_late_quotes)

            watermarks = prev_state.watermark, new_state.watermark
            job.on_batch(
                ClassifiedBatch(
                    admitted, messages, counts, watermarks, start_time, forward_batch
                )
            )

    def process_backlog() -> None:
        run_streams(
            lake,
            run,
            **{
                f"{job.name}_admission": foreach_admitted_batch(
                    spark, topic, run, process_batch
                )
            },
        )

    writer = job.writer(inbox.timely_quotes(job.event_time))
    with (
        sized_shuffles(spark, topic, run),
        running(lake, run, _INBOX_TRIGGER, **{job.name: writer}) as [window_query],
    ):
        yield process_backlog
        if run.drain:
            inbox.announce_end()
        window_query.processAllAvailable()


def _classify_messages(
    job: WindowJob, messages: DataFrame, watermark: int
) -> DataFrame:
    lateness_expr = (
        f"IF(unix_micros({job.needs_open}) <= {watermark}, 'straggler', 'timely')"
    )
    status_expr = (
        f"IF(reason IS NULL, coalesce({job.refusal}, {lateness_expr}), 'reject')"
    )
    return decode(messages, TICK_FIELDS).selectExpr(
        "* EXCEPT (message_key, payload, reason)", f"{status_expr} AS fate"
    )


def _get_confirmed_arrival_time(
    admitted: AdmittedBatch,
    messages: DataFrame,
    prev_state: _WatermarkState,
    run: StreamRun,
) -> int:
    """Return the latest arrival time, confirmed by a second message unless input is complete."""
    if admitted.waiting or run.drain:
        return admitted.arrived_through
    arrival_times = messages.selectExpr("unix_micros(received_at) AS time")
    latest_two = [
        micros for [micros] in arrival_times.orderBy(F.desc("time")).limit(2).collect()
    ]
    return sorted([prev_state.latest, *latest_two])[-2]


class _Inbox:
    """Staging files between the admission stream and the window stream. Each step is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._home = Folder(spark, path)
        self._marks = Folder(spark, f"{path}/marks")
        self._marks.create()
        Folder(spark, f"{path}/messages").create()
        self.is_drained = self._home.has("drained")

    def mark(self, batch_id: int, default: _WatermarkState) -> _WatermarkState:
        if not self._marks.has(str(batch_id)):
            return default
        return _WatermarkState(**json.loads(self._marks.read_text(str(batch_id))))

    def put(self, batch_id: int, messages: DataFrame, state: _WatermarkState) -> None:
        """Stage a batch, marker last, so its files may appear one by one and in any order."""
        if not self._home.has(pointer_file := f"batch-{batch_id}"):
            temp_dir = f"drafts/{uuid.uuid4().hex}"
            messages.write.parquet(f"{self._home.path}/{temp_dir}")
            self._home.create_text(pointer_file, temp_dir)
        for file in self._home.glob(f"{self._home.read_text(pointer_file)}/part-*"):
            self._home.move_once(file, f"messages/{batch_id}-{file.rpartition('/')[2]}")
        self._marks.create_text(str(batch_id), json.dumps(asdict(state)))

    def announce_end(self) -> None:
        """Write a new end marker on every call: a restarted stream needs a row to close windows."""
        self._home.create_text("drained", "")
        self._marks.create_text(
            f"end-{uuid.uuid4().hex}", json.dumps(asdict(_WatermarkState(END_OF_TIME)))
        )

    def timely_quotes(self, event_time: str) -> DataFrame:
        """Return the stream of on-time quotes, with the watermark driven by the markers.

        Marker rows are dropped right after the watermark, by a filter that Spark cannot push down
        below it. None of their columns is null, because a null check could be pushed down.
        """
        reader = self._spark.readStream.schema(f"{TICKS}, fate STRING")
        messages = observe_message_counts(
            reader.parquet(f"{self._home.path}/messages"), "fate"
        )
        quotes = messages.filter("fate = 'timely'").drop("fate")
        placeholders = (
            f"CAST(0 AS {dtype}) AS {name}" for name, dtype in quotes.dtypes
        )
        return (
            self._spark.readStream.json(self._marks.path, "watermark BIGINT")
            .selectExpr(*placeholders, "timestamp_micros(watermark) AS event_time")
            .withWatermark("event_time", "0 seconds")
            .filter(f"unix_micros(event_time) > {END_OF_TIME}")
            .union(quotes.selectExpr("*", f"{event_time} AS event_time"))
        )
