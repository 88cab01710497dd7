"""Process a stream in arrival order, in batches of an exact size.

Spark can limit a batch only by file count, and files may be of any size and overlap in time. Here
it streams only the positions of new rows. These are split into ranges, and each range is read
separately from the files or partitions that contain it. The boundaries are persisted before the
first batch and each completed batch writes a commit marker, so a restart can resume mid-backlog.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tapelens.functions import exprs
from tapelens.ingest.quotes import QUOTE_FIELDS, decode
from tapelens.operators.ranking import with_row_index
from tapelens.session import cached
from tapelens.sources.arrivals import OrderedSource, SourceRange
from tapelens.sources.files import Folder
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch, Table
from tapelens.sources.topics import Topic
from tapelens.streaming.metrics import observe_message_counts, recorded_batch
from tapelens.streaming.runner import (
    StreamRun,
    foreach_batch,
    run_streams,
    sized_shuffles,
)

_BOUNDARY_PAGE_SIZE = 256


@dataclass(frozen=True)
class AdmittedBatch:
    """A batch of rows admitted for processing.

    Attributes:
        batch: Numbered from 0 over the lifetime of the checkpoint, and stable across replays.
        waiting: The number of backlog rows remaining after this batch.
        arrived_through: The arrival time of its last row, in microseconds.
    """

    batch: Batch
    rows: DataFrame
    size: int
    waiting: int
    arrived_through: int


def foreach_admitted_batch(
    spark: SparkSession,
    source: OrderedSource,
    run: StreamRun,
    handler: Callable[[AdmittedBatch], None],
) -> DataStreamWriter:
    """Pass new rows to ``handler`` in batches of ``run.batch_size``, or all at once if it is unset.

    An interrupted batch is replayed with the same rows. A new batch size takes effect with the
    next backlog.
    """

    def process_backlog(positions: DataFrame, backlog: Batch) -> None:
        state_dir = f"{run.checkpoint}/admissions/{backlog.stream}"
        boundaries = Table(spark, f"{state_dir}/cuts")
        commit_log = Folder(spark, f"{state_dir}/finished")
        start_number = commit_log.count_numbered()
        if not boundaries.has_batch(backlog):
            with cached(positions):
                boundaries.replace(
                    cut(positions, run.batch_size, start_number),
                    batch=backlog,
                    rebalance=False,
                )
        for row in _iter_batch_boundaries(boundaries.read(), start_number):
            batch_df = source.fetch(
                spark, SourceRange(tuple(row.first), tuple(row.last), row.origins)
            )
            batch = Batch(f"{backlog.stream}/admitted", row.number)
            handler(
                AdmittedBatch(batch, batch_df, row.size, row.waiting, row.last.time)
            )
            commit_log.write_bytes(str(row.number), b"")

    return foreach_batch(source.places(spark), process_backlog)


def run_batches(
    job_name: str,
    topic: Topic,
    lake: Lake,
    run: StreamRun,
    handler: Callable[[DataFrame, Batch], None],
    fields: Collection[str] = tuple(QUOTE_FIELDS),
) -> None:
    """Run an order-independent job on batches of decoded, cached messages, and record metrics.

    Admission control is used only if a batch size is set.
    """

    def process_micro_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(messages):
            handler(messages, batch)

    def process_admitted_batch(admitted: AdmittedBatch) -> None:
        decoded = decode(admitted.rows, fields)
        with recorded_batch(
            lake, job_name, admitted.batch, decoded, admitted.size
        ) as messages:
            handler(messages, admitted.batch)

    if run.batch_size is None:
        stream = decode(topic.stream(lake.spark, run.read_size), fields)
        writer = foreach_batch(observe_message_counts(stream), process_micro_batch)
    else:
        writer = foreach_admitted_batch(lake.spark, topic, run, process_admitted_batch)
    with sized_shuffles(lake.spark, topic, run):
        run_streams(lake, run, **{job_name: writer})


def cut(
    positions: DataFrame, batch_size: int | None, start_number: int = 0
) -> DataFrame:
    """Return one row per batch: its ``number``, ``size``, ``waiting`` and ``SourceRange`` fields."""
    number_expr = f"{start_number}L"
    remaining_expr = "0L"
    if batch_size:
        remaining_expr = f"{positions.count()} - 1 - position"
        positions = with_row_index(positions, ["time", "id"])
        number_expr = f"{number_expr} + position DIV {batch_size}"
    by_origin = positions.groupBy(*exprs(f"{number_expr} AS number", "origin")).agg(
        *exprs(
            "count(*) AS size",
            f"min({remaining_expr}) AS waiting",
            "min(struct(time, id)) AS first",
            "max(struct(time, id)) AS last",
            "struct(min(id), max(id)) AS ids",
        )
    )
    return by_origin.groupBy("number").agg(
        *exprs(
            "sum(size) AS size",
            "min(waiting) AS waiting",
            "min(first) AS first",
            "max(last) AS last",
            "map_from_entries(collect_list(struct(origin, ids))) AS origins",
        )
    )


def _iter_batch_boundaries(boundaries: DataFrame, start_number: int) -> Iterator[Row]:
    while True:
        end_number = start_number + _BOUNDARY_PAGE_SIZE
        page = boundaries.filter(
            f"number >= {start_number} AND number < {end_number}"
        ).collect()
        yield from sorted(page, key=lambda row: row.number)
        if len(page) < _BOUNDARY_PAGE_SIZE:
            return
        start_number = end_number
