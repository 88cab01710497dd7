"""Start streaming queries and await their termination."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.session import default_settings, compute_num_tasks
from tapelens.sources.files import Folder
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch, Table
from tapelens.sources.topics import FolderTopic, Topic
from tapelens.streaming.metrics import recorded

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

STATE_PARTITIONS = 8

# Bytes of topic files per shuffle partition, on the order of 100,000 messages.
TOPIC_BYTES_PER_TASK = 16 << 20

STREAM_SETTINGS = {
    # Keep state off-heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each partition first to avoid shuffling every row of a hot key.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A small micro-batch may still write many files, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Batches are cached only until written, and compression adds 25% to the cost of decoding them.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# On a mounted disk, Hadoop already maintains checksums, and the default checkpoint file manager
# spawns several processes per file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: The shared checkpoint directory used to resume after a restart.
        every: A trigger interval such as ``"60 seconds"``. If unset, the job processes all
            available input and stops.
        batch_size: The number of messages or saves in every batch but the last of a backlog,
            regardless of file boundaries. Applies to the consumer, quote deduplication, windowed
            jobs and report saving.
        read_size: The maximum number of files or Kafka messages per trigger for jobs that do not
            need ordered input. Cheaper than ``batch_size``, and the only limit that applies to
            latest quotes, rates and outcomes.
        disorder_seconds: How long windows stay open past the latest arrival time, to tolerate
            out-of-order data across a topic's partitions or files.
        drain: Whether to treat the input as complete and close all open windows. A drained
            checkpoint accepts no further input.
        state_partitions: The number of state and shuffle partitions. It is fixed when the
            checkpoint is created, so size it for peak load: about one partition per million open
            windows. Defaults to the session's ``spark.sql.shuffle.partitions`` if set, otherwise
            one per core with a minimum of ``STATE_PARTITIONS``.
        upkeep_every: The number of batches between compactions of small appended files.
    """

    checkpoint: str
    every: str | None = None
    batch_size: int | None = None
    read_size: int | None = None
    disorder_seconds: int = 0
    drain: bool = False
    state_partitions: int | None = None
    upkeep_every: int = 60

    def __post_init__(self) -> None:
        if self.drain and self.every:
            raise ValueError("a job that runs for ever cannot be drained")
        if self.upkeep_every < 1 or (
            self.batch_size is not None and self.batch_size < 1
        ):
            raise ValueError("upkeep_every and batch_size must be at least 1")

    def upkeep_after(self, batch_number: int) -> bool:
        return (batch_number + 1) % self.upkeep_every == 0


def foreach_batch(
    rows: DataFrame, handler: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler`` with an ID stable across replays.

    Spark disables adaptive query execution (AQE) for stateful streams. It is restored while
    ``handler`` runs, because its batch jobs need AQE to handle skew and size output files.
    """
    aqe_enabled = rows.sparkSession.conf.get(AQE_ENABLED_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        stream_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        stream_aqe_enabled = session.conf.get(AQE_ENABLED_KEY)
        session.conf.set(AQE_ENABLED_KEY, aqe_enabled)
        try:
            handler(batch_df, Batch(stream_id, batch_id))
        finally:
            session.conf.set(AQE_ENABLED_KEY, stream_aqe_enabled)

    return rows.writeStream.foreachBatch(process_batch)


def build_append_writer(
    rows: DataFrame, open_table: Callable[[], Table], run: StreamRun
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to a table exactly once."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = open_table()
        if table.has_batch(batch):
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        table.append(batch_df, batch)
        if run.upkeep_after(batch.number):
            compact_appended_partitions(table)

    return foreach_batch(rows, write_batch)


@contextmanager
def sized_shuffles(spark: SparkSession, topic: Topic, run: StreamRun) -> Iterator[None]:
    """Temporarily size the shuffle partitions of per-batch jobs for the entire topic.

    A single batch may contain the whole topic, while a stream has a small, fixed partition count.
    AQE coalesces the partitions for smaller batches. State partitioning is not affected.
    """
    topic_bytes = (
        Folder(spark, topic.path).size() if isinstance(topic, FolderTopic) else 0
    )
    num_partitions = compute_num_tasks(spark, topic_bytes, TOPIC_BYTES_PER_TASK)
    default_partitions = int(
        run.state_partitions
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or STATE_PARTITIONS
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TOPIC_BYTES_PER_TASK * 2,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    with default_settings(
        spark,
        settings if topic_bytes > default_partitions * TOPIC_BYTES_PER_TASK else {},
    ):
        yield


def run_streams(lake: Lake, run: StreamRun, **writers: DataStreamWriter) -> None:
    """Run the writers concurrently over the available input, or indefinitely with ``run.every``."""
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    with running(lake, run, trigger, **writers) as queries:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def running(
    lake: Lake,
    run: StreamRun,
    trigger: Mapping[str, object],
    **writers: DataStreamWriter,
) -> Iterator[list[StreamingQuery]]:
    """Run the writers within the context, each with a checkpoint and metrics under its name."""
    on_disk = Folder(lake.spark, run.checkpoint).is_on_disk()
    settings = STREAM_SETTINGS | (LOCAL_DISK_SETTINGS if on_disk else {})
    settings[SHUFFLE_PARTITIONS_KEY] = max(
        STATE_PARTITIONS, lake.spark.sparkContext.defaultParallelism
    )
    # Keep the settings active while the streams run, as tables are read in the caller's session.
    with default_settings(lake.spark, settings), ExitStack() as stack:

        def start_query(name: str, writer: DataStreamWriter) -> StreamingQuery:
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{run.checkpoint}/{name}"
            )
            return stack.enter_context(
                recorded(lake, name, checkpointed_writer.trigger(**trigger))
            )

        with _override_shuffle_partitions(lake.spark, run.state_partitions):
            queries = [start_query(name, writer) for name, writer in writers.items()]
        yield queries


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Use ``count`` shuffle partitions, if given, for streams started within the context."""
    if not count:
        yield
        return
    previous_count = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, previous_count)
