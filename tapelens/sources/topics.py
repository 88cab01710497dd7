"""The quote topic, backed by a folder of Parquet files or by Kafka.

The producer sets a message's ``message_key``, JSON ``payload`` and ``send_id``. The topic assigns
``message_id`` and ``received_at``, which increase in arrival order. Producers cannot set those
two, so a bad timestamp in one quote cannot make other quotes late.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapelens.functions.clock import epoch_micros
from tapelens.session import cached
from tapelens.sources.arrivals import OrderedFiles, SourceRange
from tapelens.sources.files import Folder
from tapelens.sources.inputs import input_path, stream_parquet
from tapelens.sources.schemas import QUOTE_MESSAGES

# Reserves the low bits of a Kafka message id for the partition number.
KAFKA_PARTITIONS = 1 << 16


def system_clock() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class _PublishState:
    """A topic's high-water marks after a publish, and that publish's hidden staging folder."""

    last_id: int
    last_arrival: int
    last_send_id: int | None
    draft: str | None = None


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, which timestamps published messages using ``clock``.

    Decoding dominates the cost of any job that reads it. ``spark.sql.files.maxPartitionBytes``
    controls how much data each task decodes.
    """

    path: str
    clock: Callable[[], datetime] = system_clock

    def at(self, timestamp: datetime) -> "FolderTopic":
        """Return a copy with its clock frozen at ``timestamp``, for replaying recorded polls."""
        return replace(self, clock=lambda: timestamp)

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_stored_messages(spark, self.path).drop("send_id")

    def stream(self, spark: SparkSession, read_size: int | None = None) -> DataFrame:
        """Stream messages from the beginning, at most ``read_size`` files per trigger."""
        return stream_parquet(spark, self.path, QUOTE_MESSAGES, read_size)

    def places(self, spark: SparkSession) -> DataFrame:
        return self._files.places(spark)

    def fetch(self, spark: SparkSession, source_range: SourceRange) -> DataFrame:
        return self._files.fetch(spark, source_range)

    def publish(self, messages: DataFrame) -> None:
        """Atomically append the messages whose ``send_id`` is not already in the topic.

        Their ids follow all earlier ones, in ``send_id`` order. Their arrival time comes from the
        clock, or from the last publish if the clock has moved backwards. When two publishers race,
        one wins the next commit, and the other retries with new ids.
        """
        spark = messages.sparkSession
        folder = Folder(spark, self.path)
        commit_log = Folder(spark, f"{self.path}/_receipts")
        with cached(messages):
            min_send_id = messages.selectExpr("min(send_id)").first()[0]
            while min_send_id is not None:
                commit_number = commit_log.count_numbered()
                prev_state = self._last_receipt(spark, commit_log, commit_number)
                state = self._draft(
                    self._unsent(messages, min_send_id, prev_state), prev_state
                )
                if commit_log.create_text(
                    str(commit_number), json.dumps(asdict(state))
                ):
                    folder.move_once(state.draft, _publish_dir_name(commit_number))
                    return
        folder.create()

    @property
    def _files(self) -> OrderedFiles:
        return OrderedFiles(self.path, QUOTE_MESSAGES, "message_id", "received_at")

    def _last_receipt(
        self, spark: SparkSession, commit_log: Folder, commit_count: int
    ) -> _PublishState:
        """Return the latest state, finishing any publish that was interrupted after its commit."""
        folder = Folder(spark, self.path)
        if not commit_count:
            empty = _PublishState(0, 0, None)
            return (
                _compute_publish_state(_read_stored_messages(spark, self.path), empty)
                if folder.exists()
                else empty
            )
        state = _PublishState(**json.loads(commit_log.read_text(str(commit_count - 1))))
        folder.move_once(state.draft, _publish_dir_name(commit_count - 1))
        return state

    def _unsent(
        self, messages: DataFrame, min_send_id: int, prev_state: _PublishState
    ) -> DataFrame:
        if prev_state.last_send_id is None or min_send_id > prev_state.last_send_id:
            return messages
        published = _read_stored_messages(messages.sparkSession, self.path).filter(
            f"send_id >= {min_send_id}"
        )
        return messages.join(published, "send_id", "left_anti")

    def _draft(self, messages: DataFrame, prev_state: _PublishState) -> _PublishState:
        arrival_micros = max(epoch_micros(self.clock()), prev_state.last_arrival)
        staging_dir = f"_{uuid.uuid4().hex}"
        sorted_messages = messages.repartitionByRange("send_id").sortWithinPartitions(
            "send_id"
        )
        with_metadata = sorted_messages.selectExpr(
            f"{prev_state.last_id + 1} + monotonically_increasing_id() AS message_id",
            f"timestamp_micros({arrival_micros}) AS received_at",
            "message_key",
            "payload",
            "bigint(send_id) AS send_id",
        )
        with_metadata.write.parquet(f"{self.path}/{staging_dir}/messages")
        staged = _read_stored_messages(
            messages.sparkSession, f"{self.path}/{staging_dir}/messages"
        )
        return replace(_compute_publish_state(staged, prev_state), draft=staging_dir)


def _read_stored_messages(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(f"{QUOTE_MESSAGES}, send_id BIGINT")
    return reader.parquet(path, recursiveFileLookup=True)


def _compute_publish_state(
    messages: DataFrame, prev_state: _PublishState
) -> _PublishState:
    prev_send_id = (
        "NULL" if prev_state.last_send_id is None else prev_state.last_send_id
    )
    high_water_marks = messages.selectExpr(
        f"greatest(max(message_id), {prev_state.last_id})",
        f"greatest(max(unix_micros(received_at)), {prev_state.last_arrival})",
        f"greatest(max(send_id), {prev_send_id})",
    )
    return _PublishState(*high_water_marks.first())


def _publish_dir_name(commit_number: int) -> str:
    return f"publish-{commit_number:010d}"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The ``spark-sql-kafka`` package must be on Spark's classpath.

    Create it with ``message.timestamp.type=LogAppendTime``, so that the broker sets arrival times.
    """

    servers: str
    name: str

    def stream(self, spark: SparkSession, read_size: int | None = None) -> DataFrame:
        """Stream from the earliest offsets, at most ``read_size`` messages per trigger."""
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.name)
            .option("startingOffsets", "earliest")
        )
        if read_size:
            reader = reader.option("maxOffsetsPerTrigger", read_size)
        return from_kafka_records(reader.load())

    def places(self, spark: SparkSession) -> DataFrame:
        return self.stream(spark).selectExpr(
            "unix_micros(received_at) AS time",
            "message_id AS id",
            f"string(message_id % {KAFKA_PARTITIONS}) AS origin",
        )

    def fetch(self, spark: SparkSession, source_range: SourceRange) -> DataFrame:
        records = (
            spark.read.format("kafka")
            .options(**self.offset_ranges(source_range))
            .load()
        )
        return from_kafka_records(records).filter(
            source_range.holds("message_id", "received_at")
        )

    def offset_ranges(self, source_range: SourceRange) -> dict[str, str]:
        """Return the options that limit a batch read to the offsets in ``source_range``."""
        start_offsets = {
            partition: ids[0] // KAFKA_PARTITIONS
            for partition, ids in source_range.origins.items()
        }
        end_offsets = {
            partition: ids[1] // KAFKA_PARTITIONS + 1
            for partition, ids in source_range.origins.items()
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "assign": json.dumps({self.name: sorted(map(int, source_range.origins))}),
            "startingOffsets": json.dumps({self.name: start_offsets}),
            "endingOffsets": json.dumps({self.name: end_offsets}),
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages with at-least-once delivery."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Each symbol maps to one partition, so its ids are ordered."""
    return records.selectExpr(
        f"`offset` * {KAFKA_PARTITIONS} + `partition` AS message_id",
        "`timestamp` AS received_at",
        "CAST(key AS STRING) AS message_key",
        "CAST(value AS STRING) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("message_key AS key", "payload AS value")


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if location.startswith("kafka://"):
        servers, _, name = location.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name)
    return FolderTopic(location)


def input_topic(data_dir: str) -> FolderTopic:
    """Return the quote message topic under ``data_dir``."""
    return FolderTopic(input_path(data_dir, "quote_messages"))
