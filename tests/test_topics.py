"""Topics assign message IDs and arrival timestamps, and deliver messages in order."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tapelens.operators.ranking import with_row_index
from tapelens.session import default_settings
from tapelens.sources.arrivals import SourceRange
from tapelens.sources.files import Folder
from tapelens.sources.topics import KAFKA_PARTITIONS, FolderTopic, KafkaTopic
from tapelens.streaming.admission import foreach_admitted_batch
from tapelens.streaming.runner import StreamRun, run_streams
from tests.rows import NOW, collect_column, append_stream_file, message, minutes

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "the topic, 100%"))


def make_outgoing_messages(spark, start: int, end: int):
    df = spark.range(start, end).repartition(3)
    return df.selectExpr(
        "id AS send_id", "'AAA' AS message_key", "string(id) AS payload"
    )


def collect_arrivals(spark, topic) -> list[tuple]:
    rows = topic.read(spark).orderBy("message_id").toArrow().to_pylist()
    assert len({row["message_id"] for row in rows}) == len(rows)
    return [(int(row["payload"]), row["received_at"]) for row in rows]


def test_ids_and_arrival_times_are_monotonic_when_clock_moves_backward(
    spark, topic, tmp_path
):
    append_stream_file(
        tmp_path / "the topic, 100%", "quote_messages", [message(10**15, "-1", NOW)]
    )
    with default_settings(spark, NO_COALESCE_SETTINGS):
        topic.at(NOW + minutes(2)).publish(make_outgoing_messages(spark, 20, 40))
        topic.at(NOW + minutes(1)).publish(make_outgoing_messages(spark, 0, 25))
    topic.at(NOW + minutes(3)).publish(make_outgoing_messages(spark, 0, 0))
    expected_published = [(n, NOW + minutes(2)) for n in [*range(20, 40), *range(20)]]
    assert collect_arrivals(spark, topic) == [(-1, NOW), *expected_published]


@pytest.mark.parametrize("step", ["create_text", "move_once"])
def test_failed_publish_is_invisible_and_retry_adds_no_duplicates(
    spark, topic, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, step, lambda *_: 1 / 0)
        topic.at(NOW).publish(make_outgoing_messages(spark, 0, 3))
    assert collect_arrivals(spark, topic) == []
    topic.at(NOW).publish(make_outgoing_messages(spark, 0, 4))
    assert collect_arrivals(spark, topic) == [(n, NOW) for n in range(4)]


def test_publisher_reassigns_message_ids_after_concurrent_publish(spark, topic):
    concurrent_publishers = [topic.at(NOW + minutes(1))]

    def clock_with_concurrent_publish():
        if concurrent_publishers:
            concurrent_publishers.pop().publish(make_outgoing_messages(spark, 1, 3))
        return NOW

    replace(topic, clock=clock_with_concurrent_publish).publish(
        make_outgoing_messages(spark, 0, 2)
    )
    assert collect_arrivals(spark, topic) == [(n, NOW + minutes(1)) for n in (1, 2, 0)]


def test_backlog_is_processed_in_ordered_fixed_size_batches_and_resumes_after_failure(
    spark, topic, lake, tmp_path
):
    messages = [message(7 * n % 23, "", NOW + minutes(n // 5)) for n in range(23)]
    for part in range(3):
        append_stream_file(
            tmp_path / "the topic, 100%", "quote_messages", messages[part::3]
        )
    batches = []

    def record_batch(admission) -> None:
        ids = collect_column(admission.rows, "message_id", "received_at", "message_id")
        batches.append((admission.batch.number, ids, admission.size, admission.waiting))
        if len(batches) == 2:
            raise RuntimeError("stopped on purpose")

    def process_backlog(batch_size: int) -> None:
        run = StreamRun(str(tmp_path / "checkpoint"), batch_size=batch_size)
        run_streams(
            lake, run, test=foreach_admitted_batch(spark, topic, run, record_batch)
        )

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        process_backlog(batch_size=8)
    append_stream_file(
        tmp_path / "the topic, 100%",
        "quote_messages",
        [message(n, "") for n in (31, 30)],
    )
    process_backlog(batch_size=1)
    ids = [
        msg_id
        for _, msg_id in sorted((m["received_at"], m["message_id"]) for m in messages)
    ]
    assert batches == [
        (0, ids[:8], 8, 15),
        *[(1, ids[8:16], 8, 7)] * 2,
        (2, ids[16:], 7, 0),
        (3, [30], 1, 1),
        (4, [31], 1, 0),
    ]


def test_fetch_prunes_files_and_pushes_down_range_filter(spark, topic, tmp_path):
    for msg_id in range(3):
        append_stream_file(
            tmp_path / "the topic, 100%", "quote_messages", [message(msg_id, "")]
        )
    file_uri = (tmp_path / "the topic, 100%" / "0001.parquet").as_uri()
    position = int(NOW.timestamp()) * 10**6, 1
    df = topic.fetch(spark, SourceRange(position, position, {file_uri: (1, 1)}))
    assert collect_column(df, "message_id") == [1] and len(df.inputFiles()) == 1
    assert (
        "Or(GreaterThan(received_at,"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_source_range_maps_to_kafka_offsets():
    id_ranges = {"0": (5 * KAFKA_PARTITIONS, 6 * KAFKA_PARTITIONS), "2": (2, 2)}
    options = KafkaTopic("a:1", "quotes").offset_ranges(
        SourceRange((0, 0), (9, 9), id_ranges)
    )
    parsed = (
        json.loads(options[key])
        for key in ("assign", "startingOffsets", "endingOffsets")
    )
    assert [value["quotes"] for value in parsed] == [
        [0, 2],
        {"0": 5, "2": 0},
        {"0": 7, "2": 1},
    ]


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(500).selectExpr("id * 37 % 500 AS key")
    with default_settings(spark, NO_COALESCE_SETTINGS):
        assert collect_column(with_row_index(df, ["key"]), "position", "key") == list(
            range(500)
        )
        assert with_row_index(df.limit(0), ["key"]).isEmpty()
