"""Log each consumer batch's size, changes to the Silver table and duration."""

import json
from dataclasses import dataclass

from tapelens.ingest.silver import BatchBounds
from tapelens.operators.merge import insert_if_absent
from tapelens.sources.files import Folder
from tapelens.sources.lake import Lake


@dataclass(frozen=True)
class BatchSummary:
    """Summary of a batch's contents. The first three fields identify the batch across streams."""

    start_micros: int
    first_message_id: int
    messages: int
    rejects: int
    reach: BatchBounds


class BatchLog:
    """Logs metrics for batches that are processed sequentially.

    Replaying a partially written batch would undercount its changes. The metrics are therefore
    persisted before the first bar is written, and a replay logs the persisted values.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._notes = Folder(lake.spark, f"{lake.batch_log().path}/_effects")
        self._silver_rows: int | None = None
        self._is_repeat = False

    def expect(
        self, batch: BatchSummary, added: int, changed: int, removed: int
    ) -> None:
        """Persist a batch's metrics. Silver rows are counted once, then tracked incrementally."""
        self._is_repeat = self._notes.has(_pending_file_name(batch))
        if self._is_repeat:
            self._silver_rows = None
            return
        if self._silver_rows is None:
            self._silver_rows = self._lake.silver_bars().count()
        self._silver_rows += added - removed
        metrics = {
            "bars_added": added,
            "bars_changed": changed,
            "silver_rows": self._silver_rows,
        }
        self._notes.create_text(_pending_file_name(batch), json.dumps(metrics))

    def finish(self, batch: BatchSummary, duration_seconds: float) -> None:
        metrics = json.loads(self._notes.read_text(_pending_file_name(batch)))
        log_entry = self._lake.spark.range(1, numPartitions=1).selectExpr(
            f"timestamp_micros({batch.start_micros}) AS batch_at",
            f"{batch.messages}L AS message_count",
            *(f"{count}L AS {name}" for name, count in metrics.items()),
            f"{duration_seconds}D AS duration_seconds",
            f"{batch.first_message_id}L AS first_message_id",
        )
        table = self._lake.batch_log()
        if self._is_repeat:
            insert_if_absent(
                table, log_entry, ["batch_at", "first_message_id", "message_count"]
            )
        else:
            table.append(log_entry, rebalance=False)


def _pending_file_name(batch: BatchSummary) -> str:
    return (
        f"at{batch.start_micros}_from{batch.first_message_id}_of{batch.messages}.json"
    )
