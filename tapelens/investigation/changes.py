"""Upsert reports as they arrive, and record each save in a change log."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.investigation.index import AnomalyIdSet, ReportIndex
from tapelens.investigation.reports import (
    OUTCOME_COLUMNS,
    REJECTION_REASON,
    mark_investigated,
    save_reports,
)
from tapelens.session import cached
from tapelens.sources.arrivals import OrderedFiles
from tapelens.sources.lake import Lake
from tapelens.sources.schemas import REPORT_SAVES
from tapelens.streaming.admission import AdmittedBatch, foreach_admitted_batch
from tapelens.streaming.runner import StreamRun, run_streams

# Default batch size. It limits how many saves for one anomaly a single Spark task processes.
SAVES_PER_BATCH = 100_000

TRACKED_FIELDS = ("severity", "recommended_action", "investigated_at")


def build_change_log(
    saves: DataFrame, stored_reports: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the change made by each save when applied in ``save_id`` order.

    Args:
        stored_reports: The anomalies' reports before any of the saves are applied.
        history: The anomalies' existing change log rows, from which ``update_count`` continues.
    """
    verdict = f"struct({', '.join(OUTCOME_COLUMNS)})"
    validated = saves.selectExpr(
        "save_id",
        "anomaly_id",
        f"IF({REJECTION_REASON} IS NULL, struct(report_id, {verdict} AS verdict), NULL) AS saved",
    )
    initial_state = stored_reports.selectExpr(
        "anomaly_id", f"struct(report_id, {verdict} AS verdict) AS stored"
    )
    update_counts = history.groupBy("anomaly_id").agg(
        *exprs("max(update_count) AS earlier_updates")
    )
    window_prefix = (
        "PARTITION BY anomaly_id ORDER BY save_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    transitions = (
        validated.join(initial_state, "anomaly_id", "left")
        .join(update_counts, "anomaly_id", "left")
        .selectExpr(
            "*",
            f"coalesce(last(saved, true) OVER ({window_prefix} 1 PRECEDING), stored).verdict AS old",
            f"coalesce(stored, first(saved, true) OVER ({window_prefix} CURRENT ROW)) AS original",
        )
    )
    outcome = """CASE
        WHEN saved IS NULL THEN 'refused'
        WHEN old IS NULL THEN 'inserted'
        WHEN old = saved.verdict THEN 'unchanged'
        ELSE 'updated'
    END"""
    classified = transitions.selectExpr(
        "*", "coalesce(saved.verdict, old) AS new", f"{outcome} AS outcome"
    )
    running_update_count = (
        f"count_if(outcome = 'updated') OVER ({window_prefix} CURRENT ROW)"
    )
    return classified.selectExpr(
        "save_id",
        "anomaly_id",
        "outcome",
        "original.report_id",
        *(
            f"{version}.{name} AS {version}_{name}"
            for name in TRACKED_FIELDS
            for version in ("old", "new")
        ),
        f"coalesce(earlier_updates, 0) + {running_update_count} AS update_count",
    )


def stream_report_upserts(saves_path: str, lake: Lake, run: StreamRun) -> DataFrame:
    """Stream a directory of saves into the reports table, and return the full change log.

    Available saves are applied in ``save_id`` order. Each batch is logged before it is merged.
    Saves replayed after a restart or with a new checkpoint are merged again but not logged again.
    """

    def process_batch(admitted: AdmittedBatch) -> None:
        change_log = lake.report_changes()
        batch = admitted.batch
        with cached(admitted.rows) as saves:
            if not change_log.has_batch(batch):
                anomaly_ids = AnomalyIdSet(saves)
                history, new_saves = anomaly_ids.among(change_log.read()), saves
                if change_log.streams - {batch.stream}:
                    save_reports(lake, saves.join(history, "save_id", "left_semi"))
                    new_saves = saves.join(history, "save_id", "left_anti")
                stored_reports = ReportIndex(lake).find(anomaly_ids)
                change_log.append(
                    build_change_log(new_saves, stored_reports, history), batch
                )
            save_reports(lake, saves)
            if lake.feed().exists:
                mark_investigated(lake, saves)
        if run.upkeep_after(batch.number):
            compact_appended_partitions(change_log, lake.refused_reports())

    run = replace(run, batch_size=run.batch_size or SAVES_PER_BATCH)
    source = OrderedFiles(saves_path, REPORT_SAVES, "save_id")
    run_streams(
        lake,
        run,
        report_saves=foreach_admitted_batch(lake.spark, source, run, process_batch),
    )
    return lake.report_changes().read()
