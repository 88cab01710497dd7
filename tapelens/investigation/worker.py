"""Build and save investigation reports from tasks and their recorded LLM calls."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tapelens.config import StepLimits
from tapelens.evidence.findings import FINDING_NAMES, Evidence
from tapelens.functions.clock import timestamp_literal
from tapelens.investigation.cases import (
    build_recorded_cases,
    result_summary,
    join_task_details,
)
from tapelens.investigation.decisions import TOOL_PREFIX, rationale
from tapelens.investigation.grounds import save_peer_sets, save_report_tasks
from tapelens.investigation.reports import (
    REJECTION_REASON,
    mark_investigated,
    save_reports,
)
from tapelens.investigation.verdicts import VERDICT_FIELDS, with_verdict
from tapelens.operators.merge import insert_if_absent
from tapelens.session import checkpoint_to_shared_dir, run_concurrently
from tapelens.sources.lake import Lake

# Report columns that summarize the outcome, excluding timing columns and the ReAct steps.
REPORT_OVERVIEW_COLUMNS = (
    "task_id",
    "anomaly_id",
    "report_id",
    "symbol",
    "sector",
    "anomaly_type",
    "anomaly_score",
    "tool_path",
    "steps_taken",
    *VERDICT_FIELDS,
    "findings_json",
    "accepted",
)


def assemble_reports(cases: DataFrame, now: datetime) -> DataFrame:
    """Build one report per recorded case; ``accepted`` flags those valid for the report table."""
    when_clauses = " ".join(
        f"""WHEN '{TOOL_PREFIX}{name}' THEN concat('"{name}":', to_json({name}))"""
        for name in FINDING_NAMES
    )
    findings_expr = (
        f"array_join(transform(steps.tool, used -> CASE used {when_clauses} END), ',')"
    )
    # Evidence is computed for all cases in one batch, so per-step durations are not available.
    steps_expr = f"""transform(steps, s -> struct(
        s.step AS step, s.decision AS decision, s.tool AS tool,
        {rationale("s.reason")} AS rationale, {result_summary("s.tool")} AS result_summary,
        CAST(NULL AS INT) AS duration_ms, true AS success))"""
    error_expr = "IF(synthesis IS NULL, 'no response', synthesis.error_message)"
    return with_verdict(cases, "synthesis.response", error_expr).selectExpr(
        "task_id",
        "anomaly_id",
        "concat('inv_', left(trace_id, 8)) AS report_id",
        "symbol",
        "sector",
        "anomaly_type",
        "anomaly_score",
        "array_join(steps.tool, ',') AS tool_path",
        "array_size(steps) AS steps_taken",
        *VERDICT_FIELDS,
        f"concat('{{', {findings_expr}, '}}') AS findings_json",
        f"{REJECTION_REASON} IS NULL AS accepted",
        f"{steps_expr} AS react_steps",
        f"{timestamp_literal(now)} AS detected_at",
        f"{timestamp_literal(now)} AS investigated_at",
        "try_cast(synthesis.latency_ms / 1000 AS DECIMAL(8, 2)) AS llm_time_seconds",
        "try_cast(model_ms / 1000 AS DECIMAL(8, 2)) AS total_time_seconds",
    )


def process_tasks(
    lake: Lake,
    tasks: DataFrame,
    calls: DataFrame,
    evidence: Sequence[Evidence],
    now: datetime,
    limits: StepLimits,
) -> DataFrame:
    """Build and save a report per started task from its recorded calls; see ``close_cases``."""
    cases = build_recorded_cases(tasks, lake.current_feed(), evidence, calls, limits)
    return close_cases(lake, tasks, cases, evidence, now)


def close_cases(
    lake: Lake,
    tasks: DataFrame,
    cases: DataFrame,
    evidence: Sequence[Evidence],
    now: datetime,
) -> DataFrame:
    """Save reports for finished cases and mark their anomalies as investigated in the feed.

    Tasks whose anomaly is no longer in the feed are recorded in the ``lost_tasks`` table. All
    writes are idempotent, so an interrupted run can safely be retried.

    Returns:
        All reports, including rejected ones.
    """
    reports = checkpoint_to_shared_dir(assemble_reports(cases, now))
    orphaned_tasks = (
        join_task_details(tasks, lake.current_feed())
        .filter("NOT found")
        .selectExpr("task_id", "anomaly_id", "'anomaly_not_found' AS error")
    )
    run_concurrently(
        lake.spark,
        lambda: store_reports(lake, reports, evidence, now),
        lambda: insert_if_absent(lake.lost_tasks(), orphaned_tasks, ["task_id"]),
    )
    return reports


def store_reports(
    lake: Lake, reports: DataFrame, evidence: Sequence[Evidence], now: datetime
) -> None:
    """Save the supporting data, then the reports, then mark the anomalies as investigated."""
    save_requests = reports.selectExpr(
        "task_id AS save_id",
        "try_cast(anomaly_score AS DECIMAL(10, 3)) AS anomaly_score",
        "CAST(steps_taken AS SMALLINT) AS steps_taken",
        "* EXCEPT (anomaly_score, steps_taken)",
    )
    run_concurrently(
        lake.spark,
        lambda: save_peer_sets(lake, evidence, now),
        lambda: save_report_tasks(lake, reports),
    )
    save_reports(lake, save_requests)
    mark_investigated(lake, save_requests)
