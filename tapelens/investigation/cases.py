"""Build investigation cases: tasks enriched with their anomaly, findings and steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapelens.config import StepLimits
from tapelens.evidence.findings import FINDING_NAMES, Evidence, with_findings
from tapelens.investigation.decisions import (
    TOOL_PREFIX,
    explode_steps,
    rationale,
    aggregate_recorded_runs,
    with_steps,
)
from tapelens.investigation.traces import HAS_TRACE_ID
from tapelens.operators.joins import lookup_join

ANOMALY_DETAIL_COLUMNS = (
    "symbol",
    "sector",
    "bar_time",
    "anomaly_type",
    "anomaly_score",
    "severity_score",
    "severity_label",
    "context",
)


def tool_result(tool: str, field: str) -> str:
    """Build a SQL expression for the ``assessment`` or ``error`` field of a tool's finding."""
    branches = (
        f"WHEN '{TOOL_PREFIX}{name}' THEN {name}.{field}" for name in FINDING_NAMES
    )
    return f"CASE {tool} {' '.join(branches)} END"


def result_summary(tool: str) -> str:
    """Build a SQL expression for a one-line summary of a tool's result."""
    error = tool_result(tool, "error")
    assessment = tool_result(tool, "assessment")
    return f"coalesce(concat('ERROR: ', left({error}, 80)), left({assessment}, 120))"


def join_task_details(tasks: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each task to its anomaly in the current feed; ``found`` is false if unmatched."""
    anomalies = feed.selectExpr("anomaly_id", *ANOMALY_DETAIL_COLUMNS)
    task_keys = tasks.selectExpr("task_id", "anomaly_id", "trace_id")
    return lookup_join(task_keys, anomalies, ["anomaly_id"]).selectExpr(
        "task_id",
        "anomaly_id",
        "trace_id",
        "symbol IS NOT NULL AS found",
        *ANOMALY_DETAIL_COLUMNS,
    )


def build_open_cases(
    tasks: DataFrame, feed: DataFrame, evidence: Sequence[Evidence]
) -> DataFrame:
    """Return the tasks whose anomaly is in the feed, with the findings for every tool."""
    return with_findings(
        join_task_details(tasks, feed).filter("found").drop("found"), evidence
    )


def build_recorded_cases(
    tasks: DataFrame,
    feed: DataFrame,
    evidence: Sequence[Evidence],
    calls: DataFrame,
    limits: StepLimits,
) -> DataFrame:
    """Build cases for started tasks, with ``steps`` and ``synthesis`` from their recorded calls."""
    cases = build_open_cases(tasks.filter(HAS_TRACE_ID), feed, evidence)
    return with_steps(
        lookup_join(cases, aggregate_recorded_runs(calls, limits), ["trace_id"]), limits
    )


def list_tool_calls(cases: DataFrame) -> DataFrame:
    """Return one row per tool call in each case, with a one-line result summary."""
    return explode_steps(cases).selectExpr(
        "task_id",
        "step",
        "anomaly_id",
        "symbol",
        "tool",
        f"{rationale('reason')} AS rationale",
        f"{result_summary('tool')} AS result_summary",
        f"{tool_result('tool', 'error')} IS NOT NULL AS has_error",
    )
