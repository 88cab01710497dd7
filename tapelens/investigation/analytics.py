"""Investigation metrics: cost, backlog, tool usage and severity agreement."""

from datetime import datetime

from pyspark.sql import DataFrame

from tapelens.config import StepLimits
from tapelens.evidence.triage import severity_rule
from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal, seconds_between
from tapelens.functions.json import json_boolean, json_member, json_number
from tapelens.investigation.decisions import replay
from tapelens.investigation.reports import with_stored_findings
from tapelens.investigation.traces import HAS_TRACE_ID, IS_DECISION, IS_SYNTHESIS
from tapelens.investigation.verdicts import with_verdict

# Flag a model as struggling if more than this percentage of its decisions were overridden.
OVERRIDE_WARNING_PCT = 50

# The rank error of an approximate quantile is at most the value count divided by this.
QUANTILE_ACCURACY = 10_000


def run_costs(calls: DataFrame, tasks: DataFrame) -> DataFrame:
    """Aggregate calls, failures, tokens, model time and queue wait time per run."""
    runs = (
        calls.filter(HAS_TRACE_ID)
        .groupBy("trace_id")
        .agg(
            *exprs(
                "count(*) AS call_count",
                f"count_if({IS_DECISION}) AS decision_calls",
                f"count_if({IS_SYNTHESIS}) AS synthesis_calls",
                "count_if(NOT success) AS failed_calls",
                "coalesce(sum(input_tokens), 0) AS input_tokens",
                "coalesce(sum(output_tokens), 0) AS output_tokens",
                "coalesce(sum(latency_ms), 0) AS model_ms",
                "min(called_at) AS first_call_at",
                "max(called_at) AS last_call_at",
            )
        )
    )
    first_tasks = (
        tasks.filter(HAS_TRACE_ID)
        .groupBy("trace_id")
        .agg(
            *exprs(
                "min(task_id) AS task_id",
                "min_by(dispatched_at, task_id) AS dispatched_at",
            )
        )
    )
    return runs.join(first_tasks, "trace_id", "left").selectExpr(
        "trace_id",
        "task_id",
        "* EXCEPT (trace_id, task_id, dispatched_at)",
        f"{seconds_between('dispatched_at', 'first_call_at')} AS wait_seconds",
    )


def model_comparison(calls: DataFrame, limits: StepLimits) -> DataFrame:
    """Compute the override rate, verdict parse rate and average latency per model."""
    steps = (
        replay(calls, limits)
        .filter("call_id IS NOT NULL")
        .select("call_id", "rationale")
    )
    verdicts = with_verdict(
        calls, f"IF({IS_SYNTHESIS}, response, NULL)", "error_message"
    )
    model_stats = (
        verdicts.join(steps, "call_id", "left")
        .groupBy("model_name")
        .agg(
            *exprs(
                "count(*) AS call_count",
                "count(rationale) AS tool_steps",
                "avg(100 * int(rationale = 'override')) AS override_pct",
                f"count_if({IS_SYNTHESIS}) AS synthesis_calls",
                f"avg(100 * int(parsed)) FILTER (WHERE {IS_SYNTHESIS}) AS parsed_pct",
                "avg(latency_ms) FILTER (WHERE success) AS avg_latency_ms",
            )
        )
    )
    return model_stats.selectExpr(
        "*", f"coalesce(override_pct > {OVERRIDE_WARNING_PCT}, false) AS struggling"
    )


def latency_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate p50/p95/p99 latency of successful calls by model and kind via mergeable sketches."""
    quantiles = (
        f"approx_percentile(latency_ms, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        calls.filter("success AND latency_ms IS NOT NULL AND call_type IS NOT NULL")
        .groupBy(
            *exprs(
                "model_name", f"IF({IS_DECISION}, 'decision', 'synthesis') AS call_kind"
            )
        )
        .agg(
            *exprs(
                "count(*) AS call_count",
                "max(latency_ms) AS max_ms",
                f"{quantiles} AS q",
            )
        )
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_ms", "q[1] AS p95_ms", "q[2] AS p99_ms"
        )
    )


def summarize_backlog(feed: DataFrame, tasks: DataFrame, now: datetime) -> DataFrame:
    """Count the feed's anomalies and repeated tasks by stage, from waiting to reported."""
    task_counts = tasks.groupBy("anomaly_id").agg(
        *exprs("count(*) AS tasks", "count(trace_id) AS started")
    )
    stage = """CASE
        WHEN investigated THEN 'reported'
        WHEN started > 0 THEN 'started'
        WHEN tasks > 0 THEN 'queued'
        ELSE 'waiting'
    END AS stage"""
    return (
        feed.join(task_counts, "anomaly_id", "left")
        .groupBy(*exprs("anomaly_type", "severity_score", stage))
        .agg(
            *exprs(
                "count(*) AS anomaly_count",
                "coalesce(sum(tasks), 0) AS task_count",
                "coalesce(sum(tasks - 1), 0) AS repeat_tasks",
                "min(bar_time) AS oldest_bar_time",
                f"avg({seconds_between('bar_time', timestamp_literal(now))}) / 60 AS avg_age_minutes",
            )
        )
    )


def tool_usage(reports: DataFrame) -> DataFrame:
    """Summarize tool transitions per anomaly type, with overrides, failures and durations."""
    steps = """inline(transform(react_steps, (s, i) -> struct(
        IF(i = 0, 'START', get(react_steps, i - 1).tool) AS previous_tool,
        s.tool AS tool, s.rationale AS rationale, s.success AS success, s.duration_ms AS ms)))"""
    return (
        reports.selectExpr("anomaly_type", steps)
        .groupBy("anomaly_type", "previous_tool", "tool")
        .agg(
            *exprs(
                "count(*) AS step_count",
                "count_if(rationale = 'override') AS override_count",
                "count_if(NOT success) AS failed_count",
                "avg(ms) AS avg_duration_ms",
                "max(ms) AS max_duration_ms",
            )
        )
        .selectExpr(
            "*",
            """step_count / sum(step_count) OVER (PARTITION BY anomaly_type, previous_tool)
                AS choice_share""",
        )
    )


def severity_rule_agreement(reports: DataFrame) -> DataFrame:
    """Compare the model's severity with the rule-based severity of each report's findings."""
    rule_severity = severity_rule(
        json_number(json_member("findings.sec_filings", "total_filings")),
        json_boolean(json_member("findings.sector_peers", "is_sector_wide_event")),
    )
    return (
        with_stored_findings(reports)
        .selectExpr(
            f"{rule_severity} AS rule_severity",
            "coalesce(severity, 'NONE') AS model_severity",
        )
        .groupBy("rule_severity", "model_severity")
        .agg(*exprs("count(*) AS report_count"))
        .selectExpr(
            "*",
            "rule_severity = model_severity AS agrees",
            "report_count / sum(report_count) OVER (PARTITION BY rule_severity) AS share_of_rule",
        )
    )
