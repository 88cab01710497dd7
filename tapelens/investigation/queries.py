"""Named queries over the tasks, model calls and reports in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelens.config import (
    DEFAULT_LIMITS,
    DEFAULT_RULES,
    SNAPSHOT_TIME,
    DetectionConfig,
    StepLimits,
)
from tapelens.detection import queries as gold
from tapelens.detection.feed import anomaly_feed
from tapelens.evidence.findings import Evidence
from tapelens.evidence.queries import load_anomalies_and_evidence
from tapelens.functions.json import as_json
from tapelens.investigation import (
    analytics,
    cases,
    decisions,
    dispatch,
    grounds,
    prompts,
    reports,
    traces,
    verdicts,
    worker,
)
from tapelens.investigation.changes import stream_report_upserts
from tapelens.investigation.inference import (
    DEFAULT_INFERENCE,
    InferenceConfig,
    rerun_prompts,
)
from tapelens.session import run_concurrently
from tapelens.sources.inputs import input_path, read_input
from tapelens.sources.lake import Lake
from tapelens.streaming.runner import StreamRun

__all__ = [
    "anomaly_detail",
    "decision_normalise",
    "decision_prompts",
    "decision_replay",
    "dispatch_cycle",
    "findings_digest",
    "investigate_anomalies",
    "investigation_backlog",
    "investigation_steps",
    "latency_quantiles",
    "mark_investigated",
    "model_comparison",
    "model_inference",
    "report_changes",
    "report_filings",
    "report_parse",
    "report_peers",
    "report_upsert",
    "run_costs",
    "severity_rule_agreement",
    "synthesis_prompts",
    "tool_usage",
    "trace_append",
]


def _load_recorded_cases(
    spark: SparkSession, data_dir: str, rules: DetectionConfig, limits: StepLimits
) -> DataFrame:
    return cases.build_recorded_cases(
        read_input(spark, data_dir, "investigation_tasks"),
        *load_anomalies_and_evidence(spark, data_dir, rules),
        read_input(spark, data_dir, "model_calls"),
        limits,
    )


def seed_lake(lake: Lake, data_dir: str, rules: DetectionConfig) -> list[Evidence]:
    """Seed a lake with the input reports and current feed, and return the evidence for a worker."""
    prior_reports = read_input(lake.spark, data_dir, "investigation_reports")

    def store_feed() -> list[Evidence]:
        anomalies, evidence = load_anomalies_and_evidence(lake.spark, data_dir, rules)
        lake.feed().replace(anomaly_feed(anomalies, prior_reports, rules.now))
        return evidence

    return run_concurrently(
        lake.spark, store_feed, lambda: reports.load_reports(lake, prior_reports)
    )[0]


def dispatch_cycle(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionConfig = DEFAULT_RULES,
    limit: int = dispatch.DISPATCH_LIMIT,
) -> DataFrame:
    """Dispatch the most urgent open anomalies to their priority queues, and return them."""
    feed = gold.anomaly_feed(spark, data_dir, rules)
    return dispatch.dispatch(
        Lake.scratch(spark, "dispatch_cycle"), feed, rules.now, limit
    )


def anomaly_detail(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Join each task to its anomaly, showing which tasks have no match."""
    tasks = read_input(spark, data_dir, "investigation_tasks")
    anomalies = gold.get_current_anomalies(spark, data_dir, rules)
    return cases.join_task_details(tasks, anomalies).drop("trace_id")


def decision_normalise(
    spark: SparkSession, data_dir: str, limits: StepLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Normalise each raw model decision to a valid action, with the reason for any override."""
    return decisions.normalise_decisions(
        read_input(spark, data_dir, "model_calls"), limits
    )


def decision_replay(
    spark: SparkSession, data_dir: str, limits: StepLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Replay the steps of each recorded run, allowing each tool at most once."""
    return decisions.replay(read_input(spark, data_dir, "model_calls"), limits)


def investigation_steps(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionConfig = DEFAULT_RULES,
    limits: StepLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """List each started task's tool calls, with a one-line result per call."""
    return cases.list_tool_calls(_load_recorded_cases(spark, data_dir, rules, limits))


def decision_prompts(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionConfig = DEFAULT_RULES,
    limits: StepLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build each decision prompt from the evidence collected so far and the unused tools."""
    return prompts.decision_prompts(
        _load_recorded_cases(spark, data_dir, rules, limits), limits
    )


def synthesis_prompts(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionConfig = DEFAULT_RULES,
    limits: StepLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build each started task's synthesis prompt, noting any skipped or failed tools."""
    return prompts.synthesis_prompts(
        _load_recorded_cases(spark, data_dir, rules, limits)
    )


def findings_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored report's findings as the evidence lines used in prompts."""
    return prompts.findings_digest(read_input(spark, data_dir, "investigation_reports"))


def report_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the verdict from each synthesis reply, with defaults and a fallback for failures."""
    return verdicts.parse_syntheses(read_input(spark, data_dir, "model_calls"))


def investigate_anomalies(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionConfig = DEFAULT_RULES,
    limits: StepLimits = DEFAULT_LIMITS,
    lake: Lake | None = None,
) -> DataFrame:
    """Assemble and save a report for every started task, from its recorded calls."""
    lake = lake or Lake.scratch(spark, "investigate_anomalies")
    completed_reports = worker.process_tasks(
        lake,
        read_input(spark, data_dir, "investigation_tasks"),
        read_input(spark, data_dir, "model_calls"),
        seed_lake(lake, data_dir, rules),
        rules.now,
        limits,
    )
    return completed_reports.selectExpr(*worker.REPORT_OVERVIEW_COLUMNS)


def report_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker, and list the supporting filings for each report it saved."""
    lake = Lake.scratch(spark, "report_filings")
    investigate_anomalies(spark, data_dir, lake=lake)
    return grounds.report_filings(lake)


def report_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker, and list the peers that were anomalous when each report was created."""
    lake = Lake.scratch(spark, "report_peers")
    investigate_anomalies(spark, data_dir, lake=lake)
    return grounds.report_peers(lake)


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending saves into a copy of the reports table, and return the table."""
    lake = Lake.scratch(spark, "report_upsert")
    reports.load_reports(lake, read_input(spark, data_dir, "investigation_reports"))
    reports.save_reports(lake, read_input(spark, data_dir, "report_saves"))
    merged = lake.reports().read().selectExpr(*reports.REPORT_COLUMNS)
    return merged.withColumn("react_steps", F.expr(as_json("react_steps")))


def report_changes(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Stream the saves into a copy of the reports table, and return what each save replaced."""
    lake = Lake.scratch(spark, "report_changes")
    reports.load_reports(lake, read_input(spark, data_dir, "investigation_reports"))
    run = StreamRun(lake.path("checkpoints"), batch_size=batch_size)
    return stream_report_upserts(input_path(data_dir, "report_saves"), lake, run)


def mark_investigated(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Store the feed, mark anomalies with a pending save as investigated, and return the table."""
    lake = Lake.scratch(spark, "mark_investigated")
    lake.feed().replace(gold.anomaly_feed(spark, data_dir, rules))
    reports.mark_investigated(lake, read_input(spark, data_dir, "report_saves"))
    return lake.current_feed().selectExpr(
        "anomaly_id",
        "symbol",
        "bar_time",
        "anomaly_type",
        "severity_score",
        "investigated",
        "investigated_at",
        "marked",
    )


def trace_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the model calls to a new trace table, and return the table."""
    table = Lake.scratch(spark, "trace_append").traces()
    traces.append_traces(table, read_input(spark, data_dir, "model_calls"))
    leading_cols = ("call_id", "called_at", "call_date")
    return table.read().selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )


def model_inference(
    spark: SparkSession,
    data_dir: str,
    inference: InferenceConfig = DEFAULT_INFERENCE,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Send every logged prompt to a model, recording the reply, tokens, latency and any error."""
    return rerun_prompts(read_input(spark, data_dir, "model_calls"), inference, now)


def run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures, tokens, model time and queue time per run."""
    tasks = read_input(spark, data_dir, "investigation_tasks")
    return analytics.run_costs(read_input(spark, data_dir, "model_calls"), tasks)


def model_comparison(
    spark: SparkSession, data_dir: str, limits: StepLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare language models by overridden decisions, parseable verdicts and speed."""
    return analytics.model_comparison(
        read_input(spark, data_dir, "model_calls"), limits
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per model and call kind."""
    return analytics.latency_quantiles(read_input(spark, data_dir, "model_calls"))


def investigation_backlog(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Summarize the investigation status of the feed's anomalies, and count repeat dispatches."""
    tasks = read_input(spark, data_dir, "investigation_tasks")
    return analytics.summarize_backlog(
        gold.anomaly_feed(spark, data_dir, rules), tasks, rules.now
    )


def tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tool transitions, how often calls were forced or failed, and their duration."""
    return analytics.tool_usage(read_input(spark, data_dir, "investigation_reports"))


def severity_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the model's severity matches the rule in its prompt."""
    return analytics.severity_rule_agreement(
        read_input(spark, data_dir, "investigation_reports")
    )
