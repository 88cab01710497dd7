"""Named queries for listings and metrics over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import DEFAULT_RULES, SNAPSHOT_TIME, DetectionConfig
from tapelens.detection.queries import anomaly_feed
from tapelens.investigation.inference import DEFAULT_INFERENCE, InferenceConfig
from tapelens.serving import ask, listings, tiles
from tapelens.sources.inputs import read_input

__all__ = [
    "anomaly_listing",
    "ask_answer",
    "ask_context",
    "data_health_tiles",
    "feed_panel",
    "latest_reports",
    "loop_health_tiles",
    "model_health_tiles",
    "recent_calls",
    "report_stats",
    "reports_by_severity",
    "reports_by_symbol",
    "severity_breakdown",
]

DEFAULT_QUESTION = "Which anomalies need attention first, and why?"


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "investigation_reports")


def latest_reports(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the latest reports, with long text fields truncated."""
    return listings.latest_reports(_read_reports(spark, data_dir), limit)


def reports_by_severity(
    spark: SparkSession, data_dir: str, severity: str | None = None, limit: int = 20
) -> DataFrame:
    """Return the latest reports for each severity and across all severities."""
    return listings.reports_by_severity(_read_reports(spark, data_dir), severity, limit)


def reports_by_symbol(
    spark: SparkSession, data_dir: str, symbol: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the latest reports for each symbol."""
    return listings.reports_by_symbol(_read_reports(spark, data_dir), symbol, limit)


def anomaly_listing(
    spark: SparkSession,
    data_dir: str,
    investigated: bool | None = None,
    limit: int = 20,
    rules: DetectionConfig = DEFAULT_RULES,
) -> DataFrame:
    """Return the most urgent anomalies per investigation status."""
    return listings.anomaly_listing(
        anomaly_feed(spark, data_dir, rules), investigated, limit
    )


def feed_panel(
    spark: SparkSession,
    data_dir: str,
    limit: int = 15,
    rules: DetectionConfig = DEFAULT_RULES,
) -> DataFrame:
    """Return the most urgent anomalies, regardless of investigation status."""
    return listings.feed_panel(anomaly_feed(spark, data_dir, rules), limit)


def recent_calls(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most recent language model calls."""
    return listings.recent_calls(read_input(spark, data_dir, "model_calls"), limit)


def report_stats(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return daily report counts by severity, with average durations."""
    return tiles.daily_report_stats(_read_reports(spark, data_dir), now)


def severity_breakdown(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count today's reports by severity."""
    return tiles.severity_breakdown(_read_reports(spark, data_dir), now)


def data_health_tiles(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the last quote time and counts of recent bars, today's reports and pending anomalies."""
    return tiles.data_health(
        read_input(spark, data_dir, "silver_bars"),
        _read_reports(spark, data_dir),
        anomaly_feed(spark, data_dir, rules),
        rules.now,
    )


def model_health_tiles(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the model's average latency and success rate over the last 24 hours."""
    return tiles.model_health(read_input(spark, data_dir, "model_calls"), now)


def loop_health_tiles(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the average step count and decision override rate over the last 24 hours."""
    return tiles.loop_health(_read_reports(spark, data_dir), now)


def ask_context(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    limit: int = ask.MAX_CONTEXT_REPORTS,
) -> DataFrame:
    """Build the question-answering context from today's most important reports."""
    return ask.build_question_context(_read_reports(spark, data_dir), now, limit)


def ask_answer(
    spark: SparkSession,
    data_dir: str,
    question: str = DEFAULT_QUESTION,
    inference: InferenceConfig = DEFAULT_INFERENCE,
    now: datetime = SNAPSHOT_TIME,
    limit: int = ask.MAX_CONTEXT_REPORTS,
) -> DataFrame:
    """Return the model's answer to a question about today's reports, with the source symbols."""
    return ask.answer(ask_context(spark, data_dir, now, limit), question, inference)
