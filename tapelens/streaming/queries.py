"""Named queries that run a streaming job to completion on a data folder and return its output."""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import DEFAULT_RULES, DetectionConfig
from tapelens.detection.queries import volume_baseline
from tapelens.sources.inputs import stream_input
from tapelens.sources.lake import Lake
from tapelens.sources.topics import input_topic
from tapelens.streaming import alerts, bars, corrections, outcomes, quotes, rates
from tapelens.streaming.runner import StreamRun
from tapelens.streaming.windows import run_window_job

__all__ = [
    "late_quote_corrections",
    "stream_closed_bars",
    "stream_dispatch_rate",
    "stream_late_quotes",
    "stream_latest_quote",
    "stream_price_moves",
    "stream_progress_log",
    "stream_publish_rate",
    "stream_quote_dedup",
    "stream_quote_sessions",
    "stream_task_outcomes",
    "stream_volume_alerts",
]


def _create_drain_run(spark: SparkSession, name: str) -> tuple[Lake, StreamRun]:
    lake = Lake.scratch(spark, name)
    return lake, StreamRun(lake.path("checkpoints"), drain=True)


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live quotes, deduplicated to one per poll."""
    lake, run = _create_drain_run(spark, "stream_quote_dedup")
    return quotes.keep_unique_quotes(input_topic(data_dir), lake, run)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol, with a staleness flag."""
    lake, run = _create_drain_run(spark, "stream_latest_quote")
    return quotes.with_staleness(
        quotes.keep_latest_quotes(input_topic(data_dir), lake, run)
    )


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quote sessions, separated by inactivity gaps in the feed."""
    lake, run = _create_drain_run(spark, "stream_quote_sessions")
    return quotes.keep_quote_sessions(input_topic(data_dir), lake, run)


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute bars as emitted after a one-minute grace period.

    Duplicate and late quotes are excluded.
    """
    lake, run = _create_drain_run(spark, "stream_closed_bars")
    return bars.keep_closed_bars(input_topic(data_dir), lake, run)


def stream_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late quotes excluded by ``stream_closed_bars``, with their arrival delays."""
    lake, run = _create_drain_run(spark, "stream_late_quotes")
    bars.keep_closed_bars(input_topic(data_dir), lake, run)
    return lake.late_quotes().read().drop("trade_date")


def stream_progress_log(
    spark: SparkSession, data_dir: str, batches: int = 10
) -> DataFrame:
    """Build live bars from the topic in equal-sized batches and return the progress log."""
    (lake, run), topic = _create_drain_run(spark, "stream_progress_log"), input_topic(
        data_dir
    )
    batch_size = max(1, ceil(topic.read(spark).count() / batches))
    bars.keep_closed_bars(topic, lake, replace(run, batch_size=batch_size))
    return lake.progress_log().read().drop("straggler_count", "received_date")


def stream_price_moves(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return an alert for each live bar whose five-bar price change breaches the threshold."""
    lake, run = _create_drain_run(spark, "stream_price_moves")
    return alerts.run_price_alerts(input_topic(data_dir), lake, run, rules)


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return an alert for each live bar with a volume spike relative to the stored baseline."""
    lake, run = _create_drain_run(spark, "stream_volume_alerts")
    baseline = volume_baseline(spark, data_dir, rules)
    return alerts.run_volume_alerts(input_topic(data_dir), baseline, lake, run, rules)


def late_quote_corrections(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the bars and alerts that change when late quotes are merged into the live results."""
    lake, run = _create_drain_run(spark, "late_quote_corrections")
    job = alerts.build_alerting_job(
        volume_baseline(spark, data_dir, rules), lake, run, rules
    )
    run_window_job(job, input_topic(data_dir), lake, run)
    corrections.merge_late_quotes(lake, rules)
    return corrections.get_corrections(lake)


def stream_publish_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of quote messages and active keys per minute."""
    lake, run = _create_drain_run(spark, "stream_publish_rate")
    return rates.count_messages(input_topic(data_dir), lake, run)


def stream_dispatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks per minute by severity, over a five-minute sliding window."""
    lake, run = _create_drain_run(spark, "stream_dispatch_rate")
    return rates.run_dispatch_rate(
        stream_input(spark, data_dir, "investigation_tasks"), lake, run
    )


def stream_task_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task with its matching report, if one was saved within the time limit."""
    lake, run = _create_drain_run(spark, "stream_task_outcomes")
    tasks = stream_input(spark, data_dir, "investigation_tasks")
    saves = stream_input(spark, data_dir, "report_saves")
    return outcomes.run_task_outcomes(tasks, saves, lake, run)
