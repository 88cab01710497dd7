"""Named queries that run multi-job pipelines over a data directory and return the stored results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import (
    DEFAULT_LIMITS,
    DEFAULT_RULES,
    SNAPSHOT_TIME,
    TOPIC_END_TIME,
    DetectionConfig,
    StepLimits,
)
from tapelens.detection.queries import REFRESH_INTERVAL, volume_baseline
from tapelens.functions.clock import timestamp_literal
from tapelens.ingest.silver import load_bars
from tapelens.investigation.inference import DEFAULT_INFERENCE, InferenceConfig
from tapelens.investigation.queries import seed_lake
from tapelens.investigation.reports import load_reports
from tapelens.investigation.worker import REPORT_OVERVIEW_COLUMNS
from tapelens.plans import chains, live, monitor, refresh
from tapelens.session import run_concurrently
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import Lake
from tapelens.sources.topics import FolderTopic, input_topic
from tapelens.streaming.runner import StreamRun

__all__ = [
    "gold_changes",
    "gold_refresh",
    "investigate_live",
    "monitor_cycles",
    "polls_to_alerts",
    "quotes_to_feed",
]

DETECTION_AT_TOPIC_END = DetectionConfig(now=TOPIC_END_TIME)
LAST_FOUR_CYCLES = monitor.CycleConfig(
    SNAPSHOT_TIME - 3 * REFRESH_INTERVAL, SNAPSHOT_TIME
)


def gold_refresh(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Rebuild and write all six Gold tables, and return a summary of the written tables."""
    lake = Lake.scratch(spark, "gold_refresh")
    silver = read_input(spark, data_dir, "silver_bars")
    refresh.refresh_gold(
        lake, silver, read_input(spark, data_dir, "investigation_reports"), rules
    )
    return refresh.describe_gold(lake)


def gold_changes(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Incrementally refresh Gold from five minutes ago, and return the rescored symbols and hours.

    The first refresh of each day is a full recompute and returns no rows.
    """
    lake = Lake.scratch(spark, "gold_changes")
    load_bars(lake, read_input(spark, data_dir, "silver_bars"))
    refresh.refresh_lake(
        lake, replace(rules, now=rules.now - REFRESH_INTERVAL), replay=True
    )
    refresh.refresh_lake(lake, rules)
    return refresh.describe_rescored(lake, rules.now)


def quotes_to_feed(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DETECTION_AT_TOPIC_END
) -> DataFrame:
    """Process the raw messages through Bronze, Silver and Gold, and return the refreshed feed."""
    lake = Lake.scratch(spark, "quotes_to_feed")
    run_concurrently(
        spark,
        lambda: load_bars(lake, read_input(spark, data_dir, "silver_bars")),
        lambda: load_reports(
            lake, read_input(spark, data_dir, "investigation_reports")
        ),
    )
    chains.catch_up(input_topic(data_dir), lake, lake.path("checkpoints"), rules)
    return chains.feed_with_origin(lake).drop(
        "context", "investigated_at", "detected_at"
    )


def polls_to_alerts(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Publish and consume the polls cycle by cycle, and return the live bars with their alerts."""
    lake = Lake.scratch(spark, "polls_to_alerts")
    return live.polls_to_alerts(
        read_input(spark, data_dir, "quote_polls"),
        read_input(spark, data_dir, "watchlist"),
        volume_baseline(spark, data_dir, rules),
        FolderTopic(lake.path("topic")),
        lake,
        StreamRun(lake.path("checkpoints"), drain=True),
        rules,
    )


def monitor_cycles(
    spark: SparkSession,
    data_dir: str,
    cycles: monitor.CycleConfig = LAST_FOUR_CYCLES,
    rules: DetectionConfig = DEFAULT_RULES,
) -> DataFrame:
    """Run the monitoring cycles (refresh, dispatch, report) and return the anomalies each dispatched."""
    lake = Lake.scratch(spark, "monitor_cycles")
    reports = read_input(spark, data_dir, "investigation_reports")
    run_concurrently(
        spark,
        lambda: load_bars(lake, read_input(spark, data_dir, "silver_bars")),
        lambda: load_reports(
            lake, reports.filter(f"investigated_at < {timestamp_literal(cycles.first)}")
        ),
    )
    return monitor.run_cycles(lake, data_dir, cycles, rules)


def investigate_live(
    spark: SparkSession,
    data_dir: str,
    inference: InferenceConfig = DEFAULT_INFERENCE,
    rules: DetectionConfig = DEFAULT_RULES,
    limits: StepLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Investigate each task whose anomaly is in the feed, using a live LLM instead of recorded calls."""
    lake = Lake.scratch(spark, "investigate_live")
    tasks = read_input(spark, data_dir, "investigation_tasks")
    evidence = seed_lake(lake, data_dir, rules)
    reports = chains.investigate_live(lake, tasks, evidence, inference, rules, limits)
    return reports.selectExpr(*REPORT_OVERVIEW_COLUMNS)
