"""Named queries that build the Gold tables from the Silver bars in a data directory."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import DEFAULT_RULES, DetectionConfig
from tapelens.detection import bars, baseline, feed, price, sectors, tuning, volume
from tapelens.session import stored
from tapelens.sources.inputs import read_input

__all__ = [
    "anomaly_feed",
    "feed_changes",
    "gold_bars",
    "latest_volume_state",
    "price_anomalies",
    "sector_summary",
    "threshold_sweep",
    "volume_anomalies",
    "volume_baseline",
]

REFRESH_INTERVAL = timedelta(minutes=5)


def gold_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded bars enriched with price change, dollar volume and range."""
    return bars.gold_bars(read_input(spark, data_dir, "silver_bars"))


def volume_baseline(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute the baseline volume per symbol and hour of day."""
    return baseline.volume_baseline(gold_bars(spark, data_dir), rules)


def volume_anomalies(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Score recent bars against the hourly volume baseline."""
    bars_df = gold_bars(spark, data_dir)
    return volume.volume_anomalies(
        bars_df, baseline.volume_baseline(bars_df, rules), rules
    )


def scored_bars(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Materialize ``volume_anomalies`` so downstream queries avoid rescanning Silver."""
    return stored(volume_anomalies(spark, data_dir, rules), "scored-bars")


def latest_volume_state(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the latest scored bar for each symbol."""
    bars_df = gold_bars(spark, data_dir)
    return volume.latest_volume_state(
        bars_df, baseline.volume_baseline(bars_df, rules), rules
    )


def price_anomalies(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Compare each recent bar with the close five bars earlier."""
    return price.price_anomalies(gold_bars(spark, data_dir), rules)


def sector_summary(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each symbol's latest bar from the last 30 minutes by sector."""
    return sectors.sector_summary(gold_bars(spark, data_dir), rules.now)


def get_current_anomalies(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the anomaly feed rows without their investigation status."""
    return feed.detect_anomalies(gold_bars(spark, data_dir), rules)


def anomaly_feed(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return all current volume and price anomalies with severity and investigation status."""
    reports_df = read_input(spark, data_dir, "investigation_reports")
    return feed.anomaly_feed(
        get_current_anomalies(spark, data_dir, rules), reports_df, rules.now
    )


def feed_changes(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the anomalies added, removed or rescored by the latest five-minute refresh."""
    bars_df = gold_bars(spark, data_dir)
    previous_rules = replace(rules, now=rules.now - REFRESH_INTERVAL)
    return tuning.feed_changes(
        *feed.detect_previous_and_current(bars_df, previous_rules, rules)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Count the bars and symbols that each candidate threshold would flag."""
    return tuning.threshold_sweep(
        volume_anomalies(spark, data_dir, rules),
        price_anomalies(spark, data_dir, rules),
    )
