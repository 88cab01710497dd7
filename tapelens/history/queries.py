"""Named queries over the full Silver history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import DEFAULT_RULES, DetectionConfig
from tapelens.detection.queries import get_current_anomalies, gold_bars
from tapelens.history import backfill, incidents, incremental, patterns, robust
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import Lake

__all__ = [
    "anomaly_backfill",
    "anomaly_episodes",
    "anomaly_incidents",
    "baseline_incremental",
    "clipped_baseline",
    "post_anomaly_returns",
    "sector_wide_events",
    "volume_quantiles",
]


def anomaly_backfill(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Backfill anomalies for all historical dates and return the resulting table."""
    history = Lake.scratch(spark, "anomaly_backfill").anomaly_history()
    backfill.backfill(history, gold_bars(spark, data_dir), rules)
    return history.read()


def anomaly_episodes(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Group each symbol's consecutive historical anomalies into episodes."""
    return patterns.group_into_episodes(
        backfill.detect_historical_anomalies(gold_bars(spark, data_dir), rules)
    )


def sector_wide_events(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return historical minutes in which at least three symbols in a sector were anomalous."""
    anomalies = backfill.detect_historical_anomalies(gold_bars(spark, data_dir), rules)
    return patterns.sector_wide_events(
        anomalies, read_input(spark, data_dir, "watchlist")
    )


def post_anomaly_returns(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute the 5-, 15- and 60-minute forward returns for each historical anomaly."""
    bars = gold_bars(spark, data_dir)
    return patterns.compute_forward_returns(
        backfill.detect_historical_anomalies(bars, rules), bars
    )


def anomaly_incidents(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Group current anomalies into incidents by time proximity and across sector peers."""
    watchlist = read_input(spark, data_dir, "watchlist")
    return incidents.group_into_incidents(
        get_current_anomalies(spark, data_dir, rules), watchlist
    )


def baseline_incremental(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Apply every daily load of bars and return the volume baseline as of each load."""
    lake = Lake.scratch(spark, "baseline_incremental")
    incremental.apply_loads(lake, gold_bars(spark, data_dir), rules)
    return lake.baselines().read()


def volume_quantiles(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return volume percentiles per symbol and hour."""
    return robust.volume_quantiles(gold_bars(spark, data_dir), rules)


def clipped_baseline(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the volume baseline with high outliers removed by sigma clipping."""
    return robust.clipped_baseline(gold_bars(spark, data_dir), rules)
