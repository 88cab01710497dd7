"""Combine volume and price anomalies into a single feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelens.config import DetectionConfig
from tapelens.detection.baseline import (
    filter_baseline_bars,
    baseline_from_daily_moments,
    daily_moments,
    volume_baseline,
)
from tapelens.detection.price import MOVE_SEVERITY, price_anomalies
from tapelens.detection.volume import volume_anomalies
from tapelens.functions.clock import timestamp_literal, format_utc
from tapelens.functions.json import as_json
from tapelens.session import stored

VOLUME_SPIKE = "volume_spike"
PRICE_MOVE = "price_move"

SEVERITY_SCORE = (
    "CASE severity_label WHEN 'extreme' THEN 3 WHEN 'high' THEN 2 ELSE 1 END"
)
SEVERITY_LABEL = (
    "CASE severity_score WHEN 3 THEN 'extreme' WHEN 2 THEN 'high' ELSE 'medium' END"
)

# The id is derived only from the bar key and anomaly type, so it is stable across refreshes.
ANOMALY_ID = f"md5(concat(symbol, '|', {format_utc('bar_time')}, '+00|', anomaly_type))"

_VOLUME_CONTEXT = """struct(volume_zscore, volume_ratio, current_volume, avg_volume_20d,
    close_price AS close, price_change_pct)"""
_PRICE_CONTEXT = """struct(price_change_5min_pct, price_change_1min_pct, current_price,
    move_direction, volume)"""


def urgency_order() -> list[Column]:
    """Return the sort columns that order anomalies by priority, highest first."""
    return [F.desc("severity_score"), F.desc("anomaly_score"), F.asc("anomaly_id")]


def union_flagged_anomalies(
    volume_scores: DataFrame, price_scores: DataFrame
) -> DataFrame:
    """Union the flagged rows from both detectors, adding id, score, severity and JSON context."""
    bar_cols = ("symbol", "sector", "bar_time")
    spikes = volume_scores.filter("is_anomaly").selectExpr(
        *bar_cols,
        f"'{VOLUME_SPIKE}' AS anomaly_type",
        "volume_zscore AS anomaly_score",
        "anomaly_severity AS severity_label",
        f"{as_json(_VOLUME_CONTEXT)} AS context",
        "close_price",
    )
    moves = price_scores.filter("is_anomaly").selectExpr(
        *bar_cols,
        f"'{PRICE_MOVE}' AS anomaly_type",
        "abs(price_change_5min_pct) AS anomaly_score",
        f"{MOVE_SEVERITY} AS severity_label",
        f"{as_json(_PRICE_CONTEXT)} AS context",
        "current_price AS close_price",
    )
    return spikes.unionByName(moves).selectExpr(
        f"{ANOMALY_ID} AS anomaly_id",
        *bar_cols,
        "anomaly_type",
        "anomaly_score",
        f"{SEVERITY_SCORE} AS severity_score",
        "severity_label",
        "context",
        "close_price",
    )


def detect_anomalies(bars: DataFrame, rules: DetectionConfig) -> DataFrame:
    """Run both detectors over Gold bars and return the flagged anomalies."""
    volume_scores = volume_anomalies(bars, volume_baseline(bars, rules), rules)
    return union_flagged_anomalies(volume_scores, price_anomalies(bars, rules))


def detect_from_scored_bars(
    scored_bars: DataFrame, rules: DetectionConfig
) -> DataFrame:
    """Compute the same result as ``detect_anomalies`` from precomputed ``volume_anomalies``.

    ``scored_bars`` must include every bar's close price.
    """
    bars = scored_bars.withColumnRenamed("current_volume", "volume")
    return union_flagged_anomalies(scored_bars, price_anomalies(bars, rules))


def detect_previous_and_current(
    bars: DataFrame, previous: DetectionConfig, current: DetectionConfig
) -> tuple[DataFrame, DataFrame]:
    """Detect anomalies in the bars before ``previous.now`` and in all bars, using two scans."""
    bars = bars.selectExpr(
        "*", f"bar_time < {timestamp_literal(previous.now)} AS known_then"
    )
    recent_bars = stored(
        bars.filter(f"bar_time >= {timestamp_literal(previous.tested_from)}"),
        "recent-bars",
    )
    moments = stored(
        daily_moments(filter_baseline_bars(bars, previous), "known_then"),
        "daily-moments",
    )

    def run_detectors(rules: DetectionConfig, predicate: str) -> DataFrame:
        visible_bars = recent_bars.filter(predicate)
        baseline = baseline_from_daily_moments(moments.filter(predicate), rules)
        return union_flagged_anomalies(
            volume_anomalies(visible_bars, baseline, rules),
            price_anomalies(visible_bars, rules),
        )

    return run_detectors(previous, "known_then"), run_detectors(current, "true")


def anomaly_feed(anomalies: DataFrame, reports: DataFrame, now: datetime) -> DataFrame:
    """Add investigation status to each anomaly. Investigated anomalies remain in the feed."""
    investigation_times = reports.selectExpr("anomaly_id", "investigated_at")
    return anomalies.join(investigation_times, "anomaly_id", "left").selectExpr(
        "* EXCEPT (close_price, investigated_at)",
        "investigated_at IS NOT NULL AS investigated",
        "investigated_at",
        f"{timestamp_literal(now)} AS detected_at",
    )
