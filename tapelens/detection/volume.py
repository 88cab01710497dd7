"""Flag bars whose volume is far above the baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig
from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal
from tapelens.functions.numbers import decimal_literal, round_half_up
from tapelens.operators.joins import lookup_join

EXTREME_ZSCORE = 4


def is_spike(threshold: float) -> str:
    """Build the volume spike predicate. It uses the rounded z-score to match what users see."""
    return f"volume_zscore > {decimal_literal(threshold)}"


def score_volume(
    bars: DataFrame, baseline: DataFrame, join_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Add the baseline, z-score, volume ratio, anomaly flag and severity to each bar.

    The z-score is 0 if the baseline is missing or has a standard deviation of zero.
    """
    baseline_stats_df = baseline.selectExpr(
        *join_keys,
        "avg_volume_20d",
        "stddev_volume_20d",
        "CAST(avg_volume_20d AS DECIMAL(21, 2)) AS _mean",
        "CAST(stddev_volume_20d AS DECIMAL(21, 2)) AS _spread",
    )
    scored_df = lookup_join(bars, baseline_stats_df, join_keys).selectExpr(
        "* EXCEPT (_mean, _spread)",
        f"IF(_spread > 0, {round_half_up('(volume - _mean) / _spread', 2)}, 0) AS volume_zscore",
        f"IF(_mean > 0, {round_half_up('volume / _mean', 2)}, 1) AS volume_ratio",
    )
    severity_expr = f"IF(volume_zscore > {EXTREME_ZSCORE}, 'extreme', 'high')"
    return scored_df.selectExpr(
        "*",
        f"{is_spike(threshold)} AS is_anomaly",
        f"IF({is_spike(threshold)}, {severity_expr}, 'normal') AS anomaly_severity",
    )


def volume_anomalies(
    bars: DataFrame, baseline: DataFrame, rules: DetectionConfig
) -> DataFrame:
    """Score recent bars against their symbol's hourly baseline, keeping unflagged bars too."""
    recent_df = bars.filter(f"bar_time >= {timestamp_literal(rules.tested_from)}")
    scored_df = score_volume(
        recent_df, baseline, ["symbol", "bar_hour"], rules.volume_threshold
    )
    return scored_df.selectExpr(
        "symbol",
        "sector",
        "bar_time",
        "bar_date",
        "bar_hour",
        "volume AS current_volume",
        "close_price",
        "price_change_pct",
        "avg_volume_20d",
        "stddev_volume_20d",
        "volume_zscore",
        "volume_ratio",
        "is_anomaly",
        "anomaly_severity",
    )


def latest_volume_state(
    bars: DataFrame, baseline: DataFrame, rules: DetectionConfig
) -> DataFrame:
    """Return the latest ``volume_anomalies`` row for each symbol, scoring only that bar."""
    bar_struct = "struct(bar_time, bar_hour, volume, close_price, price_change_pct)"
    latest_df = (
        bars.filter(f"bar_time >= {timestamp_literal(rules.tested_from)}")
        .groupBy("symbol")
        .agg(*exprs(f"max_by({bar_struct}, bar_time) AS bar"))
        .selectExpr("symbol", "bar.*")
    )
    scored_df = score_volume(
        latest_df, baseline, ["symbol", "bar_hour"], rules.volume_threshold
    )
    return scored_df.selectExpr(
        "symbol",
        "bar_time",
        "volume_zscore",
        "is_anomaly",
        "anomaly_severity",
        "close_price",
        "price_change_pct",
    )


def get_latest_volume_flags(scored_bars: DataFrame) -> DataFrame:
    """Return each symbol's latest anomaly flag from precomputed ``volume_anomalies`` rows."""
    return scored_bars.groupBy("symbol").agg(
        *exprs("max_by(is_anomaly, bar_time) AS is_anomaly")
    )
