"""Baseline volume statistics per symbol and hour of day."""

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig
from tapelens.functions import exprs
from tapelens.functions.numbers import (
    mean,
    moment_aggregates,
    round_half_up,
    sample_stddev,
)

# Minimum sample size for a meaningful baseline.
MIN_SAMPLE_BARS = 5

# Partial aggregates over bars, which can be merged with MERGED_VOLUME_MOMENTS.
VOLUME_MOMENTS = (
    *moment_aggregates("volume"),
    "min(volume) AS lowest",
    "max(volume) AS highest",
)

MERGED_VOLUME_MOMENTS = {
    "n": "sum(n)",
    "total": "sum(total)",
    "upper_squares": "sum(upper_squares)",
    "lower_squares": "sum(lower_squares)",
    "lowest": "min(lowest)",
    "highest": "max(highest)",
}


def filter_baseline_bars(bars: DataFrame, rules: DetectionConfig) -> DataFrame:
    """Filter bars to the baseline period, including today."""
    return bars.filter(f"bar_date >= DATE '{rules.baseline_from}'")


def baseline_from_moments(
    moments: DataFrame, keys: list[str], *extra_cols: str
) -> DataFrame:
    """Compute baseline statistics from ``VOLUME_MOMENTS`` for groups with enough samples."""
    return moments.filter(f"n >= {MIN_SAMPLE_BARS}").selectExpr(
        *keys,
        "n AS sample_bars",
        f"{round_half_up(mean(), 2)} AS avg_volume_20d",
        f"{round_half_up(sample_stddev(), 2)} AS stddev_volume_20d",
        "lowest AS min_volume_20d",
        "highest AS max_volume_20d",
        *extra_cols,
    )


def volume_baseline(bars: DataFrame, rules: DetectionConfig) -> DataFrame:
    """Compute volume mean, stddev, min and max per symbol and hour over the baseline period."""
    keys = ["symbol", "bar_hour"]
    agg_exprs = exprs(*VOLUME_MOMENTS, "max(bar_date) AS baseline_through")
    moments = filter_baseline_bars(bars, rules).groupBy(*keys).agg(*agg_exprs)
    return baseline_from_moments(moments, keys, "baseline_through")


def daily_moments(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``VOLUME_MOMENTS`` by ``extra_keys``, symbol, date and hour."""
    return bars.groupBy(*extra_keys, "symbol", "bar_date", "bar_hour").agg(
        *exprs(*VOLUME_MOMENTS)
    )


def baseline_from_daily_moments(
    daily_aggregates: DataFrame, rules: DetectionConfig
) -> DataFrame:
    """Compute the same result as ``volume_baseline`` from pre-aggregated ``daily_moments``."""
    keys = ["symbol", "bar_hour"]
    merge_exprs = (f"{expr} AS {name}" for name, expr in MERGED_VOLUME_MOMENTS.items())
    agg_exprs = exprs(*merge_exprs, "max(bar_date) AS baseline_through")
    moments = (
        filter_baseline_bars(daily_aggregates, rules).groupBy(*keys).agg(*agg_exprs)
    )
    return baseline_from_moments(moments, keys, "baseline_through")
