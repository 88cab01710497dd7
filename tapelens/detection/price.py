"""Flag bars whose close price changed by more than a threshold over five bars."""

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig
from tapelens.functions.clock import timestamp_literal
from tapelens.functions.numbers import decimal_literal, percent_change, round_half_up
from tapelens.operators.sequences import with_lags

# A move is measured in bars, not minutes, so it may span a trading halt or an overnight gap.
MOVE_BARS = 5
CLOSE_LAGS = {"close_5min_ago": MOVE_BARS, "close_1min_ago": 1}

EXTREME_MOVE_PCT = 5
HIGH_MOVE_PCT = 3

MOVE_SEVERITY = f"""CASE
    WHEN abs(price_change_5min_pct) > {EXTREME_MOVE_PCT} THEN 'extreme'
    WHEN abs(price_change_5min_pct) > {HIGH_MOVE_PCT} THEN 'high'
    ELSE 'medium'
END"""

MOVE_DIRECTION = """CASE
    WHEN current_price > close_5min_ago THEN 'up'
    WHEN current_price < close_5min_ago THEN 'down'
    ELSE 'flat'
END"""


def is_move(
    threshold: float, before: str = "close_5min_ago", after: str = "current_price"
) -> str:
    """Build the SQL predicate for a price move, cross-multiplying to avoid rounding."""
    return f"({before} > 0 AND abs({after} - {before}) * 100 > {decimal_literal(threshold)} * {before})"


def price_change_pct(before: str, after: str = "current_price") -> str:
    """Build SQL for the percent change to three decimals, or 0 unless ``before`` is positive."""
    return f"IF({before} > 0, {round_half_up(percent_change(before, after), 3)}, 0)"


def score_price_moves(bars: DataFrame, threshold: float) -> DataFrame:
    """Score bars that have the ``CLOSE_LAGS`` columns, excluding each symbol's first five bars."""
    comparable_bars = bars.filter("close_5min_ago IS NOT NULL")
    return comparable_bars.withColumnRenamed("close_price", "current_price").selectExpr(
        "symbol",
        "sector",
        "bar_time",
        "bar_date",
        "bar_hour",
        "current_price",
        "close_5min_ago",
        "volume",
        f"{price_change_pct('close_5min_ago')} AS price_change_5min_pct",
        f"{price_change_pct('close_1min_ago')} AS price_change_1min_pct",
        f"{is_move(threshold)} AS is_anomaly",
        f"{MOVE_DIRECTION} AS move_direction",
    )


def price_anomalies(bars: DataFrame, rules: DetectionConfig) -> DataFrame:
    """Score recent bars against earlier bars in the lookback, returning flagged and unflagged rows.

    Windows are partitioned by symbol and day, so each has at most 1,440 bars for any lookback.
    """
    recent_bars = bars.filter(f"bar_time >= {timestamp_literal(rules.tested_from)}")
    lagged_bars = with_lags(
        recent_bars, "symbol", "bar_time", "close_price", CLOSE_LAGS
    )
    return score_price_moves(lagged_bars, rules.price_threshold)
