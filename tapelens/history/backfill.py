"""Backfill volume and price anomalies, using only the data up to the end of each day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.config import DetectionConfig
from tapelens.detection.baseline import (
    MERGED_VOLUME_MOMENTS,
    VOLUME_MOMENTS,
    baseline_from_moments,
)
from tapelens.detection.feed import union_flagged_anomalies
from tapelens.detection.price import CLOSE_LAGS, MOVE_BARS, score_price_moves
from tapelens.detection.volume import score_volume
from tapelens.functions import exprs
from tapelens.functions.clock import start_of_day, utc_date, utc_hour
from tapelens.operators.ranking import top_n_per_group
from tapelens.operators.sequences import with_lags
from tapelens.sources.table import Table

HISTORY_COLUMNS = (
    "anomaly_id",
    "symbol",
    "sector",
    "bar_time",
    "anomaly_date",
    "anomaly_type",
    "anomaly_score",
    "severity_score",
    "severity_label",
)


def detect_historical_anomalies(
    bars: DataFrame,
    rules: DetectionConfig,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return anomalies from ``start_date`` to ``end_date`` inclusive, with each bar's close price.

    Dates and hours are derived from ``bar_time``, so bars with invalid calendar columns are
    included. Later bars never change the result for an earlier date.
    """
    calendar_columns = {
        "bar_date": F.expr(utc_date("bar_time")),
        "bar_hour": F.expr(utc_hour("bar_time")),
    }
    bars = bars.withColumns(calendar_columns)
    if end_date:
        bars = bars.filter(f"bar_time < {start_of_day(end_date + timedelta(1))}")
    anomalies = union_flagged_anomalies(
        _compute_volume_scores(bars, rules, start_date),
        _compute_price_moves(bars, rules, start_date),
    )
    if start_date:
        anomalies = anomalies.filter(f"bar_time >= {start_of_day(start_date)}")
    with_date = anomalies.selectExpr("*", f"{utc_date('bar_time')} AS anomaly_date")
    return with_date.selectExpr(*HISTORY_COLUMNS, "close_price")


def _compute_volume_scores(
    bars: DataFrame, rules: DetectionConfig, start_date: date | None
) -> DataFrame:
    """Score volume against a rolling baseline, windowed over daily aggregates instead of bars."""
    if start_date:
        bars = bars.filter(
            f"bar_time >= {start_of_day(start_date - timedelta(rules.baseline_days))}"
        )
    keys = ["symbol", "bar_hour", "bar_date"]
    window_spec = f"""(PARTITION BY symbol, bar_hour ORDER BY bar_date
        RANGE BETWEEN {rules.baseline_days} PRECEDING AND CURRENT ROW)"""
    rolling_moments = (
        bars.groupBy(*keys)
        .agg(*exprs(*VOLUME_MOMENTS))
        .selectExpr(
            *keys,
            *(
                f"{agg_expr} OVER {window_spec} AS {name}"
                for name, agg_expr in MERGED_VOLUME_MOMENTS.items()
            ),
        )
    )
    scored = score_volume(
        bars, baseline_from_moments(rolling_moments, keys), keys, rules.volume_threshold
    )
    return scored.withColumnRenamed("volume", "current_volume")


def _compute_price_moves(
    bars: DataFrame, rules: DetectionConfig, start_date: date | None
) -> DataFrame:
    """Score price moves, shuffling only five lookback bars per symbol before ``start_date``."""
    if start_date:
        earlier_bars = bars.filter(f"bar_time < {start_of_day(start_date)}")
        lookback_bars = top_n_per_group(
            earlier_bars, ["symbol"], [F.desc("bar_time")], MOVE_BARS
        )
        bars = bars.filter(f"bar_time >= {start_of_day(start_date)}").union(
            lookback_bars.drop("list_rank")
        )
    lagged = with_lags(bars, "symbol", "bar_time", "close_price", CLOSE_LAGS)
    return score_price_moves(lagged, rules.price_threshold)


def backfill(
    history: Table,
    bars: DataFrame,
    rules: DetectionConfig,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Overwrite only the anomaly partitions from ``start_date`` to ``end_date`` inclusive.

    Partitions in the range that no longer have anomalies are cleared.
    """
    anomalies = detect_historical_anomalies(bars, rules, start_date, end_date).drop(
        "close_price"
    )
    history.replace(anomalies, history.partitions_between(start_date, end_date))
