"""Sensitivity analysis for the anomaly feed: threshold sweeps and changes between refreshes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tapelens.detection.feed import PRICE_MOVE, VOLUME_SPIKE
from tapelens.detection.price import is_move
from tapelens.detection.volume import is_spike
from tapelens.functions import exprs
from tapelens.functions.numbers import decimal_literal

VOLUME_THRESHOLD_CANDIDATES = (1.5, 2, 2.5, 3, 4)
PRICE_THRESHOLD_CANDIDATES = (1, 2, 3, 5)


def threshold_sweep(
    volume_scores: DataFrame,
    price_scores: DataFrame,
    volume_thresholds: Sequence[float] = VOLUME_THRESHOLD_CANDIDATES,
    price_thresholds: Sequence[float] = PRICE_THRESHOLD_CANDIDATES,
) -> DataFrame:
    """Count the bars and symbols each candidate threshold would flag, in one pass per detector."""
    volume_df = _sweep_thresholds(
        volume_scores, VOLUME_SPIKE, is_spike, volume_thresholds
    )
    price_df = _sweep_thresholds(price_scores, PRICE_MOVE, is_move, price_thresholds)
    return volume_df.unionByName(price_df).selectExpr(
        "*", "try_divide(100 * bars_flagged, bars_tested) AS flagged_pct"
    )


def _sweep_thresholds(
    df: DataFrame,
    anomaly_type: str,
    predicate: Callable[[float], str],
    thresholds: Sequence[float],
) -> DataFrame:
    count_exprs = [
        f"count_if({predicate(value)}) AS hits_{i}"
        for i, value in enumerate(thresholds)
    ]
    summary_structs = [
        f"""struct(
            CAST({decimal_literal(value)} AS DECIMAL(3, 1)) AS threshold,
            coalesce(sum(bars), 0) AS bars_tested,
            coalesce(sum(hits_{i}), 0) AS bars_flagged,
            count_if(hits_{i} > 0) AS symbols_flagged)"""
        for i, value in enumerate(thresholds)
    ]
    return (
        df.groupBy("symbol")
        .agg(*exprs("count(*) AS bars", *count_exprs))
        .selectExpr(f"array({', '.join(summary_structs)}) AS lines")
        .selectExpr(f"'{anomaly_type}' AS anomaly_type", "inline(lines)")
    )


def feed_changes(old_feed: DataFrame, new_feed: DataFrame) -> DataFrame:
    """Return the anomalies added, removed or rescored between two feed snapshots."""
    join_keys = ["anomaly_id", "symbol", "bar_time", "anomaly_type"]

    def select_scores(feed: DataFrame, prefix: str) -> DataFrame:
        return feed.selectExpr(
            *join_keys,
            f"anomaly_score AS {prefix}_score",
            f"severity_score AS {prefix}_severity",
        )

    joined_df = select_scores(old_feed, "old").join(
        select_scores(new_feed, "new"), join_keys, "full"
    )
    return joined_df.filter("old_score IS DISTINCT FROM new_score").selectExpr(
        *join_keys,
        """CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
            ELSE 'rescored' END AS change_type""",
        "old_score",
        "new_score",
        "old_severity",
        "new_severity",
    )
