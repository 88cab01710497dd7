"""Analyze historical anomalies: episodes, sector-wide events and forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapelens.detection.feed import PRICE_MOVE, VOLUME_SPIKE
from tapelens.evidence.peers import MIN_SECTOR_WIDE_PEERS, count_symbols_by_sector
from tapelens.functions import exprs
from tapelens.functions.clock import MINUTE, add_seconds, utc_date
from tapelens.functions.numbers import percent_change
from tapelens.operators.joins import lookup_join, with_next_event
from tapelens.operators.sequences import sessionize

# Maximum gap between a symbol's consecutive anomalies within one episode.
EPISODE_GAP_SECONDS = 5 * MINUTE

RETURN_HORIZONS = (5, 15, 60)


def group_into_episodes(anomalies: DataFrame) -> DataFrame:
    """Sessionize each symbol's anomalies into episodes, since one price jump flags five bars."""
    anomaly_metrics = anomalies.selectExpr(
        "symbol",
        "bar_time",
        f"bigint(anomaly_type = '{VOLUME_SPIKE}') AS volume_spikes",
        f"bigint(anomaly_type = '{PRICE_MOVE}') AS price_moves",
        "struct(-severity_score AS severity, -anomaly_score AS score, anomaly_id) AS peak",
    )
    aggregations = {"volume_spikes": "sum", "price_moves": "sum", "peak": "min"}
    return sessionize(
        anomaly_metrics, "symbol", "bar_time", EPISODE_GAP_SECONDS, aggregations
    ).selectExpr(
        "symbol",
        "spell_start AS episode_start",
        "spell_end AS episode_end",
        "volume_spikes",
        "price_moves",
        "volume_spikes > 0 AND price_moves > 0 AS has_both",
        "peak.anomaly_id AS peak_anomaly_id",
        "-peak.severity AS peak_severity",
    )


def sector_wide_events(anomalies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find minutes where a watchlist symbol and at least two peers had the same anomaly type."""
    events = (
        lookup_join(anomalies.drop("sector"), watchlist, ["symbol"], "inner")
        .groupBy("sector", "bar_time", "anomaly_type")
        .agg(
            *exprs(
                "count(*) AS flagged_symbols",
                "max(anomaly_score) AS max_score",
                "min(struct(-anomaly_score, symbol)).symbol AS lead_symbol",
            )
        )
        .filter(f"flagged_symbols > {MIN_SECTOR_WIDE_PEERS}")
    )
    return lookup_join(
        events, count_symbols_by_sector(watchlist), ["sector"]
    ).selectExpr(
        "sector",
        "bar_time",
        "anomaly_type",
        "flagged_symbols",
        "sector_symbols",
        "flagged_symbols / sector_symbols AS breadth",
        "max_score",
        "lead_symbol",
    )


def compute_forward_returns(
    anomalies: DataFrame, bars: DataFrame, horizons: Sequence[int] = RETURN_HORIZONS
) -> DataFrame:
    """Compute each anomaly's return to the first same-day bar after each horizon (in minutes)."""
    anomaly_horizons = anomalies.selectExpr(
        "symbol",
        "anomaly_date",
        "bar_time",
        "anomaly_type",
        f"explode(array({', '.join(map(str, horizons))})) AS horizon_minutes",
        "severity_score",
        "close_price",
    )
    valid_prices = bars.filter("close_price > 0").selectExpr(
        "symbol", f"{utc_date('bar_time')} AS anomaly_date", "bar_time", "close_price"
    )
    horizon_time = add_seconds("bar_time", f"horizon_minutes * {MINUTE}")
    pct_change = percent_change("close_price", "next_event.close_price")
    return with_next_event(
        anomaly_horizons,
        valid_prices,
        ["symbol", "anomaly_date"],
        horizon_time,
        "bar_time",
    ).selectExpr(
        "symbol",
        "bar_time",
        "anomaly_type",
        "horizon_minutes",
        "severity_score",
        "next_event.bar_time AS later_bar_time",
        f"IF(close_price > 0, double({pct_change}), NULL) AS return_pct",
    )
