"""Classify a symbol's volume anomaly as isolated or sector-wide.

Peer counts are sector totals minus the symbol's own contribution. This avoids a self-join, so a
sector of any size needs only one row per member.
"""

from pyspark.sql import DataFrame

from tapelens.config import UNKNOWN_SECTOR
from tapelens.evidence.findings import Evidence
from tapelens.functions import exprs
from tapelens.operators.joins import lookup_join
from tapelens.operators.sequences import with_lags, with_running_totals
from tapelens.session import stored

# Minimum number of anomalous peers for an event to count as sector-wide.
MIN_SECTOR_WIDE_PEERS = 2

_IS_SECTOR_WIDE = f"IF(peers > 0, anomalous_peers >= {MIN_SECTOR_WIDE_PEERS}, NULL)"

_FINDING_EXPRS = (
    f"coalesce(listed_sector, '{UNKNOWN_SECTOR}') AS sector",
    "coalesce(peers, 0) AS peers_checked",
    "coalesce(scored_peers, 0) AS peers_with_data",
    "coalesce(anomalous_peers, 0) AS anomalous_peers_count",
    f"{_IS_SECTOR_WIDE} AS is_sector_wide_event",
    f"""CASE {_IS_SECTOR_WIDE}
        WHEN true THEN 'SECTOR-WIDE: multiple peers anomalous'
        WHEN false THEN 'ISOLATED: peers appear normal'
    END AS assessment""",
    "IF(peers > 0, NULL, concat('No peers found for ', symbol)) AS error",
)


def sector_members(watchlist: DataFrame, volume_states: DataFrame) -> DataFrame:
    """Return each watchlist symbol with its sector and latest volume state, if any."""
    return watchlist.join(volume_states, "symbol", "left")


def anomalous_symbols(members: DataFrame) -> DataFrame:
    """Return the currently anomalous symbols. Filter by sector to list a symbol's peers."""
    return members.filter("is_anomaly").selectExpr(
        "sector", "symbol", "bar_time", "volume_zscore", "anomaly_severity"
    )


def sector_peers(members: DataFrame) -> Evidence:
    """Build evidence from the latest volume state of each symbol's peers in ``sector_members``.

    The finding identifies the sector's set of anomalous symbols by a hash of its members.
    """
    flags_df = members.selectExpr(
        "symbol",
        "sector",
        "int(is_anomaly IS NOT NULL) AS scored",
        "int(is_anomaly IS TRUE) AS anomalous",
    )
    sector_totals_df = flags_df.groupBy("sector").agg(
        *exprs(
            "count(*) AS members",
            "sum(scored) AS all_scored",
            "sum(anomalous) AS all_anomalous",
            "hex(bit_xor(xxhash64(symbol)) FILTER (WHERE anomalous = 1)) AS peer_set",
        )
    )
    joined_df = lookup_join(flags_df, sector_totals_df, ["sector"])
    facts_df = joined_df.selectExpr(
        "symbol",
        "sector AS listed_sector",
        "members - 1 AS peers",
        "all_scored - scored AS scored_peers",
        "all_anomalous - anomalous AS anomalous_peers",
        "peer_set",
    )
    peer_sets_df = joined_df.filter("anomalous = 1").select(
        "sector", "peer_set", "symbol"
    )
    return Evidence(
        "sector_peers", facts_df, _FINDING_EXPRS, ("peer_set",), peer_sets_df
    )


def count_symbols_by_sector(watchlist: DataFrame) -> DataFrame:
    return watchlist.groupBy("sector").agg(*exprs("count(*) AS sector_symbols"))


def peers_at_anomaly_time(
    anomalies: DataFrame, scored_bars: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Classify each watchlist symbol's anomaly using its peers' state as of the anomaly time.

    Each scored bar becomes a delta to its sector's counts. The deltas are summed per minute into
    running totals, so a sector's timeline has one row per minute regardless of its size.

    Args:
        scored_bars: Output of ``volume_anomalies``, which includes the bar of every anomaly.
    """
    flags_df = scored_bars.selectExpr(
        "symbol", "bar_time", "int(is_anomaly) AS anomalous"
    )
    lagged_df = with_lags(
        flags_df, "symbol", "bar_time", "anomalous", {"was_anomalous": 1}
    )
    changes_df = stored(
        lookup_join(lagged_df, watchlist, ["symbol"], "inner"), "state-changes"
    )
    minute_deltas_df = changes_df.groupBy("sector", "bar_time").agg(
        *exprs(
            "count_if(was_anomalous IS NULL) AS newly_scored",
            "sum(anomalous - coalesce(was_anomalous, 0)) AS newly_anomalous",
        )
    )
    running_total_cols = {
        "all_scored": "newly_scored",
        "all_anomalous": "newly_anomalous",
    }
    timeline_df = with_running_totals(
        minute_deltas_df, "bar_time", running_total_cols, ["sector"]
    )
    timeline_df = lookup_join(
        timeline_df, count_symbols_by_sector(watchlist), ["sector"]
    )
    anomaly_keys_df = anomalies.selectExpr(
        "anomaly_id", "symbol", "bar_time", "anomaly_type"
    )
    anomaly_states_df = anomaly_keys_df.join(changes_df, ["symbol", "bar_time"])
    return lookup_join(
        anomaly_states_df, timeline_df, ["sector", "bar_time"]
    ).selectExpr(
        "anomaly_id",
        "symbol",
        "sector",
        "bar_time",
        "anomaly_type",
        "sector_symbols - 1 AS peers_checked",
        "all_scored - 1 AS peers_with_data",
        "all_anomalous - anomalous AS anomalous_peers_count",
        f"all_anomalous - anomalous >= {MIN_SECTOR_WIDE_PEERS} AS is_sector_wide_event",
    )
