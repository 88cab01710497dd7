"""Group the feed's anomalies into incidents, each of which needs only one investigation.

Two anomalies are linked if they share a symbol and are at most five minutes apart, or share a
sector and occur in the same minute. An incident is a connected component of these links.

All anomalies in the same sector and minute are linked, so they collapse into a single node. This
leaves a graph of minutes, with an edge wherever a symbol was flagged in two nearby minutes. It has
at most 1,440 nodes with six edges each per sector and day, regardless of the number of symbols.
Components are computed per day, and only those that include the minutes before midnight are then
merged across days. Two passes are therefore enough, regardless of path length.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import DAY
from tapelens.history.patterns import EPISODE_GAP_SECONDS
from tapelens.operators.joins import lookup_join
from tapelens.operators.sequences import with_lags
from tapelens.session import checkpoint_to_shared_dir

_DAY_MICROS = DAY * 1_000_000
_GAP_MICROS = EPISODE_GAP_SECONDS * 1_000_000
_COMPONENT_SCHEMA = "circle STRING, node BIGINT, component BIGINT"


def group_into_incidents(anomalies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each anomaly with the ID, size, symbol count and time range of its incident."""
    anomaly_nodes = checkpoint_to_shared_dir(
        anomalies.select("anomaly_id", "symbol", "bar_time")
        .join(watchlist, "symbol", "left")
        .selectExpr(
            "* EXCEPT (sector)",
            "coalesce(concat('sector ', sector), concat('unlisted ', symbol)) AS circle",
            "unix_micros(bar_time) AS node",
        )
    )
    flagged_bars = anomaly_nodes.drop("anomaly_id").distinct()
    is_within_gap = f"node - previous <= {_GAP_MICROS}"
    components = _find_connected_components(
        with_lags(flagged_bars, "symbol", "bar_time", "node", {"previous": 1})
        .selectExpr(
            "circle", "node", f"IF({is_within_gap}, previous, node) AS neighbour"
        )
        .distinct()
    )
    labelled = lookup_join(anomaly_nodes, components, ["circle", "node"])
    incident_stats = labelled.groupBy("circle", "component").agg(
        *exprs(
            "min(anomaly_id) AS incident_id",
            "count(*) AS incident_size",
            "count(DISTINCT symbol) AS incident_symbols",
            "min(bar_time) AS incident_start",
            "max(bar_time) AS incident_end",
        )
    )
    enriched = lookup_join(labelled, incident_stats, ["circle", "component"])
    return enriched.selectExpr(
        "anomaly_id", "* EXCEPT (anomaly_id, circle, node, component)"
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with their ``component`` per ``circle``; edges go back at most one episode gap."""
    time_of_day = f"pmod(node, {_DAY_MICROS})"
    edges_by_day = edges.selectExpr("*", f"node - {time_of_day} AS day").groupBy(
        "circle", "day"
    )
    daily_components = checkpoint_to_shared_dir(
        edges_by_day.applyInArrow(_label_components, _COMPONENT_SCHEMA)
    )
    # A node just before midnight may be labelled by both days, which links their components.
    boundary_nodes = daily_components.filter(
        f"{time_of_day} >= {_DAY_MICROS - _GAP_MICROS}"
    )
    boundary_edges = boundary_nodes.withColumnRenamed("component", "neighbour").groupBy(
        "circle"
    )
    merged_components = boundary_edges.applyInArrow(
        _label_components, _COMPONENT_SCHEMA
    ).toDF("circle", "component", "whole")
    relabelled = lookup_join(
        daily_components, merged_components, ["circle", "component"]
    ).selectExpr("circle", "node", "coalesce(whole, component) AS component")
    return checkpoint_to_shared_dir(relabelled.distinct())


def _label_components(edges: pa.Table) -> pa.Table:
    """Run union-find on one ``circle``, labelling each node with its component's smallest node."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in zip(
        edges["node"].to_pylist(), edges["neighbour"].to_pylist(), strict=True
    ):
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    nodes = list(parent)
    return pa.table(
        {
            "circle": pa.repeat(edges["circle"][0], len(nodes)),
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array([find_root(node) for node in nodes], pa.int64()),
        }
    )
