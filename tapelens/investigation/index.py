"""Look up stored reports by anomaly ID without a full table scan.

Reports are partitioned by date, and saving a report again can move it to another partition. A
narrow index maps each anomaly to its report's partition. The index files have Bloom filters, so a
lookup of a few anomalies skips nearly all of the index.

The index also records a digest of each partition it covers. A partition written without updating
the index, or by a job that stopped before indexing, is scanned until the next write indexes it.
"""

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.text import quoted_list
from tapelens.operators.merge import (
    serialize_sources,
    partition_digests,
    find_stale_partitions,
)
from tapelens.sources.lake import Lake
from tapelens.sources.table import Partition

# Maximum number of IDs pushed down as literals. More would match most Bloom filters anyway.
MOST_LITERAL_IDS = 1000

# Each write adds a folder to the index, which is compacted once it has this many.
_MOST_FOLDERS = 32


class AnomalyIdSet:
    """The ``anomaly_id`` values of a DataFrame, used to filter other tables."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows.select("anomaly_id").dropna()
        self._first = [
            anomaly_id
            for [anomaly_id] in self._rows.limit(MOST_LITERAL_IDS + 1).collect()
        ]

    def among(self, rows: DataFrame) -> DataFrame:
        if len(self._first) > MOST_LITERAL_IDS:
            return rows.join(self._rows, "anomaly_id", "left_semi")
        id_literals = quoted_list(sorted(set(self._first)))
        return rows.filter(f"anomaly_id IN ({id_literals})" if self._first else "false")


class ReportIndex:
    """A snapshot of a lake's ``reports`` table and its index, taken at construction."""

    def __init__(self, lake: Lake) -> None:
        # Open the index first so that its snapshot is never newer than the reports.
        self._entries = lake.report_index()
        self.reports = lake.reports()
        self._unindexed = find_stale_partitions(
            self._entries, partition_digests([self.reports])
        )

    def dates_of(self, anomaly_ids: AnomalyIdSet) -> set[Partition]:
        """Return the date partitions that may contain reports for the given anomalies."""
        if self._unindexed >= self.reports.partitions:
            return self.reports.partitions
        entries = _get_latest_entries(anomaly_ids.among(self._entries.read()))
        return self.reports.partitions_named_in(entries) | self._unindexed

    def find(self, anomaly_ids: AnomalyIdSet) -> DataFrame:
        """Return the stored report, if any, for each of the given anomalies."""
        return anomaly_ids.among(self.reports.read(self.dates_of(anomaly_ids))).drop(
            "report_date"
        )

    def take_in(self, saved_reports: DataFrame, partitions: set[Partition]) -> None:
        """Index ``saved_reports``, which must be the only changes made to ``partitions``."""
        date_expr = f"{self.reports.partition_by['report_date']} AS report_date"
        updates = saved_reports.selectExpr("anomaly_id", date_expr)
        updates = updates.union(
            self.reports.read(self._unindexed).select(updates.columns)
        )
        digests = partition_digests([self.reports])
        indexed_digests = {
            p: digests[p] for p in (partitions | self._unindexed) & digests.keys()
        }
        sources = self._entries.sources | serialize_sources(indexed_digests)
        entries = updates.selectExpr("*", f"{self.reports.version}L AS version")
        if len(self._entries.folders()) < _MOST_FOLDERS:
            self._entries.replace(entries, (), sources=sources)
        else:
            compacted = _get_latest_entries(
                self._entries.read().union(entries)
            ).repartitionByRange("anomaly_id")
            self._entries.replace(compacted, rebalance=False, sources=sources)
        self._unindexed = set()


def find_reports(lake: Lake, *anomaly_ids: str) -> DataFrame:
    """Return the stored reports for the given anomaly IDs."""
    ids_expr = f"explode(CAST(array({quoted_list(anomaly_ids)}) AS ARRAY<STRING>))"
    return ReportIndex(lake).find(
        AnomalyIdSet(lake.spark.sql(f"SELECT {ids_expr} AS anomaly_id"))
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    aggregations = exprs(
        "max_by(report_date, version) AS report_date", "max(version) AS version"
    )
    return entries.groupBy("anomaly_id").agg(*aggregations)
