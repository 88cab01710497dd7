"""Idempotent writes that modify only the affected partitions.

Keyed writes require incoming rows to be unique by key, and each key to belong to one partition.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame

from tapelens.session import cached
from tapelens.sources.table import Partition, Table


def insert_if_absent(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not yet in the table, leaving existing rows unchanged."""
    if not table.exists:
        table.append(df)
        return
    with cached(df):
        # Semi-join first to avoid shuffling the existing rows when the batch is small.
        existing = table.read(table.partitions_of(df)).join(df, list(keys), "left_semi")
        table.append(df.join(existing, list(keys), "left_anti"))


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert rows, replacing any existing row with the same key."""
    if not table.exists:
        table.append(df)
        return
    with cached(df):
        affected_partitions = table.partitions_of(df)
        unchanged = (
            table.read(affected_partitions)
            .join(df, list(keys), "left_anti")
            .select(*df.columns)
        )
        table.replace(unchanged.unionByName(df), affected_partitions)


def upsert_by_min_rank(
    table: Table, df: DataFrame, keys: Sequence[str], rank_col: str
) -> None:
    """Upsert rows, keeping the one with the lowest ``rank_col`` per key regardless of arrival order.

    New keys are appended. A partition is rewritten only if one of its existing rows is replaced.
    """
    keys = list(keys)
    with cached(df):
        existing = table.read(table.partitions_of(df)).join(df, keys, "left_semi")
        joined = df.join(
            existing.selectExpr(*keys, f"{rank_col} AS _stored"), keys, "left"
        )
        with cached(
            joined.filter(f"_stored IS NULL OR {rank_col} < _stored")
        ) as upserts:
            updated_partitions = table.partitions_of(
                upserts.filter("_stored IS NOT NULL")
            )
            unchanged = (
                table.read(updated_partitions)
                .join(upserts, keys, "left_anti")
                .select(*df.columns)
            )
            table.replace(
                unchanged.unionByName(upserts.drop("_stored")), updated_partitions
            )


def digest(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()[:32]


def partition_digests(
    tables: Iterable[Table], levels: int | None = None
) -> dict[Partition, str]:
    """Return a digest per partition that changes whenever the partition's rows change.

    If ``levels`` is set, partitions are grouped by their first ``levels`` partition columns.
    """
    folders = defaultdict(list)
    for table in tables:
        for partition, names in table.folders_by_partition().items():
            folders[partition[:levels]] += names
    return {partition: digest(*sorted(names)) for partition, names in folders.items()}


def serialize_sources(sources: Mapping[Partition, str]) -> dict[str, str]:
    """Convert per-partition source digests to the format stored in table metadata."""
    return {"/".join(partition): source for partition, source in sources.items()}


def find_stale_partitions(
    table: Table, sources: Mapping[Partition, str]
) -> set[Partition]:
    """Return the partitions in ``sources`` whose recorded source digest differs or is missing."""
    recorded = table.sources
    return {
        partition
        for partition, source in sources.items()
        if recorded.get("/".join(partition)) != source
    }


def refresh_stale_partitions(
    table: Table,
    sources: Mapping[Partition, str],
    build_partitions: Callable[[set[Partition]], DataFrame],
) -> set[Partition]:
    """Overwrite the partitions that were not derived from exactly these sources, and return them."""
    stale = find_stale_partitions(table, sources) | (table.partitions - set(sources))
    if stale or not table.exists:
        table.replace(
            build_partitions(stale), stale, sources=serialize_sources(sources)
        )
    return stale
