"""Parquet tables with atomic writes.

Overwriting Parquet in place loses data if the job fails midway. Here every write is an
ordinary Spark write into a new folder, and is visible only once committed to a small manifest::

    reports/
        write=5f1c.../report_date=2025-03-12/part-....parquet
        write=9ab0.../report_date=2025-03-13/part-....parquet
        _manifests/0000000002.json
        _manifests/latest

No data is ever deleted, so concurrent readers are unaffected. ``Table.stale_paths`` tells a
retention job what it may remove.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from datetime import date
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapelens.functions.text import quoted_list
from tapelens.session import default_settings
from tapelens.sources.files import Folder
from tapelens.sources.small_files import list_files, read_files, write_files

# The values of a table's partition columns, as they are written in folder names.
Partition = tuple[str, ...]

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class Batch(NamedTuple):
    """Identifies a micro-batch of a stream, so that replays can be detected."""

    stream: str
    number: int


class ConcurrentWriteError(RuntimeError):
    """Another job changed the same partitions first. This write was not committed; retry the job."""


class Table:
    """A snapshot of a table taken at construction, plus this instance's own writes.

    Args:
        partition_by: Partition columns mapped to their SQL expressions. Partitions are the
            unit of replacement and are listed in the manifest, so they must be coarse: a date,
            optionally followed by an hour or a low-cardinality category.
        subfolders: Additional columns that split each partition into folders; fixed by the
            first write.
        sort_by: The sort order within a file, which lets readers skip row groups.
        schema: The schema enforced on every write. If omitted, it is taken from the first
            write, and the table cannot be read until then.
        parquet: Parquet writer options, such as Bloom filters or the page size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, str] | None = None,
        subfolders: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        schema: str | None = None,
        parquet: Mapping[str, object] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = dict(partition_by or {})
        self._sort_by = list(sort_by)
        self._declared_schema = schema
        self._parquet = dict(parquet or {})
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self._manifest = self._newest_manifest()
        self.folder_columns = self._manifest.get(
            "layout", [*self.partition_by, *subfolders]
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest["version"]

    @property
    def sources(self) -> dict[str, str]:
        """The table's lineage, from the most recent write that recorded it."""
        return self._manifest.get("sources", {})

    @property
    def partitions(self) -> set[Partition]:
        return {_parse_partition(folder) for folder in self._manifest["folders"]}

    @property
    def appended_partitions(self) -> set[Partition]:
        """The partitions that multiple writes have added to since they were last compacted."""
        overrides = self._manifest.get("overrides", {})
        write_counts = Counter(
            _parse_partition(f) for f in self._manifest["folders"] if f not in overrides
        )
        return {partition for partition, count in write_counts.items() if count > 1}

    @property
    def streams(self) -> set[str]:
        """The streams that have written to the table."""
        return set(self._manifest["batches"])

    @property
    def last_batches(self) -> set[Batch]:
        """The last committed batch of each of the ``streams``."""
        return {Batch(*entry) for entry in self._manifest["batches"].items()}

    def has_batch(self, batch: Batch) -> bool:
        return batch.number <= self._manifest["batches"].get(batch.stream, -1)

    def partitions_between(
        self, start_date: date | None, end_date: date | None
    ) -> set[Partition]:
        """Return the stored partitions in an inclusive date range; ``None`` means unbounded."""
        if start_date is None and end_date is None:
            return self.partitions
        low = str(start_date or date.min)
        high = str(end_date or date.max)
        return {
            values for values in self.partitions if values and low <= values[0] <= high
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        return self.partitions_named_in(self._with_partition_columns(df))

    def partitions_named_in(self, df: DataFrame) -> set[Partition]:
        """Return the distinct values in the partition columns of ``df``."""
        cast_exprs = [f"CAST({name} AS STRING)" for name in self.partition_by]
        return {tuple(row) for row in df.selectExpr(*cast_exprs).distinct().collect()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read all partitions, or the given ones, including the partition columns."""
        schema = self._schema()
        return self._live(partial(self._scan, "parquet", schema), partitions).drop(
            "write"
        )

    def sweep(
        self,
        partitions: Collection[Partition] | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table with ``transform`` applied, for jobs that scan very many subfolders.

        On a mounted disk, tasks list and open the subfolders, so the driver never holds the listing.
        ``transform`` may filter on the folder columns and add columns; pruned folders are not
        opened. No other filter is pushed down, and the planner cannot estimate the result's size.
        """
        if not self._disk_root:
            return transform(self.read(partitions))
        schema = self._schema().toNullable()
        files = transform(self._live(self._list, partitions).drop("write", "length"))
        data_schema = StructType(
            [field for field in schema if field.name not in self.folder_columns]
        )
        added_columns = files.drop("path", *self.folder_columns).columns
        return read_files(files, self._disk_root, data_schema).select(
            *schema.names, *added_columns
        )

    def files(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return one row per data file, with its folder columns and ``length``; no file is opened."""
        return self._live(self._list, partitions).drop("write", "path")

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        rebalance: bool = True,
        writers: int = 1,
    ) -> None:
        """Append rows, skipping the write if ``batch`` is already committed."""
        self.replace(df, (), batch, rebalance, writers=writers)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch: Batch | None = None,
        rebalance: bool = True,
        sources: Mapping[str, str] | None = None,
        writers: int = 1,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``.

        ``df`` may be derived from the table itself. With ``rebalance``, each folder's rows are
        shuffled into a few files, and a skewed folder is split across several tasks; disable it
        for data that is already partitioned. ``sources`` are recorded in the same commit.

        With multiple ``writers``, rows are instead range-partitioned evenly by the folder and sort
        columns. That evaluates ``df`` twice, so it should be cached.
        """
        if batch and self.has_batch(batch):
            return
        df = self._with_partition_columns(df)
        if self._declared_schema or (self.exists and partitions is not None):
            df = self._in_table_schema(df)
        if partitions is None:
            sources = sources or {}
        if writers > 1:
            df = df.repartitionByRange(writers, *self.folder_columns, *self._sort_by)
        elif rebalance:
            df = df.hint("rebalance", *self.folder_columns)
        new_folders = self._write(df)
        self._commit(new_folders, df.schema, partitions, batch, sources, {})

    def replace_folders(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite only the folders of ``partitions`` present in the pre-partitioned ``df``.

        The manifest does not list subfolders, as there may be very many. It records that the new
        write overrides the earlier ones wherever both have the same subfolder.
        """
        new_folders = self._write(self._in_table_schema(df))
        overrides = {}
        if len(self.folder_columns) > len(self.partition_by):
            new_by_partition = {
                _parse_partition(folder): [folder] for folder in new_folders
            }
            prev_overrides = self._manifest.get("overrides", {})
            for folder in self.folders(partitions):
                overrides[folder] = prev_overrides.get(
                    folder, []
                ) + new_by_partition.get(_parse_partition(folder), [])
            active_files = self._not_overridden(self._list(list(overrides)), overrides)
            segment_exprs = (
                f"concat('{name}=', {name})" for name in ("write", *self.partition_by)
            )
            active_folders = active_files.selectExpr(
                f"concat_ws('/', {', '.join(segment_exprs)})"
            ).distinct()
            overrides = {
                folder: overrides[folder] for [folder] in active_folders.collect()
            }
        self._commit(new_folders, self._schema(), partitions, None, None, overrides)

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the committed folders of the partitions. They change whenever the data does."""
        folders = self._manifest["folders"]
        return [
            f
            for f in folders
            if partitions is None or _parse_partition(f) in partitions
        ]

    def folders_by_partition(self) -> dict[Partition, list[str]]:
        sorted_folders = sorted(self.folders(), key=_parse_partition)
        return {
            partition: list(folders)
            for partition, folders in groupby(sorted_folders, _parse_partition)
        }

    def stale_paths(self) -> list[str]:
        """Return old manifests and replaced or orphaned folders, including in-progress writes."""
        active_folders = set(self._manifest["folders"])
        active_writes = {folder.split("/")[0] for folder in active_folders}
        folders = sorted(
            set(Folder(self.spark, self.path).glob("write=*")) - active_writes
        )
        folders += [
            f
            for write in sorted(active_writes)
            for f in self._folders_of(write)
            if f not in active_folders
        ]
        for folder, newer_folders in self._manifest.get("overrides", {}).items():
            overridden = self._subfolders([folder]) & self._subfolders(newer_folders)
            folders += [f"{folder}/{name}" for name in sorted(overridden)]
        current_manifest = _manifest_name(self.version)
        old_manifests = [
            f"_manifests/{name}"
            for name in self._manifests.glob("*.json")
            if name < current_manifest
        ]
        return [f"{self.path}/{name}" for name in folders + old_manifests]

    @cached_property
    def _disk_root(self) -> str | None:
        """The table's local path for tasks, if it has subfolders and is on a mounted disk."""
        if len(self.folder_columns) == len(self.partition_by):
            return None
        scheme, _, path = Folder(self.spark, self.path).location()
        return path if scheme == "file" else None

    def _newest_manifest(self) -> dict:
        version = self._recent_version()
        while self._manifests.has(_manifest_name(version + 1)):
            version += 1
        if not version:
            return {"version": 0, "folders": [], "batches": {}}
        return json.loads(self._manifests.read_text(_manifest_name(version)))

    def _recent_version(self) -> int:
        """Read the ``latest`` version hint, or list the manifests if it is missing or incomplete."""
        with suppress(Py4JJavaError, ValueError):
            if self._manifests.has("latest"):
                version = int(self._manifests.read_text("latest"))
                if self._manifests.has(_manifest_name(version)):
                    return version
        names = self._manifests.glob("*.json")
        return int(names[-1].removesuffix(".json")) if names else 0

    def _commit(
        self,
        new_folders: list[str],
        schema: StructType,
        partitions: Collection[Partition] | None,
        batch: Batch | None,
        sources: Mapping[str, str] | None,
        overrides: Mapping[str, list[str]],
    ) -> None:
        """Write the next manifest, retrying after concurrent commits that do not conflict."""
        snapshot_folders = set(self.folders(partitions))
        while True:
            folders = [
                f for f in self.folders() if f not in snapshot_folders or f in overrides
            ] + new_folders
            active_folders, prev_manifest = set(folders), self._manifest
            manifest = {
                "version": self.version + 1,
                "schema": schema.jsonValue(),
                "layout": self.folder_columns,
                "folders": folders,
                "overrides": {
                    folder: [f for f in newer_folders if f in active_folders]
                    for folder, newer_folders in (
                        prev_manifest.get("overrides", {}) | overrides
                    ).items()
                    if folder in active_folders
                },
                "batches": prev_manifest["batches"]
                | ({batch.stream: batch.number} if batch else {}),
                "sources": self.sources if sources is None else sources,
            }
            if self._manifests.create_text(
                _manifest_name(self.version + 1), json.dumps(manifest)
            ):
                self._manifest = manifest
                with suppress(Py4JJavaError):
                    self._manifests.write_bytes(
                        "latest", b"%d" % self.version, overwrite=True
                    )
                return
            self._manifest = self._newest_manifest()
            if set(self.folders(partitions)) != snapshot_folders or (
                batch and self.has_batch(batch)
            ):
                raise ConcurrentWriteError(f"{self.path} was changed by another job")

    def _subfolders(self, folders: list[str]) -> set[str]:
        pattern = "/".join(
            f"{name}=*" for name in self.folder_columns[len(self.partition_by) :]
        )
        listings = (
            Folder(self.spark, f"{self.path}/{folder}").glob(pattern)
            for folder in folders
        )
        return {name for listing in listings for name in listing}

    def _schema(self) -> StructType:
        if self.exists:
            return StructType.fromJson(self._manifest["schema"])
        if self._declared_schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._with_partition_columns(self._no_rows(self._declared_schema)).schema

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        null_struct = F.lit(None).cast(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return (
            self.spark.range(0)
            .select(null_struct.alias("row"))
            .select("row.*")
            .limit(0)
        )

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        if not self.partition_by:
            return df
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.partition_by.items()}
        )

    def _in_table_schema(self, df: DataFrame) -> DataFrame:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(df.dtypes) != expected_types:
            mismatches = sorted(set(df.dtypes) ^ set(expected_types.items()))
            raise ValueError(
                f"the rows do not have the schema of {self.path}: {mismatches}"
            )
        return df.selectExpr(*expected_types)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write={uuid.uuid4()}"
        if self._sort_by or self._disk_root:
            df = df.sortWithinPartitions(*self.folder_columns, *self._sort_by)
        if self._disk_root and not self._parquet:
            write_files(df, f"{self._disk_root}/{write_dir}", self.folder_columns)
        else:
            writer = df.write.options(**self._parquet).partitionBy(*self.folder_columns)
            writer.parquet(f"{self.path}/{write_dir}")
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        pattern = "/".join([write_dir, *(f"{name}=*" for name in self.partition_by)])
        return Folder(self.spark, self.path).glob(pattern)

    def _live(
        self,
        scan: Callable[[list[str]], DataFrame],
        partitions: Collection[Partition] | None,
    ) -> DataFrame:
        """Run ``scan`` over the partitions, excluding overridden subfolders."""
        all_overrides = self._manifest.get("overrides", {})
        folders = self.folders(partitions)
        overrides = {
            folder: all_overrides[folder]
            for folder in folders
            if all_overrides.get(folder)
        }
        df = scan([folder for folder in folders if folder not in overrides])
        if overrides:
            return df.unionByName(
                self._not_overridden(scan(list(overrides)), overrides)
            )
        return df

    def _not_overridden(
        self, df: DataFrame, overrides: Mapping[str, list[str]]
    ) -> DataFrame:
        """Drop overridden rows with an anti join against a listing of the newer writes' subfolders."""
        overridden_ids = defaultdict(set)
        for folder, newer_folders in overrides.items():
            for newer_folder in newer_folders:
                overridden_ids[_parse_write_id(newer_folder)].add(
                    _parse_write_id(folder)
                )
        if not overridden_ids:
            return df
        map_entries = ", ".join(
            f"'{write_id}', array({quoted_list(ids)})"
            for write_id, ids in overridden_ids.items()
        )
        newer_files = self._list(
            sorted({f for newer_folders in overrides.values() for f in newer_folders})
        )
        overridden_keys = newer_files.selectExpr(
            f"explode(map({map_entries})[write]) AS write", *self.folder_columns
        )
        return df.join(overridden_keys, overridden_keys.columns, "left_anti")

    def _list(self, folders: list[str]) -> DataFrame:
        table_schema = self._schema()
        folder_fields = [table_schema[name] for name in self.folder_columns]
        if self._disk_root and folders:
            partition_schema = StructType(
                [StructField("write", StringType()), *folder_fields]
            )
            return list_files(self.spark, self._disk_root, folders, partition_schema)
        schema = StructType([*StructType.fromDDL(_BINARY_FILE_SCHEMA), *folder_fields])
        files = self._scan("binaryFile", schema, folders)
        return files.selectExpr("write", *self.folder_columns, "path", "length")

    def _scan(
        self, file_format: str, schema: StructType, folders: list[str]
    ) -> DataFrame:
        """Read the folders, adding a ``write`` column with the id of each row's write."""
        schema = StructType([*schema, StructField("write", StringType())])
        if not folders:
            return self._no_rows(schema)
        reader = (
            self.spark.read.format(file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        # By default, Spark starts one task for every folder that it has to list.
        parallelism = self.spark.sparkContext.defaultParallelism
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with default_settings(self.spark, listing_conf):
            df = reader.load([f"{self.path}/{folder}" for folder in folders])
        return df.selectExpr(*schema.names)


def _parse_write_id(folder: str) -> str:
    return folder.split("/")[0].removeprefix("write=")


def _parse_partition(folder: str) -> Partition:
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
