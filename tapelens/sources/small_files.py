"""Write, list and read many small Parquet files on a mounted disk, entirely on the executors.

Partitioning by symbol and hour produces hundreds of thousands of files with a few rows each.
Spark's built-in writer spawns several processes per file, and the driver then renames, lists and
plans the files serially. Here Spark distributes the rows or directory names, and Arrow does the
file I/O. Paths and file contents are compatible, so either can read what the other wrote.
"""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

_TASKS_PER_CORE = 2
_BATCH_ROWS = 10_000
_BATCH_FILES = 256
_ROW_GROUP_BATCHES = 16


def write_files(df: DataFrame, root: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` as one file per task and partition directory.

    Rows must be sorted by ``partition_cols`` within each task. Files are committed atomically and
    named after the task's partition id, so task retries do not create duplicates.
    """
    data_cols = [name for name in df.columns if name not in partition_cols]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file_name = f"part-{task.partitionId():05d}.parquet"
        for partition_dir, slices in groupby(
            _split_by_partition(batches, partition_cols), itemgetter(0)
        ):
            os.makedirs(f"{root}/{partition_dir}", exist_ok=True)
            temp_path = f"{root}/{partition_dir}/.{file_name}.{task.taskAttemptId()}"
            _write_file(temp_path, map(itemgetter(1), slices))
            os.replace(temp_path, f"{root}/{partition_dir}/{file_name}")
        yield from ()

    output_df = df.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in partition_cols), *data_cols
    )
    output_df.mapInArrow(write_partition, "unused INT").write.format("noop").mode(
        "append"
    ).save()


def list_files(
    spark: SparkSession, root: str, dirs: list[str], partition_schema: StructType
) -> DataFrame:
    """List the partition values, ``path`` and ``length`` of files in subdirectories of ``dirs``."""

    def list_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subdirs = (
            f"{parent}/{entry.name}"
            for parent in _iter_strings(batches)
            for entry in _list_visible_entries(root, parent)
        )
        for chunk in batched(subdirs, _BATCH_ROWS):
            yield pa.record_batch({"folder": chunk})

    def list_leaf_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for directory in _iter_strings(batches)
            for file in _walk(root, directory)
        )
        for chunk in batched(files, _BATCH_ROWS):
            paths, lengths = zip(*chunk, strict=True)
            partition_values = pa.array(
                map(_parse_partition_values, paths), pa.list_(pa.string())
            )
            yield pa.record_batch(
                {"levels": partition_values, "path": paths, "length": lengths}
            )

    cores = spark.sparkContext.defaultParallelism
    dirs_rdd = spark.sparkContext.parallelize(
        list(zip(dirs)), max(1, min(len(dirs), cores))
    )
    subdirs_df = spark.createDataFrame(dirs_rdd, "folder STRING").mapInArrow(
        list_subdirs, "folder STRING"
    )
    files_df = subdirs_df.repartition(cores, "folder").mapInArrow(
        list_leaf_files, "levels ARRAY<STRING>, path STRING, length BIGINT"
    )
    partition_cols = (
        files_df.levels[i].cast(f.dataType).alias(f.name)
        for i, f in enumerate(partition_schema)
    )
    return files_df.select(*partition_cols, "path", "length")


def read_files(files_df: DataFrame, root: str, data_schema: StructType) -> DataFrame:
    """Read the file at each ``path``, appending the other columns of ``files_df`` to its rows."""
    arrow_schema = to_arrow_schema(data_schema)

    def iter_file_batches(paths: list[str]) -> Iterator[tuple[int, pa.RecordBatch]]:
        for file_index, path in enumerate(paths):
            with pa.OSFile(f"{root}/{path}") as source:
                parquet_file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                for batch in parquet_file.iter_batches(_BATCH_ROWS, use_threads=False):
                    schema_matches = batch.schema.equals(arrow_schema)
                    yield file_index, (
                        batch
                        if schema_matches
                        else batch.select(arrow_schema.names).cast(arrow_schema)
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _group_batches(iter_file_batches(batch["path"].to_pylist())):
                file_indices, data_batches = zip(*chunk, strict=True)
                metadata = batch.drop_columns("path").take(
                    np.repeat(file_indices, list(map(len, data_batches)))
                )
                columns = pa.concat_batches(data_batches).columns + metadata.columns
                yield pa.record_batch(
                    columns, names=arrow_schema.names + metadata.schema.names
                )

    num_tasks = _TASKS_PER_CORE * files_df.sparkSession.sparkContext.defaultParallelism
    output_schema = StructType([*data_schema, *files_df.drop("path").schema])
    return files_df.repartition(num_tasks, "path").mapInArrow(
        read_partition, output_schema
    )


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], partition_cols: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding (partition directory, slice) pairs."""
    for batch in batches:
        run_ends = {
            end
            for name in partition_cols
            for end in pc.run_end_encode(batch[name]).run_ends.tolist()
        }
        data_batch = batch.drop_columns(list(partition_cols))
        for start, end in pairwise([0, *sorted(run_ends)]):
            segments = (
                f"{name}={_escape_partition_value(batch[name][start].as_py())}"
                for name in partition_cols
            )
            yield "/".join(segments), data_batch.slice(start, end - start)


def _write_file(path: str, batches: Iterable[pa.RecordBatch]) -> None:
    row_groups = map(pa.Table.from_batches, batched(batches, _ROW_GROUP_BATCHES))
    first_row_group = next(row_groups)
    with (
        pa.output_stream(path, compression=None, buffer_size=1 << 16) as sink,
        pq.ParquetWriter(sink, first_row_group.schema, store_schema=False) as writer,
    ):
        writer.write_table(first_row_group)
        for row_group in row_groups:
            writer.write_table(row_group)


def _group_batches(
    indexed_batches: Iterable[tuple[int, pa.RecordBatch]],
) -> Iterator[list]:
    """Buffer batches into lists, flushing at ``_BATCH_ROWS`` rows or ``_BATCH_FILES`` batches."""
    buffer, row_count = [], 0
    for indexed_batch in indexed_batches:
        buffer.append(indexed_batch)
        row_count += len(indexed_batch[1])
        if row_count >= _BATCH_ROWS or len(buffer) == _BATCH_FILES:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer


def _iter_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (value for batch in batches for value in batch[0].to_pylist())


def _list_visible_entries(root: str, directory: str) -> Iterator[os.DirEntry]:
    with os.scandir(f"{root}/{directory}") as entries:
        yield from (
            entry for entry in entries if "=" in entry.name or entry.name[0] not in "._"
        )


def _walk(root: str, directory: str) -> Iterator[tuple[str, int]]:
    for entry in _list_visible_entries(root, directory):
        if entry.is_dir():
            yield from _walk(root, f"{directory}/{entry.name}")
        else:
            yield f"{directory}/{entry.name}", entry.stat().st_size


def _escape_partition_value(value: str | None) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else _HIVE_DEFAULT_PARTITION
    )


def _parse_partition_values(path: str) -> list[str | None]:
    values = (segment.partition("=")[2] for segment in path.split("/")[:-1])
    return [
        None if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    ]
