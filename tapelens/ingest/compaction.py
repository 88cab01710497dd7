"""Compact the small files produced by per-batch appends."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.operators.joins import lookup_join
from tapelens.session import checkpoint_to_shared_dir
from tapelens.sources.table import Partition, Table

TARGET_FILE_BYTES = 128 << 20


def get_folder_sizes(
    table: Table, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` in each folder of a table."""
    files_by_folder = table.files(partitions).groupBy(*table.folder_columns)
    return files_by_folder.agg(
        *exprs("CAST(count(*) AS INT) AS files", "sum(length) AS bytes")
    )


def compact(
    table: Table,
    partitions: Collection[Partition] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each folder to one file per ``file_bytes`` of data, never increasing its file count.

    Only folders with too many files are rewritten. The new files replace the old ones
    atomically, so an interruption leaves the data unchanged.
    """
    folder_values = ", ".join(
        f"CAST({name} AS STRING)" for name in table.folder_columns
    )
    folder = f"array_join(array({folder_values}), '/') AS folder"
    target_file_count = f"least(files, ceil(bytes / {file_bytes})) AS wanted"
    while table.exists and (partitions is None or partitions):
        sizes = get_folder_sizes(table, partitions).selectExpr(
            "*", folder, target_file_count
        )
        plan = checkpoint_to_shared_dir(sizes.filter("files > wanted"))
        partitions_to_compact = table.partitions_named_in(plan)
        if not partitions_to_compact:
            return
        num_tasks = _estimate_task_count(table, plan)
        # Split large folders across several tasks, one per output file.
        rows_to_compact = table.sweep(
            partitions_to_compact, partial(_filter_to_plan, plan, folder)
        )
        columns = rows_to_compact.drop("folder", "wanted").columns
        file_number = f"pmod(xxhash64({', '.join(columns)}), wanted)"
        repartitioned = rows_to_compact.repartition(
            num_tasks, *exprs("folder", file_number)
        )
        table.replace_folders(
            repartitioned.drop("folder", "wanted"), partitions_to_compact
        )
        # Compacted files compress better, so a folder with several files may now fit in fewer.
        partitions = table.partitions_named_in(plan.filter("wanted > 1"))


def compact_appended_partitions(*tables: Table) -> None:
    """Compact partitions appended to since their last compaction, without listing the others."""
    for table in tables:
        compact(table, table.appended_partitions)


def _filter_to_plan(plan: DataFrame, folder: str, rows: DataFrame) -> DataFrame:
    """Filter rows to the folders in the plan and add their target file count, ``wanted``."""
    target_file_counts = plan.select("folder", "wanted")
    return lookup_join(
        rows.selectExpr("*", folder), target_file_counts, ["folder"], "inner"
    )


def _estimate_task_count(table: Table, plan: DataFrame) -> int:
    """Estimate one task per full-size file, at least one per core, capped at the file count."""
    total_bytes, num_files = plan.selectExpr("sum(bytes)", "sum(wanted)").first()
    return min(
        num_files,
        max(
            total_bytes // TARGET_FILE_BYTES,
            table.spark.sparkContext.defaultParallelism,
        ),
    )


def compact_bronze(bronze: Table, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a Bronze table and return per-folder statistics read after compaction."""
    keys = bronze.folder_columns
    files_before = get_folder_sizes(bronze).selectExpr(*keys, "files AS files_before")
    compact(bronze, file_bytes=file_bytes)
    files_after = get_folder_sizes(bronze).selectExpr(*keys, "files AS files_after")
    aggregates = exprs(
        "count(*) AS quote_count",
        "try_sum(coalesce(volume, 0)) AS volume",
        "min(message_id) AS first_message_id",
        "max(message_id) AS last_message_id",
    )
    folder_stats = bronze.sweep().groupBy(*keys).agg(*aggregates)
    # The planner cannot estimate a file listing's size, so force sort-merge joins over broadcast.
    return folder_stats.join(files_before.hint("merge"), keys).join(
        files_after.hint("merge"), keys
    )
