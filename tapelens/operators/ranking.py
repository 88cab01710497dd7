"""Top-N and row numbering operators that avoid moving a whole table or group into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelens.session import checkpoint_to_shared_dir

# Largest limit for which Spark automatically applies a map-side window group limit.
MAP_SIDE_LIMIT = 1000
SALT_BUCKETS = 256

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "list_rank",
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str = "position"
) -> DataFrame:
    """Add a global 0-based row index, sorted by ``order_by``.

    Range partitions are numbered independently; only their sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = checkpoint_to_shared_dir(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = f"shiftright({index_col}, {_ROW_BITS})"
    sizes = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed.withColumn(
        index_col, F.expr(f"{offset_expr} + {index_col} % {1 << _ROW_BITS}")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "list_rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    If the limit is too large for Spark to apply before the shuffle, it is first applied per salt
    bucket, so a skewed group is never sent to a single task in full.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            f"{rank_col} <= {int(limit)}"
        )

    if limit > MAP_SIDE_LIMIT:
        df = rank_and_limit(df, *keys, F.pmod(F.xxhash64(*df.columns), SALT_BUCKETS))
    return rank_and_limit(df, *keys)
