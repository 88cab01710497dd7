"""Split a corpus into shards of near-equal byte size using sampled splitters and only Spark SQL.

Rows are sorted by text hash and then by id, which mixes sources and makes duplicate texts
adjacent. Quantiles of a size-weighted sample partition that order into many small key ranges. Each
range is measured exactly, and oversized ranges are resampled and split until no oversized range
has more than one row. Ranges are then assigned to shards, keeping duplicate texts together.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapreplace
from itertools import accumulate, count, pairwise
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.llm.corpus import MAX_ID, key_columns, text_or_empty
from tapelens.session import stored

_MIN_LONG = -(2**63)

# The serial number breaks ties between duplicate rows, so even a range of duplicates can be split.
_KEY_FIELDS = ("text_hash", "id_key", "serial")
_KEY_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _KEY_FIELDS)}>"

# A duplicate group or document larger than this many ranges would cause skew at a shard boundary.
_LARGE_GROUP_RANGES = 8

SortKey = tuple[int, int, int]


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count and balancing granularity.

    The target range size is the shard size divided by ``ranges_per_shard``, capped at
    ``range_bytes``. The number of ranges is limited to roughly ``max_ranges``; only splitters and
    per-range totals are collected to the driver.

    Duplicate texts go to the same shard, which unbalances the shards if a duplicate group is larger
    than a whole shard. ``oversized`` sets the policy for that case: ``split`` the group, keep it
    ``whole`` in a larger shard, or ``refuse`` the input.
    """

    shards: int = 16
    oversized: Literal["split", "whole", "refuse"] = "split"
    ranges_per_shard: int = 128
    range_bytes: int = 256 << 20
    max_ranges: int = 1 << 16
    samples_per_range: int = 16

    def __post_init__(self) -> None:
        if (
            min(
                self.shards,
                self.ranges_per_shard,
                self.max_ranges,
                self.samples_per_range,
            )
            < 1
        ):
            raise ValueError(
                "the numbers of shards, ranges and samples must be positive"
            )
        if self.oversized not in ("split", "whole", "refuse"):
            raise ValueError("oversized must be split, whole or refuse")

    def range_size(self, total_bytes: int) -> float:
        target_bytes = min(
            total_bytes / self.shards / self.ranges_per_shard, self.range_bytes
        )
        return max(target_bytes, total_bytes / max(self.max_ranges, self.shards), 1)


class _KeyRange(NamedTuple):
    """Statistics for a key range. ``level`` is the index of the first key field that varies."""

    rows: int = 0
    size: int = 0
    level: int = 0


def assign_shards(
    docs: DataFrame,
    config: ShardingConfig = ShardingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``carry`` columns with ``size``, ``shard`` and ``slot`` added or replaced.

    Only the ``carry`` columns are materialized and shuffled, so omit the text if it is not needed.
    ``size`` is the text's UTF-8 byte length plus 1, so 1 for a null or empty text. ``slot`` is a
    contiguous, zero-based row index within the shard; duplicate rows and null ids get their own
    slots. Small inputs may leave shards empty, and empty input returns no rows. Rows with the same
    id and text are ordered arbitrarily; otherwise the result is independent of the input layout.
    """
    text = text_or_empty(text_col)
    id_key = key_columns(id_col, text_col)[0]
    keyed_df = docs.select(
        F.struct(F.xxhash64(text), id_key, F.monotonically_increasing_id()).cast(
            _KEY_TYPE
        ),
        F.octet_length(text).cast("long") + 1,
        F.struct(*carry),
    )
    keyed_df = stored(keyed_df.toDF("key", "size", "row"), "shard-rows")
    splitters, ranges = _compute_ranges(keyed_df.drop("row"), config)
    shard_ids = _assign_ranges_to_shards(splitters, ranges, config)
    ranged_df = keyed_df.selectExpr("*", f"{_range_index_sql(splitters)} AS range")
    sharded_df = ranged_df.selectExpr(
        "row",
        "size",
        f"{_array_literal(shard_ids, 'int')}[range] AS shard",
        f"""{_array_literal(_range_start_slots(ranges, shard_ids), "bigint")}[range]
            + row_number() OVER (PARTITION BY range ORDER BY key) - 1 AS slot""",
    )
    added_names = sharded_df.columns[1:]
    carry_names = keyed_df.schema["row"].dataType.names
    carry_cols = [
        F.col("row")[name].alias(name)
        for name in carry_names
        if name.lower() not in added_names
    ]
    return sharded_df.select(*carry_cols, *added_names)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard and sorted by slot."""
    sort_cols = ("shard", "slot")
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def binary_search_sql(key: str, sorted_values: Sequence, element_type: str) -> str:
    """Build SQL that counts the ascending ``sorted_values`` <= ``key`` using binary search."""
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    values_sql = _array_literal(sorted_values, element_type)
    return f"""aggregate({_array_literal(steps, "int")}, 0,
        (_rank, _step) -> IF(get({values_sql}, _rank + _step - 1) <= {key}, _rank + _step, _rank))"""


def _array_literal(values: Sequence, element_type: str) -> str:
    """Build a SQL array as one plan constant; ``array(...)`` adds an expression per element."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def _range_index_sql(splitters: list[SortKey]) -> str:
    return binary_search_sql(
        "key", [dict(zip(_KEY_FIELDS, key)) for key in splitters], _KEY_TYPE
    )


def _compute_ranges(
    keys_df: DataFrame, config: ShardingConfig
) -> tuple[list[SortKey], list[_KeyRange]]:
    """Return the splitters and exact statistics for the ranges between them."""
    field_varies = [f"min(key.{name}) < max(key.{name})" for name in _KEY_FIELDS]
    agg_exprs = exprs(
        "count(*)",
        "sum(size)",
        f"IF({field_varies[0]}, 0, IF({field_varies[1]}, 1, 2))",
    )
    splitters: list[SortKey] = []
    for seed in count():
        ranged_df = keys_df.selectExpr("*", f"{_range_index_sql(splitters)} AS range")
        ranges = [_KeyRange()] * (len(splitters) + 1)
        for range_idx, *stats in ranged_df.groupBy("range").agg(*agg_exprs).collect():
            ranges[range_idx] = _KeyRange(*stats)
        target_bytes = config.range_size(sum(r.size for r in ranges))
        split_levels = [
            r.level if r.size >= 2 * target_bytes and r.rows > 1 else None
            for r in ranges
        ]
        if set(split_levels) == {None}:
            return splitters, ranges
        oversized_df = ranged_df.selectExpr(
            "*", f"{_array_literal(split_levels, 'int')}[range] AS level"
        ).dropna()
        new_splitters = _sample_splitters(
            oversized_df, target_bytes, config.samples_per_range, seed
        )
        splitters = sorted({*splitters, *new_splitters})


def _sample_splitters(
    oversized_df: DataFrame, target_bytes: float, samples_per_range: int, seed: int
) -> set[SortKey]:
    """Sample keys that split each oversized range roughly every ``target_bytes``.

    Ranges are split between units of rows that share a key prefix: the text hash, then the id
    within one text, then the row within one id. A unit is sampled with probability proportional to
    its size and weighted by the larger of ``step_bytes`` and its size, so the sample is bounded by
    the number of ranges. A unit of at least ``target_bytes`` is always sampled and isolated.
    """
    step_bytes = target_bytes / samples_per_range
    prefix_sql = f"slice(array({', '.join(f'key.{name}' for name in _KEY_FIELDS)}), 1, level + 1) AS unit"
    units_df = oversized_df.groupBy(*exprs("range", prefix_sql)).agg(
        F.sum("size").alias("size")
    )
    sampled_df = units_df.filter(
        f"pmod(xxhash64({seed}, unit), {1 << 40}) / {1 << 40} * {step_bytes}D < size"
    )
    weighted_df = sampled_df.selectExpr(
        "*", f"greatest(size, {step_bytes}D) AS weight"
    ).selectExpr("*", "sum(weight) OVER (PARTITION BY range ORDER BY unit) AS reach")
    quantiles_df = weighted_df.filter(
        f"floor(reach / {target_bytes}D) > floor((reach - weight) / {target_bytes}D)"
    )
    boundaries = []
    for unit, size in quantiles_df.select("unit", "size").collect():
        boundaries.append(unit)
        if size >= target_bytes and unit[-1] < MAX_ID:
            boundaries.append([*unit[:-1], unit[-1] + 1])
    return {(*boundary, _MIN_LONG, _MIN_LONG)[:3] for boundary in boundaries}


def _assign_ranges_to_shards(
    splitters: list[SortKey], ranges: list[_KeyRange], config: ShardingConfig
) -> list[int]:
    """Return each range's shard id, keeping the ranges of one duplicate group together."""
    total_bytes = sum(r.size for r in ranges)
    group_starts = [
        i for i, key in enumerate(splitters, 1) if key[1:] == (_MIN_LONG, _MIN_LONG)
    ]
    groups: list[list[_KeyRange]] = []
    for start, end in pairwise([0, *group_starts, len(ranges)]):
        group = ranges[start:end]
        is_oversized = (
            len(group) > 1 and sum(r.size for r in group) * config.shards > total_bytes
        )
        if is_oversized and config.oversized == "refuse":
            raise ValueError("a group of equal texts is larger than a shard")
        groups += (
            [[r] for r in group]
            if is_oversized and config.oversized == "split"
            else [group]
        )
    group_sizes = [sum(r.size for r in group) for group in groups]
    shard_ids = _balance_shards(
        group_sizes, config.shards, _LARGE_GROUP_RANGES * config.range_size(total_bytes)
    )
    return [shard for group, shard in zip(groups, shard_ids) for _ in group]


def _balance_shards(
    sizes: list[int], num_shards: int, large_threshold: float
) -> list[int]:
    """Assign large groups to the least-loaded shard, then balance with the rest in key order.

    Each small group goes to the shard that contains its midpoint. With no large groups, shard
    boundaries are therefore the weighted quantiles of the key, to within one group.
    """
    loads = [(0, shard) for shard in range(num_shards)]
    assignments = {}
    for size, group in sorted(
        ((s, group) for group, s in enumerate(sizes) if s > large_threshold),
        reverse=True,
    ):
        load, assignments[group] = loads[0]
        heapreplace(loads, (load + size, assignments[group]))

    small_sizes = {
        group: size for group, size in enumerate(sizes) if group not in assignments
    }
    cumulative_loads = accumulate(load for load, _ in sorted(loads))
    remaining_bytes = sum(small_sizes.values())
    target_load = min(
        (remaining_bytes + load) / n for n, load in enumerate(cumulative_loads, 1)
    )
    shard_ends = list(
        accumulate(
            max(0, target_load - load) for load, _ in sorted(loads, key=lambda e: e[1])
        )
    )
    for (group, size), end in zip(
        small_sizes.items(), accumulate(small_sizes.values())
    ):
        assignments[group] = bisect_right(shard_ends, end - size / 2, hi=num_shards - 1)
    return [assignments[group] for group in range(len(sizes))]


def _range_start_slots(ranges: list[_KeyRange], shard_ids: list[int]) -> list[int]:
    next_slot = dict.fromkeys(shard_ids, 0)
    start_slots = []
    for key_range, shard in zip(ranges, shard_ids):
        start_slots.append(next_slot[shard])
        next_slot[shard] += key_range.rows
    return start_slots
