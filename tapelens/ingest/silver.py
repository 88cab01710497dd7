"""Maintain the Silver table with one bar per symbol and minute.

Each bar is aggregated from its partial bars and compared with its previous values. New bars are
appended. Bars changed by a later quote are appended to the revisions table to avoid rewriting the
hourly partition. Readers see them immediately, and ``merge_revisions`` compacts them periodically.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import MINUTE, format_epoch_day
from tapelens.ingest.bars import PRICE_COLUMNS
from tapelens.ingest.partials import SYMBOL_BITS, bars_from_partials
from tapelens.sources.lake import LOADED_SLOT, SILVER_KEY, Lake
from tapelens.sources.table import Partition

PRICE_TYPE = "DECIMAL(12, 4)"

_VALUE_COLUMNS = (
    "sector",
    *PRICE_COLUMNS,
    "volume",
    "tick_count",
    "bar_start",
    "bar_end",
)
_MAX_RANGES = 48

_REJECTION_REASON = f"""CASE
    WHEN close_price IS NULL THEN 'no_close'
    WHEN try_cast(high_price AS {PRICE_TYPE}) IS NULL
      OR try_cast(low_price AS {PRICE_TYPE}) IS NULL THEN 'price_too_large'
END"""


@dataclass(frozen=True)
class BatchBounds:
    """The minimum and maximum bar key for each minute in a batch."""

    keys: Collection[tuple[int, int]]

    @property
    def hours(self) -> set[Partition]:
        """The batch's hourly partitions, named the same in Bronze, partial bars and Silver."""
        hours = {divmod((low >> SYMBOL_BITS) // 60, 24) for low, _ in self.keys}
        return {(format_epoch_day(day), str(hour)) for day, hour in hours}

    def by_key(self) -> str:
        """Build a predicate of literal ``bar_key`` ranges that lets a scan skip most pages.

        A batch's few late bars share a page that spans hours. Also filtering on a range's minute
        lets the scan skip such files through dictionary filtering on ``bar_time``.
        """

        def build_predicate(low: int, high: int) -> str:
            key_filter = f"bar_key >= {low} AND bar_key <= {high}"
            minute = low >> SYMBOL_BITS
            if minute != high >> SYMBOL_BITS:
                return key_filter
            return f"{key_filter} AND bar_time = timestamp_seconds({minute * MINUTE})"

        return " OR ".join(
            build_predicate(*key_range) for key_range in _coalesce_ranges(self.keys)
        )

    def by_time(self) -> str:
        """Build a predicate of literal ``bar_time`` ranges covering the batch's whole minutes."""
        starts = [(low >> SYMBOL_BITS) * MINUTE for low, _ in self.keys]
        return " OR ".join(
            f"bar_time >= timestamp_seconds({first}) AND bar_time <= timestamp_seconds({last})"
            for first, last in _coalesce_ranges([(start, start) for start in starts])
        )


def _coalesce_ranges(ranges: Collection[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``_MAX_RANGES`` ranges, preserving the widest gaps."""
    ordered = sorted(ranges)
    gaps = [(left[1], right[0]) for left, right in pairwise(ordered)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        ordered[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ordered[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def load_bars(lake: Lake, stored_bars: DataFrame) -> None:
    """Append the ``stored_bars`` whose symbol and minute are not already in Silver."""
    silver, rows = lake.silver(), stored_bars.selectExpr("*", "false AS is_new")
    if silver.exists:
        existing = lake.silver_bars(
            get_partitions_for_dates(
                lake, (day for day, _ in silver.partitions_of(rows))
            )
        )
        rows = rows.join(existing, [*SILVER_KEY], "left_anti")
    silver.append(rows)


def get_partitions_for_dates(lake: Lake, dates: Iterable[str]) -> set[Partition]:
    """Return the Silver and revision partitions for the given dates."""
    dates = set(dates)
    partitions = lake.silver().partitions | lake.bar_revisions().partitions
    return {partition for partition in partitions if partition[0] in dates}


def judge_additions(lake: Lake, added: DataFrame, reach: BatchBounds) -> DataFrame:
    """Rebuild and validate the bars affected by ``added``, partial bars that are not yet stored.

    Previous values are derived from the stored partial bars, so only the keys of loaded bars are
    read from Silver. See ``validate_bars`` for the output columns.
    """
    stored_partials = _read_matching_partials(lake, added, reach)
    loaded = lake.silver().read(_get_loaded_partitions(reach)).filter(reach.by_time())
    previous_bars = bars_from_partials(stored_partials).selectExpr(
        "*", f"{_REJECTION_REASON} AS fault"
    )
    masked = previous_bars.selectExpr(
        "* EXCEPT (close_price)", "nvl2(fault, NULL, close_price) close_price"
    )
    combined = masked.unionByName(
        loaded.selectExpr(*SILVER_KEY, "true AS loaded"), True
    )
    previous_values = f"min_by(struct({', '.join(map(_cast_to_storage_type, _VALUE_COLUMNS))}), struct(fault, sector)) AS was"
    existing = combined.groupBy(*SILVER_KEY).agg(
        *exprs("max(loaded) AS loaded", previous_values)
    )
    return validate_bars(
        bars_from_partials(stored_partials.unionByName(added)), existing
    )


def judge_again(lake: Lake, added: DataFrame, reach: BatchBounds) -> DataFrame:
    """Revalidate bars when ``added`` is already stored and may be partly or fully in Silver."""
    stored = lake.silver_bars(
        reach.hours | _get_loaded_partitions(reach), withdrawn=True
    )
    previous_values = f"struct({', '.join(_VALUE_COLUMNS)}) AS was"
    existing = stored.filter(reach.by_time()).selectExpr(
        *SILVER_KEY, "NOT is_new AS loaded", previous_values
    )
    return validate_bars(
        bars_from_partials(_read_matching_partials(lake, added, reach)), existing
    )


def validate_bars(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each candidate bar's rejection ``reason``, if any, and its ``effect`` on Silver.

    ``existing`` holds the ``loaded`` flag and previous values (``was``) per symbol and minute. A
    symbol quoted under two sectors has two bars in a minute; the sector that sorts first is kept.
    The effect is added, changed, removed or null, and loaded bars are never modified. ``revises``
    is true if the symbol and minute previously had a bar.
    """
    ranked = candidates.join(existing, [*SILVER_KEY], "left").selectExpr(
        "*",
        f"{_REJECTION_REASON} AS fault",
        f"row_number() OVER (PARTITION BY symbol, bar_time ORDER BY {_REJECTION_REASON}, sector) AS choice",
    )
    return ranked.selectExpr(
        *candidates.columns,
        "coalesce(fault, IF(choice > 1 AND loaded IS NOT TRUE, 'sector_conflict', NULL)) AS reason",
        f"""CASE
            WHEN choice > 1 OR loaded THEN NULL
            WHEN was.close_price IS NULL THEN IF(fault IS NULL, 'added', NULL)
            WHEN fault IS NOT NULL THEN 'removed'
            WHEN was != struct({", ".join(map(_cast_to_storage_type, _VALUE_COLUMNS))}) THEN 'changed'
        END AS effect""",
        "was IS NOT NULL AS revises",
    )


def append_bars(lake: Lake, validated: DataFrame, writers: int = 1) -> None:
    rows = _silver_rows(validated.filter("effect IS NOT NULL AND NOT revises"))
    lake.silver().append(rows, writers=writers)


def append_bar_revisions(lake: Lake, validated: DataFrame) -> None:
    revisions = lake.bar_revisions()
    rows = _silver_rows(validated.filter("effect IS NOT NULL AND revises"))
    revisions.append(rows.selectExpr("*", f"{revisions.version}L AS revision"))


def quarantine_bars(
    lake: Lake, validated: DataFrame, partitions: Collection[Partition]
) -> None:
    """Upsert rejected bars into the quarantine table and remove those that are now valid."""
    table = lake.unstorable_bars()
    unaffected = (
        table.read(partitions)
        .drop(*table.partition_by)
        .join(validated, [*SILVER_KEY], "left_anti")
    )
    table.replace(
        unaffected.union(
            validated.filter("reason IS NOT NULL").select(unaffected.columns)
        ),
        partitions,
    )


def merge_revisions(lake: Lake) -> None:
    """Rewrite revised partitions with their latest bars. Readers see the same data throughout."""
    silver = lake.silver()
    revisions = lake.bar_revisions()
    if partitions := revisions.partitions:
        silver.replace(lake.silver_bars(partitions), partitions)
        revisions.replace(revisions.read(()), partitions)


def _read_matching_partials(
    lake: Lake, added: DataFrame, reach: BatchBounds
) -> DataFrame:
    candidates = lake.partial_bars().read(reach.hours).filter(reach.by_key())
    return candidates.join(added, [*SILVER_KEY], "left_semi").select(added.columns)


def _get_loaded_partitions(reach: BatchBounds) -> set[Partition]:
    return {(day, LOADED_SLOT) for day, _ in reach.hours}


def _cast_to_storage_type(figure: str) -> str:
    return (
        f"try_cast({figure} AS {PRICE_TYPE}) AS {figure}"
        if figure in PRICE_COLUMNS
        else figure
    )


def _silver_rows(validated: DataFrame) -> DataFrame:
    """Project bars to the Silver schema. Removed bars become tombstones with a null close price."""
    close_expr = "IF(reason IS NULL, close_price, NULL) AS close_price"
    return validated.selectExpr("* EXCEPT (close_price)", close_expr).selectExpr(
        *SILVER_KEY,
        "bar_date",
        "bar_hour",
        "bar_minute",
        *map(_cast_to_storage_type, _VALUE_COLUMNS),
        "current_timestamp() AS processed_at",
        "true AS is_new",
    )
