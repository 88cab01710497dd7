"""Merge late quotes and stragglers into the closed bars, and recompute the alerts.

The live tables are left unchanged; corrections are written to separate tables. These depend only
on the stored quotes, so the job is idempotent and unaffected by batch boundaries or interrupted
runs. Each run rewrites only the date partitions whose inputs have changed, and rebuilds only the
bars that missed a quote.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.config import DetectionConfig
from tapelens.detection.price import MOVE_BARS
from tapelens.ingest.bars import BAR_TIME
from tapelens.operators.merge import digest, partition_digests, refresh_stale_partitions
from tapelens.operators.ranking import top_n_per_group
from tapelens.operators.sequences import with_lags
from tapelens.session import run_concurrently
from tapelens.sources.lake import Lake
from tapelens.sources.table import Partition, Table
from tapelens.streaming.alerts import (
    live_results,
    price_alerts,
    volume_alerts,
    with_alerts,
)
from tapelens.streaming.bars import BAR_COLUMNS, build_deduplicated_bars

CORRECTED_TABLES = (
    "corrected_bars",
    "corrected_price_alerts",
    "corrected_volume_alerts",
)

_BAR_KEY = list(BAR_COLUMNS[:2])
_QUOTE_COLUMNS = (
    "message_id",
    "received_at",
    "symbol",
    "sector",
    "fetched_at",
    "close_price",
    "volume",
)


def merge_late_quotes(lake: Lake, rules: DetectionConfig) -> None:
    """Refresh the corrected bars and alerts from the live tables and their side tables.

    Volume alerts use the live job's baseline and are skipped if it has none.
    """
    closed = lake.closed_bars()
    late = lake.late_quotes()
    stragglers = lake.stragglers()
    timely = lake.timely_quotes()
    bars = lake.corrected_bars()
    baseline = lake.live_baseline()
    input_digests = partition_digests([closed, late, stragglers, timely], levels=1)

    def build_bars(days: set[Partition]) -> DataFrame:
        def read_quotes(table: Table) -> DataFrame:
            df = table.read(
                {partition for partition in table.partitions if partition[:1] in days}
            )
            return df.filter("sector IS NOT NULL").selectExpr(
                *_QUOTE_COLUMNS, f"{BAR_TIME} AS bar_time"
            )

        missed_quotes = read_quotes(late).union(read_quotes(stragglers))
        return corrected_bars(
            closed.read(days).drop("trade_date"), read_quotes(timely), missed_quotes
        )

    def refresh_price_alerts() -> None:
        # The price lookback can span dates, so each date depends on all earlier ones.
        days = sorted(input_digests, key=_date_sort_key)
        chained_digests = accumulate(
            map(input_digests.get, days), digest, initial=rules.price_threshold
        )
        sources = dict(zip(days, list(chained_digests)[1:], strict=True))
        refresh_stale_partitions(
            lake.corrected_price_alerts(),
            sources,
            lambda stale: _recompute_price_alerts(bars, stale, rules),
        )

    def refresh_volume_alerts() -> None:
        def detect_spikes(days: set[Partition]) -> DataFrame:
            return volume_alerts(
                bars.read(days), baseline.read(), rules.volume_threshold
            )

        if baseline.exists:
            settings = baseline.version, rules.volume_threshold
            sources = {
                day: digest(input_digest, *settings)
                for day, input_digest in input_digests.items()
            }
            refresh_stale_partitions(
                lake.corrected_volume_alerts(), sources, detect_spikes
            )

    refresh_stale_partitions(bars, input_digests, build_bars)
    run_concurrently(lake.spark, refresh_price_alerts, refresh_volume_alerts)


def corrected_bars(
    closed_bars: DataFrame, timely_quotes: DataFrame, missed_quotes: DataFrame
) -> DataFrame:
    """Return the closed bars, fully rebuilding those affected by ``missed_quotes``.

    A missed quote may be the first copy of a poll and replace a timely one during deduplication,
    so bars cannot be updated incrementally. A bar left without a close price is dropped.
    """
    affected_keys = missed_quotes.select(_BAR_KEY).distinct()
    rebuilt_bars = build_deduplicated_bars(
        timely_quotes.join(affected_keys, _BAR_KEY, "left_semi").unionByName(
            missed_quotes
        )
    )
    return closed_bars.join(affected_keys, _BAR_KEY, "left_anti").unionByName(
        rebuilt_bars
    )


def get_corrections(lake: Lake) -> DataFrame:
    """Return the bars and alerts that differ between the live run and the latest correction."""
    bar_struct = f"struct({', '.join(BAR_COLUMNS[2:])})"

    def select_with_prefix(results: DataFrame, prefix: str) -> DataFrame:
        alert_exprs = (
            f"price_change_5min_pct AS {prefix}_move_pct",
            f"volume_zscore AS {prefix}_zscore",
        )
        return results.selectExpr(*_BAR_KEY, f"{bar_struct} AS {prefix}", *alert_exprs)

    corrected = select_with_prefix(
        with_alerts(*map(lake.read, CORRECTED_TABLES)), "new"
    )
    joined = select_with_prefix(live_results(lake), "old").join(
        corrected, _BAR_KEY, "full"
    )
    unchanged_expr = (
        "old <=> new AND old_move_pct <=> new_move_pct AND old_zscore <=> new_zscore"
    )
    change_type_expr = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old = new THEN 'same'
        ELSE 'changed'
    END"""
    return joined.filter(f"NOT ({unchanged_expr})").selectExpr(
        *_BAR_KEY,
        "new.*",
        f"{change_type_expr} AS bar_change",
        "old_move_pct",
        "new_move_pct",
        "old_zscore",
        "new_zscore",
    )


def _recompute_price_alerts(
    bars: Table, days: set[Partition], rules: DetectionConfig
) -> DataFrame:
    """Recompute price alerts for the trailing ``days``, with a five-bar lookback per symbol."""

    def read_close_prices(partitions: set[Partition]) -> DataFrame:
        return (
            bars.read(partitions).filter("volume > 0").select(*_BAR_KEY, "close_price")
        )

    earlier_bars = read_close_prices(bars.partitions - days)
    lookback_bars = top_n_per_group(
        earlier_bars, ["symbol"], [F.desc("bar_time")], MOVE_BARS
    ).drop("list_rank")
    lagged = with_lags(
        read_close_prices(days).union(lookback_bars),
        *_BAR_KEY,
        "close_price",
        {"close_5min_ago": MOVE_BARS},
    )
    return price_alerts(lagged, rules.price_threshold)


def _date_sort_key(day: Partition) -> tuple[int, Partition]:
    """Return a chronological sort key, comparing length first to handle years beyond 9999."""
    return len(day[0]), day
