"""Refresh the six Gold tables from the Silver bars and the stored reports.

Each score table records the Gold bars version and the rules it was computed from. If all score
tables are up to date with the Gold bars when a refresh starts, only the scores affected by changed
bars are recomputed. An interrupted run, a rule change or a new date (which shifts every baseline)
triggers a full recompute. Both paths produce the same tables.

Incremental rescoring also avoids scanning the whole lookback window. Volume scoring reads the slots
for the changed hours of the day. Price scoring reads the slots at the start of the window and those
from the earliest change onward. For the slots in between it needs only each symbol's first and last
five bars, which are stored separately.
"""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig, as_utc
from tapelens.detection import changes
from tapelens.detection.bars import gold_bars
from tapelens.detection.baseline import (
    baseline_from_daily_moments,
    daily_moments,
    volume_baseline,
)
from tapelens.detection.feed import anomaly_feed, union_flagged_anomalies
from tapelens.detection.price import price_anomalies
from tapelens.detection.sectors import FRESHNESS_WINDOW, sector_summary
from tapelens.detection.volume import volume_anomalies
from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal, utc_hour
from tapelens.ingest.compaction import compact_appended_partitions
from tapelens.investigation.index import AnomalyIdSet, ReportIndex
from tapelens.operators.merge import digest, partition_digests, refresh_stale_partitions
from tapelens.plans.slots import slots_for_hours, slots_before, slots_from, slots_inside
from tapelens.session import checkpoint_to_shared_dir, run_concurrently
from tapelens.sources.lake import GOLD_TABLES, LOADED_SLOT, Lake
from tapelens.sources.table import Partition, Table

log = logging.getLogger(__name__)

# SQL predicate that selects the flagged rows, for each table that has them.
FLAGGED_ROW_FILTERS = {
    "volume_anomalies": "is_anomaly",
    "price_anomalies": "is_anomaly",
    "anomaly_feed": "NOT investigated",
}

_SCORE_TABLES = ("volume_baseline", "volume_anomalies", "price_anomalies")
_LOADED_SLOT_EXPR = f"'{LOADED_SLOT}' AS slot"

# Each run appends one file to the run log, which is compacted once it reaches this many.
_RUN_COMPACTION_THRESHOLD = 100


def refresh_gold(
    lake: Lake, silver: DataFrame, reports: DataFrame, rules: DetectionConfig
) -> None:
    """Replace all Gold tables as of ``rules.now``, and record the run in ``lake.refresh_runs``.

    Each table is replaced atomically, so a failed run never leaves one partially written.
    """
    with _track_run(lake, rules):
        bars = lake.gold("gold_bars")
        # Silver is already partitioned by date, so no rebalance is needed.
        bars.replace(
            gold_bars(silver).selectExpr("*", _LOADED_SLOT_EXPR), rebalance=False
        )
        refresh = _GoldRefresh(lake, bars, rules)
        refresh.score_all(lambda: volume_baseline(bars.read(), rules))
        refresh.store_feed(lambda anomalies: reports)


def refresh_lake(lake: Lake, rules: DetectionConfig, replay: bool = False) -> None:
    """Incrementally refresh the Gold tables from the lake's own Silver bars and reports.

    The result matches ``refresh_gold``, but only slots whose Silver folders have changed are read
    and rewritten, and only symbols and hours whose bars differ are rescored; ``lake.rescored_hours``
    lists them. The baseline is computed from per-slot aggregates. With ``replay``, only bars and
    reports from before ``rules.now`` are included.
    """

    def replay_filter(time_col: str) -> str:
        return f"{time_col} < {timestamp_literal(rules.now)}" if replay else "true"

    def build_gold_bars(slots: set[Partition]) -> DataFrame:
        loaded_slots = {slot for slot in slots if slot[1] == LOADED_SLOT}
        loaded_bars, hourly_bars = (
            gold_bars(lake.silver_bars(subset))
            for subset in (loaded_slots, slots - loaded_slots)
        )
        hourly_with_slot = hourly_bars.selectExpr(
            "*", f"string({utc_hour('bar_time')}) AS slot"
        )
        return (
            loaded_bars.selectExpr("*", _LOADED_SLOT_EXPR)
            .union(hourly_with_slot)
            .filter(replay_filter("bar_time"))
        )

    def refresh_moments() -> Table:
        moments_table = lake.daily_moments()
        refresh_stale_partitions(
            moments_table,
            slot_digests,
            lambda slots: daily_moments(bars.read(slots), *bars.partition_by),
        )
        return moments_table

    def prepare_price_bars(start: datetime) -> DataFrame:
        recent_slots = slots_from(bars.partitions, start)
        inner_slots = slots_inside(recent_slots, rules.tested_from, rules.now)
        if not (unchanged_slots := slots_before(inner_slots, refreshed_slots)):
            return bars.read(recent_slots)
        edge_table = lake.edge_bars()
        inner_digests = {slot: slot_digests[slot] for slot in inner_slots}
        refresh_stale_partitions(
            edge_table,
            inner_digests,
            lambda slots: changes.edge_bars(bars.read(slots), *bars.partition_by),
        )
        return bars.read(recent_slots - unchanged_slots).unionByName(
            edge_table.read(unchanged_slots)
        )

    def record_changed_hours() -> DataFrame:
        hours = changes.find_changed_hours(
            previous_bars.read(refreshed_slots), bars.read(refreshed_slots)
        )
        rescored_table = lake.rescored_hours()
        rescored_table.replace(
            hours.selectExpr("*", f"{timestamp_literal(rules.now)} AS as_of"),
            rebalance=False,
        )
        return rescored_table.read().drop("as_of")

    def read_reports(anomalies: DataFrame) -> DataFrame:
        index = ReportIndex(lake)
        dates = index.dates_of(AnomalyIdSet(anomalies))
        return index.reports.read(dates).filter(replay_filter("investigated_at"))

    with _track_run(lake, rules):
        slot_digests = _silver_slot_digests(lake, rules, replay)
        previous_bars = lake.gold("gold_bars")
        bars = lake.gold("gold_bars")
        previous_rules = _get_previous_rules(lake, previous_bars, rules)
        refreshed_slots = refresh_stale_partitions(bars, slot_digests, build_gold_bars)
        refresh = _GoldRefresh(lake, bars, rules)
        if previous_rules is None:
            refresh.score_all(
                lambda: baseline_from_daily_moments(refresh_moments().read(), rules)
            )
        else:
            inputs = run_concurrently(
                lake.spark,
                record_changed_hours,
                refresh_moments,
                lambda: prepare_price_bars(previous_rules.tested_from),
            )
            refresh.rescore(*inputs, previous_rules)
        refresh.store_feed(read_reports)


def _silver_slot_digests(
    lake: Lake, rules: DetectionConfig, replay: bool
) -> dict[Partition, str]:
    """Return a digest for each slot in scope that changes whenever the slot's bars change."""
    slot_digests = partition_digests([lake.bar_revisions(), lake.silver()])
    if not replay:
        return slot_digests
    now = as_utc(rules.now)
    today = str(now.date())
    past_hours = set(map(str, range(now.hour)))
    return {
        (day, slot): (
            slot_digest
            if day < today or slot in past_hours
            else digest(slot_digest, now)
        )
        for (day, slot), slot_digest in slot_digests.items()
        if day <= today
    }


def _score_metadata(bars: Table, rules: DetectionConfig) -> dict[str, str]:
    """Build the metadata identifying the bars version and rules a score table was computed from."""
    settings = (
        rules.volume_threshold,
        rules.price_threshold,
        rules.lookback,
        rules.baseline_from,
    )
    return {
        "inputs": digest(bars.version, *settings),
        "now": as_utc(rules.now).isoformat(),
    }


def _get_previous_rules(
    lake: Lake, bars: Table, rules: DetectionConfig
) -> DetectionConfig | None:
    """Return the rules used for the stored scores, or None if a full recompute is required."""
    table_metadata = [lake.gold(name).sources for name in _SCORE_TABLES]
    if "now" not in table_metadata[0]:
        return None
    previous_rules = replace(
        rules, now=datetime.fromisoformat(table_metadata[0]["now"])
    )
    is_compatible = (
        previous_rules.baseline_from == rules.baseline_from
        and previous_rules.tested_from <= rules.tested_from
    )
    return (
        previous_rules
        if is_compatible
        and all(
            metadata == _score_metadata(bars, previous_rules)
            for metadata in table_metadata
        )
        else None
    )


class _GoldRefresh:
    """Writes each of the five tables derived from the stored Gold bars once."""

    def __init__(self, lake: Lake, bars: Table, rules: DetectionConfig) -> None:
        self._lake = lake
        self._bars = bars
        self._rules = rules

    def score_all(self, build_baseline: Callable[[], DataFrame]) -> None:
        recent_bars = self._bars_from(self._rules.tested_from)
        rules = self._rules

        def score_volumes() -> None:
            baseline = self._store("volume_baseline", build_baseline()).read()
            self._store(
                "volume_anomalies", volume_anomalies(recent_bars, baseline, rules)
            )

        def score_prices() -> None:
            self._store("price_anomalies", price_anomalies(recent_bars, rules))

        run_concurrently(
            self._lake.spark, score_volumes, score_prices, self._sum_up_sectors
        )

    def rescore(
        self,
        hours: DataFrame,
        moments_table: Table,
        bars: DataFrame,
        previous_rules: DetectionConfig,
    ) -> None:
        """Incrementally update the scores from ``previous_rules``, given the ``hours`` changed since.

        ``bars`` covers the previous lookback window, reduced to ``edge_bars`` where those suffice.
        """
        run_concurrently(
            self._lake.spark,
            lambda: self._rescore_volumes(hours, moments_table),
            lambda: self._rescore_prices(hours, bars, previous_rules),
            self._sum_up_sectors,
        )

    def store_feed(self, read_reports: Callable[[DataFrame], DataFrame]) -> None:
        anomalies = union_flagged_anomalies(
            self._lake.read("volume_anomalies"), self._lake.read("price_anomalies")
        )
        self._store(
            "anomaly_feed",
            anomaly_feed(anomalies, read_reports(anomalies), self._rules.now),
        )

    def _rescore_volumes(self, hours: DataFrame, moments_table: Table) -> None:
        table = self._lake.gold("volume_anomalies")
        rules = self._rules
        hours_of_day = table.partitions_of(hours)
        moments = moments_table.read(
            slots_for_hours(moments_table.partitions, hours_of_day)
        )
        unchanged_baseline = changes.filter_by_hours(
            self._lake.read("volume_baseline"), hours, "left_anti"
        )
        recomputed_baseline = baseline_from_daily_moments(
            changes.filter_by_hours(moments, hours), rules
        )
        baseline = self._store(
            "volume_baseline", unchanged_baseline.union(recomputed_baseline)
        ).read()

        is_recent = f"bar_time >= {timestamp_literal(rules.tested_from)}"
        slots = hours_of_day | table.partitions_of(
            table.read().filter(f"NOT {is_recent}")
        )
        unchanged_scores = changes.filter_by_hours(
            table.read(slots).filter(is_recent), hours, "left_anti"
        )
        recent_slots = slots_from(self._bars.partitions, rules.tested_from)
        affected_bars = changes.filter_by_hours(
            self._bars.read(slots_for_hours(recent_slots, hours_of_day)), hours
        )
        rows = unchanged_scores.drop("slot").union(
            volume_anomalies(affected_bars, baseline, rules)
        )
        self._store("volume_anomalies", rows, slots)

    def _rescore_prices(
        self, hours: DataFrame, bars: DataFrame, previous_rules: DetectionConfig
    ) -> None:
        table = self._lake.gold("price_anomalies")
        rules = self._rules
        bars = bars.filter(
            f"bar_time >= {timestamp_literal(previous_rules.tested_from)}"
        )
        bounds = checkpoint_to_shared_dir(
            changes.compute_invalidation_bounds(bars, hours, previous_rules, rules)
        )
        # A stale move belongs either to an invalidated bar or to a bar removed from a changed hour.
        invalidated_bars = changes.with_move_validity(bars, bounds, rules).filter(
            "NOT stands"
        )
        slots = table.partitions_of(
            invalidated_bars.select("bar_hour").union(hours.select("bar_hour"))
        )
        valid_moves = changes.with_move_validity(
            table.read(slots), bounds, rules
        ).filter("stands")
        recomputed_moves = changes.recompute_changed_moves(bars, bounds, rules)
        self._store(
            "price_anomalies",
            valid_moves.select(recomputed_moves.columns).union(recomputed_moves),
            slots,
        )

    def _sum_up_sectors(self) -> None:
        now = as_utc(self._rules.now)
        self._store(
            "sector_summary",
            sector_summary(self._bars_from(now - FRESHNESS_WINDOW), now),
        )

    def _bars_from(self, start: datetime) -> DataFrame:
        return self._bars.read(slots_from(self._bars.partitions, start))

    def _store(
        self, name: str, rows: DataFrame, slots: set[Partition] | None = None
    ) -> Table:
        # Full rewrites are already shuffled. Rebalance partial ones so small files don't accumulate.
        table = self._lake.gold(name)
        metadata = _score_metadata(self._bars, self._rules)
        rebalance = slots is not None or name == "volume_baseline"
        table.replace(rows, slots, rebalance=rebalance, sources=metadata)
        return table


@contextmanager
def _track_run(lake: Lake, rules: DetectionConfig) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        _record_run(lake, rules, time.monotonic() - start_time, error)
        raise
    _record_run(lake, rules, time.monotonic() - start_time, None)
    if len((runs := lake.refresh_runs()).folders()) >= _RUN_COMPACTION_THRESHOLD:
        compact_appended_partitions(runs)


def _record_run(
    lake: Lake, rules: DetectionConfig, seconds: float, error: Exception | None
) -> None:
    status = "failure" if error else "success"
    log.log(
        logging.ERROR if error else logging.INFO,
        "Gold refresh: %s, %.1f s",
        status,
        seconds,
    )
    run = lake.spark.sql(
        f"""SELECT {timestamp_literal(rules.now)} AS as_of, current_timestamp() AS finished_at,
            :status AS status, :seconds AS duration_seconds, CAST(:error AS STRING) AS error""",
        {"status": status, "seconds": seconds, "error": str(error) if error else None},
    )
    lake.refresh_runs().append(run, rebalance=False)


def describe_gold(lake: Lake) -> DataFrame:
    """Return the row, symbol and flagged-row counts for each stored Gold table."""

    def describe_table(name: str) -> DataFrame:
        symbol_count_expr = (
            "sum(symbol_count)"
            if name == "sector_summary"
            else "count(DISTINCT symbol)"
        )
        flagged_count_expr = (
            f"count_if({FLAGGED_ROW_FILTERS[name]})"
            if name in FLAGGED_ROW_FILTERS
            else "bigint(NULL)"
        )
        rows = lake.gold(name).read()
        return rows.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce({symbol_count_expr}, 0) AS symbol_count",
            f"{flagged_count_expr} AS flagged_count",
        )

    return reduce(DataFrame.union, map(describe_table, GOLD_TABLES))


def describe_rescored(lake: Lake, now: datetime) -> DataFrame:
    """Return the stored metrics for each symbol and hour rescored by the refresh at ``now``.

    Includes the baseline and the counts of scored bars and anomalies over the lookback window. The
    result is empty if that refresh was a full recompute or a later one overwrote ``rescored_hours``.
    """
    hours = lake.read("rescored_hours").filter(f"as_of = {timestamp_literal(now)}")
    metric_columns = {
        "volume_baseline": ["avg_volume_20d", "stddev_volume_20d"],
        "volume_anomalies": ["is_anomaly AS is_spike"],
        "price_anomalies": ["is_anomaly AS is_move"],
    }
    rows = hours
    for name, columns in metric_columns.items():
        scores = lake.read(name).selectExpr("symbol", "bar_hour", *columns)
        rows = rows.unionByName(
            changes.filter_by_hours(scores, hours), allowMissingColumns=True
        )
    return rows.groupBy("symbol", "bar_hour").agg(
        *exprs(
            "min(since) AS changed_since",
            *(f"max({name}) AS {name}" for name in metric_columns["volume_baseline"]),
            "count(is_spike) AS scored_bars",
            "count_if(is_spike) AS volume_spikes",
            "count_if(is_move) AS price_moves",
        )
    )
