"""Update the volume baseline incrementally from daily loads, without rereading earlier bars."""

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig
from tapelens.detection.baseline import (
    MERGED_VOLUME_MOMENTS,
    VOLUME_MOMENTS,
    baseline_from_moments,
)
from tapelens.functions import exprs
from tapelens.functions.clock import utc_date
from tapelens.functions.text import quoted_list
from tapelens.session import cached, compute_num_tasks
from tapelens.sources.lake import Lake

# A bar's load date is the day it was written, which may be days after its event date.
LOAD_DATE = utc_date("coalesce(processed_at, bar_time)")

# Each row of totals is counted once per baseline that it may contribute to.
TOTALS_PER_TASK = 4_000_000


def apply_loads(lake: Lake, bars: DataFrame, rules: DetectionConfig) -> None:
    """Apply one or more complete loads of Gold bars and store the baseline as of each load.

    Bars are aggregated into one row of exact totals per load, symbol, date and hour. A
    baseline sums the rows that were loaded by its date and are still in the lookback window, so
    late bars and expired days need no special handling. Reapplying a load overwrites its
    totals and recomputes the baselines from that load onward.
    """
    totals = (
        bars.filter("bar_date IS NOT NULL AND bar_hour IS NOT NULL")
        .groupBy(*exprs(f"{LOAD_DATE} AS loaded_on", "symbol", "bar_date", "bar_hour"))
        .agg(*exprs(*VOLUME_MOMENTS))
    )
    moments_table = lake.volume_moments()
    baselines_table = lake.baselines()
    with cached(totals):
        load_partitions = moments_table.partitions_of(totals)
        moments_table.replace(totals, load_partitions)
    stale_partitions = {
        load
        for load in moments_table.partitions
        if load_partitions and load >= min(load_partitions)
    }
    baselines = _compute_baselines_per_load(
        moments_table.read(), [day for (day,) in stale_partitions], rules
    )
    baselines_table.replace(baselines, stale_partitions, rebalance=False)


def _compute_baselines_per_load(
    totals: DataFrame, load_dates: list[str], rules: DetectionConfig
) -> DataFrame:
    """Compute each load date's baseline, repartitioning by symbol and hour before the explode.

    Each task computes full baselines for a bounded set of symbols; no exploded row is shuffled.
    """
    dates_expr = f"CAST(array({quoted_list(sorted(load_dates))}) AS ARRAY<DATE>)"
    is_in_baseline = (
        f"day -> loaded_on <= day AND bar_date >= date_sub(day, {rules.baseline_days})"
    )
    keys = ["load_date", "symbol", "bar_hour"]
    recent_totals = totals.filter(
        f"bar_date >= date_sub(array_min({dates_expr}), {rules.baseline_days})"
    )
    num_tasks = compute_num_tasks(
        totals.sparkSession, recent_totals.count() * len(load_dates), TOTALS_PER_TASK
    )
    merged_moments = (
        recent_totals.repartition(num_tasks, "symbol", "bar_hour")
        .selectExpr(
            "*", f"explode(filter({dates_expr}, {is_in_baseline})) AS load_date"
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                *(
                    f"{agg_expr} AS {name}"
                    for name, agg_expr in MERGED_VOLUME_MOMENTS.items()
                )
            )
        )
    )
    return baseline_from_moments(merged_moments, keys)
