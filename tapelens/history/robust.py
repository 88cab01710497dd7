"""Volume baselines that are robust to outliers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.config import DetectionConfig
from tapelens.detection.baseline import MIN_SAMPLE_BARS, filter_baseline_bars
from tapelens.functions import exprs
from tapelens.functions.numbers import split_bigint, moment_aggregates, sample_stddev
from tapelens.operators.joins import lookup_join
from tapelens.operators.ranking import MAP_SIDE_LIMIT, top_n_per_group
from tapelens.session import checkpoint_to_shared_dir

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000

_SUM_COLUMNS = ("total", "upper_squares", "lower_squares")


def volume_quantiles(bars: DataFrame, rules: DetectionConfig) -> DataFrame:
    """Estimate p50, p90 and p99 volume per symbol and hour using mergeable sketches."""
    quantiles = f"approx_percentile(volume, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        filter_baseline_bars(bars, rules)
        .groupBy("symbol", "bar_hour")
        .agg(*exprs("count(*) AS sample_bars", f"{quantiles} AS q"))
        .filter(f"sample_bars >= {MIN_SAMPLE_BARS}")
        .selectExpr(
            "* EXCEPT (q)",
            "q[0] AS p50_volume",
            "q[1] AS p90_volume",
            "q[2] AS p99_volume",
        )
    )


def clipped_baseline(
    bars: DataFrame, rules: DetectionConfig, volumes_per_pass: int = MAP_SIDE_LIMIT
) -> DataFrame:
    """Compute a sigma-clipped baseline, dropping outliers and recomputing until convergence.

    Only high outliers are dropped, so each group's volumes are scanned in descending order and
    dropped values are subtracted from its exact totals. A pass scans at most ``volumes_per_pass``
    distinct volumes per group, which is almost always enough. Groups that have not converged
    resume in the next pass, so the limit never changes the result.
    """
    volumes = filter_baseline_bars(bars, rules).selectExpr(
        "struct(symbol, bar_hour) AS cell", "volume"
    )
    initial_state = _clipping_state(
        "n", _SUM_COLUMNS, "double('Infinity')", "0", "NULL", "NULL"
    )
    active_groups = (
        volumes.groupBy("cell")
        .agg(*exprs(*moment_aggregates("volume")))
        .filter(f"n >= {MIN_SAMPLE_BARS}")
        .selectExpr("cell", "n AS all_bars", f"{initial_state} AS state")
    )
    converged = []
    while True:
        updated = checkpoint_to_shared_dir(
            _advance_clipping(
                active_groups, volumes, rules.volume_threshold, volumes_per_pass
            )
        )
        converged.append(updated.filter("state.highest_kept IS NOT NULL"))
        active_groups = updated.filter("state.highest_kept IS NULL")
        if active_groups.isEmpty():
            break
        upper_bounds = active_groups.selectExpr("cell", "state.last_dropped")
        remaining = lookup_join(volumes, upper_bounds, ["cell"], "inner").filter(
            "volume < last_dropped"
        )
        volumes = checkpoint_to_shared_dir(remaining.drop("last_dropped"))
    return reduce(DataFrame.union, converged).selectExpr(
        "cell.*",
        "state.cuts AS rounds",
        "state.n AS kept_bars",
        "all_bars - state.n AS dropped_bars",
        "double(state.total) / state.n AS clipped_avg",
        f"{sample_stddev('state.')} AS clipped_stddev",
        "state.highest_kept AS max_kept_volume",
    )


def _clipping_state(
    n: str,
    sums: Sequence[str],
    cutoff: str,
    rounds: str,
    last_dropped: str,
    highest_kept: str,
) -> str:
    totals = (
        f"CAST({value} AS DECIMAL(38, 0)) AS {name}"
        for name, value in zip(_SUM_COLUMNS, sums)
    )
    return f"""struct(
        {n} AS n, {", ".join(totals)}, {cutoff} AS cut, {rounds} AS cuts,
        bigint({last_dropped}) AS last_dropped, bigint({highest_kept}) AS highest_kept)"""


def _advance_clipping(
    groups: DataFrame, volumes: DataFrame, num_stddevs: float, limit: int
) -> DataFrame:
    """Update each group's clipping state from its ``limit`` highest remaining volumes.

    Volumes above the current cutoff are dropped. At the first volume within it, the cutoff is
    recomputed from the remaining data. If the volume is still within it, the group has converged.
    """
    volume_counts = volumes.groupBy("cell", "volume").agg(*exprs("count(*) AS bars"))
    top_volumes = (
        top_n_per_group(volume_counts, ["cell"], [F.desc("volume")], limit)
        .groupBy("cell")
        .agg(*exprs("sort_array(collect_list(struct(volume, bars)), false) AS highest"))
    )
    stddev = sample_stddev("s.")
    new_cutoff = (
        f"(s.total DIV s.n + double(s.total % s.n) / s.n + {num_stddevs} * {stddev})"
    )
    volume = "CAST(v.volume AS DECIMAL(19, 0))"
    factors = ("1", *split_bigint("v.volume"))
    state_after_drop = _clipping_state(
        "s.n - v.bars",
        [
            f"s.{name} - {volume} * {factor} * v.bars"
            for name, factor in zip(_SUM_COLUMNS, factors)
        ],
        f"IF(v.volume > s.cut, s.cut, {new_cutoff})",
        "IF(v.volume > s.cut, s.cuts, s.cuts + 1)",
        "v.volume",
        "NULL",
    )
    sums = [f"s.{name}" for name in _SUM_COLUMNS]
    converged_state = _clipping_state(
        "s.n", sums, "s.cut", "s.cuts", "s.last_dropped", "v.volume"
    )
    next_state = f"""aggregate(highest, state, (s, v) -> CASE
        WHEN s.highest_kept IS NOT NULL THEN s
        WHEN v.volume > s.cut OR v.volume > {new_cutoff} THEN {state_after_drop}
        ELSE {converged_state}
    END)"""
    return groups.join(top_volumes, "cell").selectExpr(
        "cell", "all_bars", f"{next_state} AS state"
    )
