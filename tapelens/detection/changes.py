"""Identify the scores affected by changed bars, so that only those are recomputed.

A bar contributes to the baseline for its symbol and hour, and therefore to the volume scores of
all recent bars with that symbol and hour. It also affects its symbol's price moves from its own
timestamp onward. A bar that ages out of the lookback window invalidates the moves that start at it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.config import DetectionConfig
from tapelens.detection.price import MOVE_BARS, price_anomalies
from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal
from tapelens.operators.joins import lookup_join
from tapelens.operators.ranking import top_n_per_group


def find_changed_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each (symbol, bar_hour) with inserted, deleted or updated bars.

    ``since`` is the timestamp of the earliest changed bar.
    """
    signed_bars = before.selectExpr("*", "-1 AS sign").unionByName(
        after.selectExpr("*", "1 AS sign")
    )
    changed_bars = (
        signed_bars.groupBy(*before.columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
    )
    return changed_bars.groupBy("symbol", "bar_hour").agg(
        F.min("bar_time").alias("since")
    )


def filter_by_hours(
    rows: DataFrame, hours: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows matching the ``find_changed_hours`` output, or exclude them with ``left_anti``.

    The join on ``bar_hour`` is null-safe.
    """
    join_keys = hours.selectExpr("symbol AS _symbol", "bar_hour AS _hour")
    return rows.join(join_keys, F.expr("symbol = _symbol AND bar_hour <=> _hour"), how)


def edge_bars(bars: DataFrame, *parts: str) -> DataFrame:
    """Return the first and last five bars per symbol and date partition, identified by ``parts``.

    A move that crosses a partition boundary uses no other bars from that partition. In
    ``compute_invalidation_bounds`` and ``recompute_changed_moves``, these bars can therefore
    replace a partition that lies entirely after the lookback start and before every change.
    """
    window_spec = f"(PARTITION BY symbol, {', '.join(parts)} ORDER BY bar_time)"
    edge_conditions = (
        f"{func}(bar_time, {MOVE_BARS}) OVER {window_spec} IS NULL"
        for func in ("lag", "lead")
    )
    flagged_bars = bars.selectExpr("*", f"{' OR '.join(edge_conditions)} AS _is_edge")
    return flagged_bars.filter("_is_edge").drop("_is_edge")


def compute_invalidation_bounds(
    bars: DataFrame, hours: DataFrame, previous: DetectionConfig, now: DetectionConfig
) -> DataFrame:
    """Compute the time bounds of the invalidated price moves for each affected symbol.

    Moves at or before ``through`` have expired; those at or after ``since`` need recomputing.
    Either bound may be null. ``through`` is the timestamp of the fifth remaining bar of a symbol
    whose older bars have aged out.
    """
    bar_times = bars.select("symbol", "bar_time")
    lookback_start = timestamp_literal(now.tested_from)
    expired_bars = bar_times.filter(
        f"bar_time >= {timestamp_literal(previous.tested_from)} AND bar_time < {lookback_start}"
    )
    remaining_bars = bar_times.filter(f"bar_time >= {lookback_start}").join(
        expired_bars, "symbol", "left_semi"
    )
    earliest_bars = top_n_per_group(remaining_bars, ["symbol"], ["bar_time"], MOVE_BARS)
    candidate_bounds = earliest_bars.unionByName(hours, allowMissingColumns=True)
    return candidate_bounds.groupBy("symbol").agg(
        *exprs("max(bar_time) AS through", "min(since) AS since")
    )


def with_move_validity(
    moves: DataFrame, bounds: DataFrame, rules: DetectionConfig
) -> DataFrame:
    """Add a ``stands`` flag to price anomalies or their bars, true if the move is still valid.

    ``bounds`` is the output of ``compute_invalidation_bounds``.
    """
    is_invalid = f"bar_time < {timestamp_literal(rules.tested_from)} OR bar_time <= through OR bar_time >= since"
    moves_with_bounds = lookup_join(moves, bounds, ["symbol"])
    return moves_with_bounds.selectExpr(
        *moves.columns, f"({is_invalid}) IS NOT TRUE AS stands"
    )


def recompute_changed_moves(
    bars: DataFrame, bounds: DataFrame, rules: DetectionConfig
) -> DataFrame:
    """Recompute each symbol's price anomalies from its earliest change onward.

    Only the last five bars before the change are shuffled, to supply lag values. They have no
    five-bar lag themselves, so they are excluded from the result.
    """
    recent_bars = bars.filter(f"bar_time >= {timestamp_literal(rules.tested_from)}")
    affected_bars = lookup_join(
        recent_bars, bounds.filter("since IS NOT NULL"), ["symbol"], "inner"
    )
    earlier_bars = affected_bars.filter("bar_time < since")
    warmup_bars = top_n_per_group(
        earlier_bars, ["symbol"], [F.desc("bar_time")], MOVE_BARS
    ).drop("list_rank")
    return price_anomalies(
        affected_bars.filter("bar_time >= since").union(warmup_bars), rules
    )
