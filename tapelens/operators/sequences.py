"""Time-ordered operations, partitioned by day so that no task processes a key's full history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.functions.clock import DAY, second_of_day, seconds_between, utc_date


def with_lags(
    df: DataFrame, key: str, time_col: str, value_col: str, lags: Mapping[str, int]
) -> DataFrame:
    """Add per-key lags of ``value_col``, where ``lags`` maps output column names to row offsets.

    Most lags are resolved within the same day. Those of each day's first few rows come from a
    second window that contains only the first and last few rows of every day.
    Rows must be unique by key and time.
    """
    max_lag = max(lags.values())
    day_window = f"(PARTITION BY {key}, _day ORDER BY {time_col})"
    key_window = f"(PARTITION BY {key} ORDER BY {time_col})"

    def build_lag_exprs(window: str) -> list[str]:
        return [
            f"lag({value_col}, {offset}) OVER {window} AS {name}"
            for name, offset in lags.items()
        ]

    lagged = df.selectExpr("*", f"{utc_date(time_col)} AS _day").selectExpr(
        "*",
        *build_lag_exprs(day_window),
        f"lag({time_col}, {max_lag}) OVER {day_window} IS NULL AS _opens_day",
        f"lead({time_col}, {max_lag}) OVER {day_window} IS NULL AS _closes_day",
    )
    boundary_rows = lagged.filter("_opens_day OR _closes_day").selectExpr(
        f"* EXCEPT ({', '.join(lags)})", *build_lag_exprs(key_window)
    )
    combined = lagged.filter("NOT _opens_day").unionByName(
        boundary_rows.filter("_opens_day")
    )
    return combined.drop("_day", "_opens_day", "_closes_day")


def sessionize(
    df: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Group each key's rows into sessions, split by gaps longer than ``gap_seconds``.

    Sessions are built within each day first. Only those near midnight, at most two per day, are
    then merged across days.

    Args:
        measures: Maps each column to keep to its aggregate function: ``sum``, ``min`` or ``max``.

    Returns:
        One row per session with the key, ``spell_start``, ``spell_end`` and the measures.
    """
    agg_exprs = [
        f"{function}({column}) AS {column}" for column, function in measures.items()
    ]
    daily_sessions = (
        df.selectExpr("*", f"{utc_date(time_col)} AS _day")
        .groupBy(key, "_day", F.session_window(time_col, f"{gap_seconds} seconds"))
        .agg(
            *exprs(
                f"min({time_col}) AS spell_start",
                f"max({time_col}) AS spell_end",
                *agg_exprs,
            )
        )
    )
    is_within_day = (
        f"{second_of_day('spell_start')} > {gap_seconds}"
        f" AND {second_of_day('spell_end')} < {DAY - gap_seconds}"
    )
    day_expr = f"IF({is_within_day}, _day, NULL) AS _day"
    partial_sessions = daily_sessions.selectExpr(
        "* EXCEPT (session_window, _day)", day_expr
    )
    return merge_sessions(partial_sessions, [key, "_day"], gap_seconds, measures).drop(
        "_day"
    )


def merge_sessions(
    sessions: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Merge each key's ``sessionize`` sessions that overlap or are at most ``gap_seconds`` apart."""
    agg_exprs = [
        f"{function}({column}) AS {column}" for column, function in measures.items()
    ]
    duration = seconds_between("spell_start", "spell_end")
    dynamic_gap = F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {duration} + {gap_seconds})")
    return (
        sessions.groupBy(*keys, F.session_window("spell_start", dynamic_gap))
        .agg(
            *exprs(
                "min(spell_start) AS spell_start",
                "max(spell_end) AS spell_end",
                *agg_exprs,
            )
        )
        .drop("session_window")
    )


def with_running_totals(
    df: DataFrame, time_col: str, totals: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add per-key cumulative sums, where ``totals`` maps output column names to the values to sum.

    Each day is summed independently, so the cross-day window has only one row per key and day.
    """
    day_keys = [*keys, "_day"]
    key_window = f"({'PARTITION BY ' + ', '.join(keys) if keys else ''} ORDER BY _day)"
    day_window = f"(PARTITION BY {', '.join(day_keys)} ORDER BY {time_col})"
    dated = df.selectExpr("*", f"{utc_date(time_col)} AS _day")
    prior_totals = (
        dated.groupBy(*day_keys)
        .agg(*exprs(*(f"sum({value}) AS {name}" for name, value in totals.items())))
        .selectExpr(
            *day_keys,
            *(f"sum({name}) OVER {key_window} - {name} AS _{name}" for name in totals),
        )
    )
    total_exprs = (
        f"_{name} + sum({value}) OVER {day_window} AS {name}"
        for name, value in totals.items()
    )
    return dated.join(prior_totals, day_keys).selectExpr(*df.columns, *total_exprs)
