"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The result is the same as an ordinary join: null keys never match. There is no broadcast hint;
    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions.
    However, AQE skew handling requires both sides to read directly from a shuffle, which is not
    the case for a side just aggregated by the join key. Null-safe equality hashes differently from
    the plain key, so it forces the required shuffle on both sides.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    non_null_lookup = lookup_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined = df.join(
        non_null_lookup.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined.drop(*key_aliases.values())


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Forward as-of join: add ``next_event``, the key's first event at or after each row's time.

    Both inputs are unioned and scanned once in descending time order, so the scan is linear
    whereas a range join would produce every pair. ``keys`` should include a time bucket to limit
    how many rows of a hot key reach one task. Events must be unique by key and time.
    """
    partition_cols = ", ".join(keys)
    timeline = df.selectExpr("*", f"{time_col} AS _at").unionByName(
        events.selectExpr(
            *keys,
            f"{event_time_col} AS _at",
            f"struct(* EXCEPT ({partition_cols})) AS _event",
        ),
        allowMissingColumns=True,
    )
    backfilled = timeline.selectExpr(
        "*",
        f"""last_value(_event) IGNORE NULLS OVER (
            PARTITION BY {partition_cols} ORDER BY _at DESC, _event IS NULL
            ROWS UNBOUNDED PRECEDING) AS next_event""",
    )
    return backfilled.filter("_event IS NULL").drop("_at", "_event")
