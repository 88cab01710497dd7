"""Partial bars: aggregates over a subset of a bar's quotes that can be merged in any order.

Each batch appends partial bars for its own quotes, so quotes never need to be reread. The files
are sorted by ``bar_key`` (the minute followed by a hash of the symbol) and use small pages, so a
late quote requires reading only a page or two instead of every symbol's quotes for that minute.
"""

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import MINUTE
from tapelens.ingest.bars import BAR_KEY, BAR_TIME, TICK_ID, finalize_bars

# Number of low-order bits in bar_key that hold the symbol hash.
SYMBOL_BITS = 24

_MERGE_AGGREGATES = (
    "min(open_id) AS open_id",
    "min_by(open_price, open_id) AS open_price",
    "max(high_price) AS high_price",
    "min(low_price) AS low_price",
    "max(close_id) AS close_id",
    "max_by(close_price, close_id) AS close_price",
    "CAST(sum(volume) AS DECIMAL(38, 0)) AS volume",
    "sum(tick_count) AS tick_count",
    "min(bar_start) AS bar_start",
    "max(bar_end) AS bar_end",
)


def bar_key(timestamp: str) -> str:
    """Build a bar's sort key expression. Symbol hash collisions only cost a few extra rows read."""
    minute = f"floor(unix_seconds({timestamp}) / {MINUTE})"
    return f"(shiftleft({minute}, {SYMBOL_BITS}) + pmod(xxhash64(symbol), {1 << SYMBOL_BITS}))"


def partial_bars(quotes: DataFrame) -> DataFrame:
    """Return one partial bar per symbol, sector and minute, excluding quotes with a null sector."""
    ticks = quotes.filter("sector IS NOT NULL").selectExpr(
        "symbol",
        "sector",
        f"{BAR_TIME} AS bar_time",
        *(f"{TICK_ID} AS {prefix}_id" for prefix in ("open", "close")),
        *(
            f"close_price AS {prefix}_price"
            for prefix in ("open", "high", "low", "close")
        ),
        "CAST(coalesce(volume, 0) AS DECIMAL(20, 0)) AS volume",
        "bigint(close_price IS NOT NULL) AS tick_count",
        *(f"fetched_at AS bar_{suffix}" for suffix in ("start", "end")),
    )
    return merge_partial_bars(ticks)


def merge_partial_bars(partials: DataFrame) -> DataFrame:
    """Merge ``partials`` into one row per bar. They must cover disjoint sets of quotes."""
    bars = partials.groupBy(*BAR_KEY).agg(*exprs(*_MERGE_AGGREGATES))
    return bars.selectExpr("*", f"{bar_key('bar_time')} AS bar_key")


def bars_from_partials(partials: DataFrame) -> DataFrame:
    """Merge and finalize ``partials``, matching ``minute_bars`` on the underlying quotes."""
    bars = merge_partial_bars(partials).selectExpr(
        "* EXCEPT (volume)", "try_cast(volume AS BIGINT) AS volume"
    )
    return finalize_bars(bars)
