"""Aggregate quotes into one-minute bars.

Quotes are bucketed by the minute they were fetched, and only the close price counts as a tick.
Every metric supports map-side partial aggregation, so a symbol's shuffle size does not grow
with its number of quotes.
"""

from pyspark.sql import Column, DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import (
    MINUTE,
    floor_timestamp,
    add_seconds,
    utc_date,
    utc_hour,
    utc_minute,
)

BAR_KEY = ("symbol", "sector", "bar_time")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
ROUNDED_PRICES = tuple(f"round({price}, 4) AS {price}" for price in PRICE_COLUMNS)
BAR_TIME = floor_timestamp("fetched_at", MINUTE)

# How long a live bar stays open for late quotes after its minute ends.
GRACE_PERIOD_SECONDS = MINUTE
BAR_CLOSE_TIME = add_seconds(BAR_TIME, MINUTE + GRACE_PERIOD_SECONDS)

TICK_ID = "IF(close_price IS NULL, NULL, message_id)"


def bar_aggregates() -> list[Column]:
    """Return a bar's OHLCV and tick count aggregates. Volume overflow gives null, not an error."""
    return exprs(
        f"min_by(close_price, {TICK_ID}) AS open_price",
        "max(close_price) AS high_price",
        "min(close_price) AS low_price",
        f"max_by(close_price, {TICK_ID}) AS close_price",
        "try_sum(coalesce(volume, 0)) AS volume",
        "count(close_price) AS tick_count",
    )


def minute_bars(quotes: DataFrame) -> DataFrame:
    """Return one bar per symbol, sector and minute, excluding quotes with a null sector."""
    bars = (
        quotes.filter("sector IS NOT NULL")
        .groupBy(*exprs("symbol", "sector", f"{BAR_TIME} AS bar_time"))
        .agg(
            *bar_aggregates(),
            *exprs("min(fetched_at) AS bar_start", "max(fetched_at) AS bar_end"),
        )
    )
    return finalize_bars(bars)


def finalize_bars(bars: DataFrame) -> DataFrame:
    """Add calendar columns to aggregated bars and round their prices."""
    return bars.selectExpr(
        *BAR_KEY,
        f"{utc_date('bar_time')} AS bar_date",
        f"{utc_hour('bar_time')} AS bar_hour",
        f"{utc_minute('bar_time')} AS bar_minute",
        *ROUNDED_PRICES,
        "volume",
        "CAST(tick_count AS INT) AS tick_count",
        "bar_start",
        "bar_end",
    )
