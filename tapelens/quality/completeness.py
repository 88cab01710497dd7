"""Completeness checks for missing bars, incomplete bars and inflated volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    add_seconds,
    seconds_between,
    utc_date,
)
from tapelens.functions.numbers import percent_change
from tapelens.session import checkpoint_to_shared_dir

GAP_MINUTES = 5

# 2^14 HyperLogLog buckets estimate a distinct count with about 0.8% relative error.
SKETCH_PRECISION = 14

# The Unix epoch is a Thursday, so shift by three days to start weeks on Monday.
_WEEK_START = add_seconds(
    floor_timestamp(add_seconds("hour_start", 3 * DAY), 7 * DAY), -3 * DAY
)


def reconcile_bars(rebuilt: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare bars rebuilt from the topic with the stored ones, up to the latest stored minute."""
    metrics_struct = "struct(close_price, volume, tick_count)"
    expected = checkpoint_to_shared_dir(
        rebuilt.filter("close_price IS NOT NULL")
        .filter(F.col("bar_time") <= silver.selectExpr("max(bar_time)").scalar())
        .groupBy("symbol", "bar_time")
        .agg(*exprs(f"min_by({metrics_struct}, sector) AS rebuilt"))
    )
    # The topic covers only recent history; a literal bound can be pushed down to skip older data.
    min_time_micros = expected.selectExpr(
        "coalesce(unix_micros(min(bar_time)), 0)"
    ).first()[0]
    stored = silver.filter(
        f"bar_time >= timestamp_micros({min_time_micros})"
    ).selectExpr(
        "symbol",
        "bar_time",
        "struct(double(close_price) AS close_price, volume, tick_count) AS held",
    )
    return expected.join(stored, ["symbol", "bar_time"], "left").selectExpr(
        "symbol",
        "bar_time",
        "rebuilt.close_price AS rebuilt_close",
        "rebuilt.volume AS rebuilt_volume",
        "rebuilt.tick_count AS rebuilt_ticks",
        "held.close_price AS stored_close",
        "held.volume AS stored_volume",
        "held.tick_count AS stored_ticks",
        """CASE WHEN held IS NULL THEN 'missing' WHEN held = rebuilt THEN 'same' ELSE 'differs' END
            AS status""",
    )


def bar_gaps(silver: DataFrame, threshold_minutes: int = GAP_MINUTES) -> DataFrame:
    """Find consecutive bars of the same symbol and day more than ``threshold_minutes`` apart."""
    window_spec = f"(PARTITION BY symbol, {utc_date('bar_time')} ORDER BY bar_time)"
    bar_pairs = silver.selectExpr(
        "symbol",
        f"lag(struct(bar_time, close_price)) OVER {window_spec} AS earlier",
        "bar_time",
        "close_price",
    )
    gap_minutes = f"{seconds_between('earlier.bar_time', 'bar_time')} / {MINUTE}"
    change_pct = percent_change("earlier.close_price", "close_price")
    return bar_pairs.filter(f"{gap_minutes} > {threshold_minutes}").selectExpr(
        "symbol",
        "earlier.bar_time AS gap_start",
        "bar_time AS gap_end",
        f"CAST({gap_minutes} AS INT) - 1 AS missing_minutes",
        f"IF(earlier.close_price > 0, double({change_pct}), NULL) AS change_pct",
    )


def measure_volume_inflation(quotes: DataFrame) -> DataFrame:
    """Measure volume overcounting, per symbol and day, from quotes that repeat a source bar."""
    source_bars = (
        quotes.filter("source_bar_time IS NOT NULL AND volume IS NOT NULL")
        .groupBy("symbol", "source_bar_time")
        .agg(
            *exprs(
                "count(*) AS quotes",
                "sum(volume) AS summed",
                "max_by(volume, struct(fetched_at, message_id)) AS single",
            )
        )
    )
    return (
        source_bars.groupBy(
            *exprs("symbol", f"{utc_date('source_bar_time')} AS source_date")
        )
        .agg(
            *exprs(
                "sum(quotes) AS quote_count",
                "count(*) AS source_bars",
                "sum(summed) AS summed_volume",
                "sum(single) AS single_volume",
            )
        )
        .selectExpr("*", "try_divide(summed_volume, single_volume) AS inflation")
    )


def symbol_coverage(silver: DataFrame) -> DataFrame:
    """Return bar counts and approximate distinct symbol counts per hour, day and week.

    A single scan builds one HyperLogLog sketch per hour; daily and weekly counts merge them.
    """
    hourly_sketches = silver.groupBy(
        *exprs(f"{floor_timestamp('bar_time', HOUR)} AS hour_start")
    ).agg(
        *exprs(
            "count(*) AS bars",
            f"hll_sketch_agg(xxhash64(symbol), {SKETCH_PRECISION}) AS symbols",
        )
    )
    periods = f"'hour', hour_start, 'day', {floor_timestamp('hour_start', DAY)}, 'week', {_WEEK_START}"
    return (
        hourly_sketches.selectExpr(
            f"stack(3, {periods}) AS (grain, period_start)", "bars", "symbols"
        )
        .groupBy("grain", "period_start")
        .agg(
            *exprs(
                "sum(bars) AS bar_count",
                "hll_sketch_estimate(hll_union_agg(symbols)) AS approx_symbols",
            )
        )
    )
