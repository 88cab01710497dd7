"""Current summary metrics per sector."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal
from tapelens.functions.numbers import (
    mean,
    moment_aggregates,
    round_half_up,
    sample_stddev,
)

FRESHNESS_WINDOW = timedelta(minutes=30)

# Price changes have four decimal places, so scaling by this factor makes them integers.
_FIXED_POINT_SCALE = 10_000


def sector_summary(bars: DataFrame, now: datetime) -> DataFrame:
    """Compute sector breadth, mean change and turnover from each symbol's latest fresh bar."""
    bar_struct = f"""struct(sector, bar_time, dollar_volume,
        CAST(round(price_change_pct * {_FIXED_POINT_SCALE}) AS BIGINT) AS change)"""
    sector_stats_df = (
        bars.filter(f"bar_time >= {timestamp_literal(now - FRESHNESS_WINDOW)}")
        .groupBy("symbol")
        .agg(*exprs(f"max_by({bar_struct}, bar_time) AS bar"))
        .selectExpr("bar.*")
        .groupBy("sector")
        .agg(
            *exprs(
                "count(*) AS symbol_count",
                *moment_aggregates("change"),
                "sum(dollar_volume) AS total_dollar_volume",
                "count_if(change > 0) AS symbols_up",
                "count_if(change < 0) AS symbols_down",
                "count_if(change = 0) AS symbols_flat",
                "max(bar_time) AS as_of",
            )
        )
    )
    return sector_stats_df.selectExpr(
        "sector",
        "symbol_count",
        f"{round_half_up(mean(f'(n * {_FIXED_POINT_SCALE})'), 3)} AS avg_price_change_pct",
        f"{round_half_up(f'{sample_stddev()} / {_FIXED_POINT_SCALE}', 3)} AS stddev_price_change",
        "total_dollar_volume",
        # A lower-precision dividend gives the quotient a larger scale, so prefer it when it fits.
        """coalesce(
            CAST(try_cast(total_dollar_volume AS DECIMAL(30, 2)) / symbol_count AS DECIMAL(30, 2)),
            CAST(total_dollar_volume / symbol_count AS DECIMAL(30, 2))) AS avg_dollar_volume""",
        "symbols_up",
        "symbols_down",
        "symbols_flat",
        "as_of",
        f"{timestamp_literal(now)} AS computed_at",
    )
