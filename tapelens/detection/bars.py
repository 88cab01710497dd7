"""The clean bars on which every Gold table is built."""

from pyspark.sql import DataFrame

from tapelens.functions.numbers import percent_change, round_half_up


def gold_bars(silver_bars: DataFrame) -> DataFrame:
    """Keep bars with positive volume and a close, and add price change, dollar volume and range."""
    return silver_bars.filter("volume > 0 AND close_price IS NOT NULL").selectExpr(
        "symbol",
        "sector",
        "bar_time",
        "bar_date",
        "bar_hour",
        "bar_minute",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "tick_count",
        f"{round_half_up(percent_change('open_price', 'close_price'), 4)} AS price_change_pct",
        "CAST(close_price * volume AS DECIMAL(30, 2)) AS dollar_volume",
        "high_price - low_price AS bar_range",
        "processed_at",
    )
