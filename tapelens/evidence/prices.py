"""Evidence from recent daily prices: averages, range and trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.evidence.findings import Evidence
from tapelens.functions import exprs
from tapelens.functions.clock import utc_date
from tapelens.functions.numbers import finite, percent_change, round_half_up
from tapelens.operators.ranking import top_n_per_group

HISTORY_DAYS = 20
TREND_DAYS = 5

_TREND_DIRECTION = "CASE WHEN trend > 0 THEN 'up' WHEN trend <= 0 THEN 'down' END"

_FINDING_EXPRS = (
    "CAST(coalesce(days, 0) AS INT) AS days_used",
    "daily_volume AS avg_daily_volume",
    "mean_close AS avg_close_price",
    "round(top_price, 2) AS period_high",
    "round(bottom_price, 2) AS period_low",
    "trend AS trend_pct",
    f"{_TREND_DIRECTION} AS trend_direction",
    f"""concat('5d trend ', format_string('%+.2f', trend), '% (', {_TREND_DIRECTION}, '), avg vol ',
        format_number(daily_volume, 0)) AS assessment""",
    "IF(days IS NULL, concat('No history for ', symbol), NULL) AS error",
)


def price_history(daily_bars: DataFrame, days: int = HISTORY_DAYS) -> Evidence:
    """Build evidence from each symbol's latest ``days`` daily bars with a positive close.

    Rows repeated by overlapping downloads are deduplicated.
    """
    valid_df = daily_bars.filter(f"{finite('close_price')} > 0").selectExpr(
        "symbol",
        "trade_date",
        f"{finite('high_price')} AS high_price",
        f"{finite('low_price')} AS low_price",
        "close_price",
        "volume",
    )
    latest_df = top_n_per_group(
        valid_df.distinct(), ["symbol"], [F.desc("trade_date")], days, "age"
    )
    stats_df = latest_df.groupBy("symbol").agg(
        *exprs(
            "count(*) AS days",
            "sum(CAST(volume AS DECIMAL(19, 0))) DIV nullif(count(volume), 0) AS daily_volume",
            f"sum({_to_decimal('close_price')}) AS exact_sum",
            f"count({_to_decimal('close_price')}) AS exact_days",
            "avg(close_price) AS plain_mean",
            "max(high_price) AS top_price",
            "min(low_price) AS bottom_price",
            f"max_by(close_price, age) FILTER (WHERE age <= {TREND_DAYS}) AS first_close",
            "min_by(close_price, age) AS last_close",
        )
    )
    # Use decimals to round ties correctly; fall back to doubles for prices that do not fit.
    decimal_mean = (
        "IF(exact_days = days, CAST(exact_sum AS DECIMAL(28, 15)) / int(days), NULL)"
    )
    decimal_trend = percent_change(
        _to_decimal("first_close"), _to_decimal("last_close")
    )
    double_trend = percent_change("first_close", "last_close")
    facts_df = stats_df.selectExpr(
        "symbol",
        "days",
        "coalesce(daily_volume, 0) AS daily_volume",
        f"coalesce({round_half_up(decimal_mean, 2)}, round(plain_mean, 2)) AS mean_close",
        "top_price",
        "bottom_price",
        f"coalesce({round_half_up(decimal_trend, 2)}, round({double_trend}, 2)) AS trend",
    )
    return Evidence("price_history", facts_df, _FINDING_EXPRS)


def _to_decimal(price: str) -> str:
    return f"try_cast({price} AS DECIMAL(24, 15))"


def daily_rollup(bars: DataFrame) -> DataFrame:
    """Aggregate Gold minute bars into daily bars, for use when no history has been downloaded."""
    return bars.groupBy(*exprs("symbol", f"{utc_date('bar_time')} AS trade_date")).agg(
        *exprs(
            "min_by(open_price, bar_time) FILTER (WHERE open_price IS NOT NULL) AS open_price",
            "max(high_price) AS high_price",
            "min(low_price) AS low_price",
            "max_by(close_price, bar_time) AS close_price",
            "try_sum(volume) AS volume",
            "count(*) AS bar_count",
            "double(sum(close_price * volume)) / try_sum(volume) AS vwap",
        )
    )
