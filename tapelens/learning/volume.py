"""Model expected volume by symbol and time of day.

Log volume is modelled as a per-symbol baseline (``level``) plus a per-symbol hourly effect. When a
symbol has few bars in an hour, that effect is shrunk towards the market-wide effect. Fitting
aggregates the bars once; all later steps operate on at most 24 rows per symbol.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.functions.clock import utc_hour
from tapelens.operators.joins import lookup_join
from tapelens.session import checkpoint_to_shared_dir

# Trading hours follow exchange local time, whose UTC offset changes with daylight saving time.
EXCHANGE_ZONE = "America/New_York"

# Shrinkage weight of the market-wide hourly effect, expressed as a pseudo-count of bars.
MARKET_WEIGHT = 5

_EXCHANGE_HOUR = (
    utc_hour(f"from_utc_timestamp(bar_time, '{EXCHANGE_ZONE}')") + " AS local_hour"
)


@dataclass(frozen=True)
class VolumeModel:
    """Fitted volume model, with one row per symbol and one row per exchange-local hour."""

    symbols: DataFrame
    hours: DataFrame

    @classmethod
    def fit(cls, bars: DataFrame) -> "VolumeModel":
        hourly_stats = (
            bars.groupBy(*exprs("symbol", _EXCHANGE_HOUR))
            .agg(*exprs("count(*) AS bars", "avg(ln(volume)) AS mean"))
            .selectExpr("symbol", "struct(local_hour, bars, mean) AS cell")
        )
        symbol_stats = checkpoint_to_shared_dir(
            hourly_stats.groupBy("symbol").agg(
                *exprs(
                    "sum(cell.bars * cell.mean) / sum(cell.bars) AS level",
                    "collect_list(cell) AS cells",
                )
            )
        )
        market_effects = (
            symbol_stats.selectExpr("level", "inline(cells)")
            .groupBy("local_hour")
            .agg(*exprs("sum(bars * (mean - level)) / sum(bars) AS market_effect"))
        )
        return cls(symbol_stats, market_effects)

    def score(self, bars: DataFrame) -> DataFrame:
        """Compute each bar's expected volume and ``surprise``, the log of actual over expected.

        Symbols not seen during training fall back to the mean baseline of the fitted symbols.
        """
        default_level = self.symbols.selectExpr("coalesce(avg(level), 0)").scalar()
        bars_with_hour = bars.selectExpr("symbol", "bar_time", "volume", _EXCHANGE_HOUR)
        # The hourly table has at most 24 rows, so it is always small enough to broadcast.
        with_market_effect = bars_with_hour.join(
            F.broadcast(self.hours), "local_hour", "left"
        )
        with_symbol_stats = lookup_join(with_market_effect, self.symbols, ["symbol"])
        effect_expr = f"""(coalesce(cell.bars * (cell.mean - level), 0)
            + {MARKET_WEIGHT} * coalesce(market_effect, 0))
            / (coalesce(cell.bars, 0) + {MARKET_WEIGHT})"""
        return (
            with_symbol_stats.withColumn("typical", default_level)
            .selectExpr(
                "*", "get(filter(cells, c -> c.local_hour = local_hour), 0) AS cell"
            )
            .selectExpr(
                "symbol",
                "bar_time",
                "volume",
                "level IS NOT NULL AS has_history",
                f"exp(coalesce(level, typical) + {effect_expr}) AS expected_volume",
            )
            .selectExpr("*", "ln(volume / expected_volume) AS surprise")
        )
