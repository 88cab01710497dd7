"""Evidence from options data: put/call sentiment and implied volatility."""

from pyspark.sql import DataFrame

from tapelens.evidence.findings import Evidence
from tapelens.functions import exprs
from tapelens.functions.numbers import safe_divide, round_half_up

# A put/call ratio is bearish above BEARISH_RATIO and bullish at or below BULLISH_RATIO.
BEARISH_RATIO = 1.2
BULLISH_RATIO = 0.3

_RATIO_TEXT = "CAST(round(ratio, 2) AS STRING)"

_FINDING_EXPRS = (
    "nearest_expiry AS expiry",
    "calls AS call_volume",
    "puts AS put_volume",
    "double(ratio) AS put_call_ratio",
    "volatility_pct AS avg_iv_pct",
    f"""CASE
        WHEN ratio > {BEARISH_RATIO}
            THEN concat('ELEVATED puts (', {_RATIO_TEXT}, ') — bearish sentiment')
        WHEN ratio > {BULLISH_RATIO} THEN concat('NORMAL put/call (', {_RATIO_TEXT}, ')')
        ELSE concat('ELEVATED calls (', {_RATIO_TEXT}, ') — bullish sentiment')
    END AS assessment""",
    "IF(nearest_expiry IS NULL, 'No options data available', NULL) AS error",
)


def build_options_evidence(contracts: DataFrame) -> Evidence:
    """Compute the put/call ratio and mean call implied volatility at each symbol's nearest expiry.

    All expiries are aggregated in a single scan, which is cheaper than finding the nearest expiry
    first and joining it back to the contracts.
    """
    call_iv_expr = (
        "IF(side = 'call', try_cast(implied_volatility AS DECIMAL(28, 18)), NULL)"
    )
    expiry_stats_df = contracts.groupBy("symbol", "expiry").agg(
        *exprs(
            "try_sum(IF(side = 'call', coalesce(volume, 0), 0)) AS calls",
            "try_sum(IF(side = 'put', coalesce(volume, 0), 0)) AS puts",
            f"avg({call_iv_expr}) AS volatility",
        )
    )
    facts_df = (
        expiry_stats_df.groupBy("symbol")
        .agg(*exprs("min_by(struct(expiry, calls, puts, volatility), expiry) AS chain"))
        .selectExpr(
            "symbol",
            "chain.expiry AS nearest_expiry",
            "chain.calls",
            "chain.puts",
            f"round({safe_divide('chain.puts', 'greatest(chain.calls, 1)')}, 3) AS ratio",
            f"{round_half_up('chain.volatility * 100', 2)} AS volatility_pct",
        )
    )
    return Evidence("options_data", facts_df, _FINDING_EXPRS)
