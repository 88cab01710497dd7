"""Estimate each symbol's beta to its sector from one-minute returns."""

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import MINUTE, add_seconds
from tapelens.operators.joins import lookup_join
from tapelens.session import checkpoint_to_shared_dir

MIN_OBSERVATIONS = 30


def sector_beta(
    bars: DataFrame, watchlist: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute beta and correlation of each symbol's one-minute returns against the peer mean.

    The leave-one-out peer mean is derived from the sector total minus the symbol's own return,
    which avoids a pairwise join of symbols. Returns are summed as decimals: with doubles, rounding
    error in the subtraction would give constant peer returns a nonzero variance.
    """
    returns = checkpoint_to_shared_dir(
        lookup_join(_compute_minute_returns(bars), watchlist, ["symbol"], "inner")
    )
    sector_totals = (
        returns.groupBy("sector", "bar_time")
        .agg(
            *exprs(
                "CAST(sum(own) AS DECIMAL(34, 18)) AS total", "count(*) - 1 AS peers"
            )
        )
        .filter("peers > 0")
    )
    regression_stats = (
        lookup_join(returns, sector_totals, ["sector", "bar_time"], "inner")
        .selectExpr(
            "symbol", "sector", "double(own) AS y", "double((total - own) / peers) AS x"
        )
        .groupBy("symbol", "sector")
        .agg(
            *exprs(
                "count(*) AS observations",
                "covar_pop(x, y) AS covariance",
                "IF(min(x) < max(x), var_pop(x), NULL) AS x_variance",
                "IF(min(y) < max(y), var_pop(y), NULL) AS y_variance",
            )
        )
    )
    return regression_stats.filter(f"observations >= {min_observations}").selectExpr(
        "symbol",
        "sector",
        "observations",
        "try_divide(covariance, x_variance) AS beta",
        "try_divide(covariance, sqrt(x_variance * y_variance)) AS correlation",
    )


def _compute_minute_returns(bars: DataFrame) -> DataFrame:
    closes = bars.filter("close_price > 0").select("symbol", "bar_time", "close_price")
    previous_closes = closes.selectExpr(
        "symbol",
        f"{add_seconds('bar_time', MINUTE)} AS bar_time",
        "close_price AS earlier",
    )
    return_expr = "CAST((close_price - earlier) / CAST(earlier AS DECIMAL(16, 4)) AS DECIMAL(30, 18))"
    return closes.join(previous_closes, ["symbol", "bar_time"]).selectExpr(
        "symbol", "bar_time", f"{return_expr} AS own"
    )
