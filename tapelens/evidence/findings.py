"""Evidence is computed once per symbol and then joined to any number of anomalies."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tapelens.operators.joins import lookup_join

# The four evidence types, in the order they are presented during an investigation.
FINDING_NAMES = ("price_history", "sector_peers", "sec_filings", "options_data")


@dataclass(frozen=True)
class Evidence:
    """Per-symbol facts and finding expressions for one evidence type.

    Attributes:
        name: One of ``FINDING_NAMES``.
        facts: One row per symbol with data. Non-key column names are unique across evidence types.
        finding: Aliased SQL expressions over the facts, including ``assessment`` and ``error``.
            All fact columns are null for a symbol without data.
        details: Additional expressions that reports store as supporting data.
        peer_sets: The member symbols of each peer set referenced in ``details``.
    """

    name: str
    facts: DataFrame
    finding: Sequence[str]
    details: Sequence[str] = ()
    peer_sets: DataFrame | None = None

    def for_symbols(self, *dfs: DataFrame) -> DataFrame:
        """Return the finding for each distinct symbol in the given DataFrames."""
        symbols_df = reduce(
            DataFrame.union, (df.select("symbol") for df in dfs)
        ).distinct()
        return symbols_df.join(self.facts, "symbol", "left").selectExpr(
            "symbol", *self.finding
        )


def with_findings(df: DataFrame, evidence: Sequence[Evidence]) -> DataFrame:
    """Add one struct column per evidence type, joining on ``symbol``.

    The facts are first merged into one row per symbol, so ``df`` is joined only once.
    """
    facts_df = reduce(
        lambda left, right: left.join(right, "symbol", "full"),
        (e.facts for e in evidence),
    )
    struct_exprs = (
        f"struct({', '.join([*e.finding, *e.details])}) AS {e.name}" for e in evidence
    )
    return lookup_join(df, facts_df, ["symbol"]).selectExpr(*df.columns, *struct_exprs)
