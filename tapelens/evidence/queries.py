"""Named queries that build evidence for all symbols in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import DEFAULT_RULES, DetectionConfig
from tapelens.detection import queries as gold
from tapelens.detection.feed import detect_from_scored_bars
from tapelens.detection.volume import get_latest_volume_flags
from tapelens.evidence import filings, options, peers, prices, triage
from tapelens.evidence.findings import Evidence
from tapelens.history.backfill import detect_historical_anomalies
from tapelens.session import checkpoint_to_shared_dir
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import Lake

__all__ = [
    "daily_rollup",
    "evidence_triage",
    "filings_before_anomaly",
    "filings_evidence",
    "options_evidence",
    "peers_at_anomaly_time",
    "price_history_evidence",
    "sector_anomalous_symbols",
    "sector_peers_evidence",
]


def load_anomalies_and_evidence(
    spark: SparkSession, data_dir: str, rules: DetectionConfig
) -> tuple[DataFrame, list[Evidence]]:
    """Load the current anomalies and all four evidence types in two scans of the Silver bars."""
    scored_df = gold.scored_bars(spark, data_dir, rules)
    evidence = triage.gather_evidence(
        spark, data_dir, get_latest_volume_flags(scored_df), rules
    )
    return detect_from_scored_bars(scored_df, rules), evidence


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into daily bars per symbol."""
    return prices.daily_rollup(gold.gold_bars(spark, data_dir))


def price_history_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-day averages and range and the 5-day trend for each symbol."""
    daily_df = read_input(spark, data_dir, "daily_bars")
    return prices.price_history(daily_df).for_symbols(
        read_input(spark, data_dir, "watchlist"), daily_df
    )


def sector_peers_evidence(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionConfig = DEFAULT_RULES,
    lake: Lake | None = None,
) -> DataFrame:
    """Report whether each symbol's sector peers are also anomalous.

    The result contains peer counts. The anomalous symbols are written to the lake table
    ``evidence/anomalous_symbols`` once per sector rather than repeated for every symbol.
    """
    watchlist_df = read_input(spark, data_dir, "watchlist")
    states_df = gold.latest_volume_state(spark, data_dir, rules)
    members_df = checkpoint_to_shared_dir(peers.sector_members(watchlist_df, states_df))
    lake = lake or Lake.scratch(spark, "sector_peers_evidence")
    lake.evidence("anomalous_symbols").replace(peers.anomalous_symbols(members_df))
    silver_df = read_input(spark, data_dir, "silver_bars")
    return peers.sector_peers(members_df).for_symbols(watchlist_df, silver_df)


def sector_anomalous_symbols(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the symbols in each sector whose latest bar is a volume spike."""
    states_df = gold.latest_volume_state(spark, data_dir, rules)
    members_df = peers.sector_members(
        read_input(spark, data_dir, "watchlist"), states_df
    )
    return peers.anomalous_symbols(members_df)


def filings_evidence(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return each symbol's insider trades and material events from the last seven days."""
    filings_df = read_input(spark, data_dir, "filings")
    evidence = filings.build_filing_evidence(filings_df, rules.now)
    return evidence.for_symbols(
        read_input(spark, data_dir, "watchlist"), filings_df
    ).drop("error")


def options_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's nearest-expiry put/call ratio, implied volatility and sentiment."""
    contracts_df = read_input(spark, data_dir, "option_contracts")
    watchlist_df = read_input(spark, data_dir, "watchlist")
    return options.build_options_evidence(contracts_df).for_symbols(
        watchlist_df, contracts_df
    )


def evidence_triage(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Return each current anomaly with its evidence and a rule-based severity."""
    return triage.triage_anomalies(*load_anomalies_and_evidence(spark, data_dir, rules))


def peers_at_anomaly_time(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Classify each anomaly as isolated or sector-wide at the time it occurred."""
    scored_df = gold.scored_bars(spark, data_dir, rules)
    watchlist_df = read_input(spark, data_dir, "watchlist")
    return peers.peers_at_anomaly_time(
        detect_from_scored_bars(scored_df, rules), scored_df, watchlist_df
    )


def filings_before_anomaly(
    spark: SparkSession, data_dir: str, rules: DetectionConfig = DEFAULT_RULES
) -> DataFrame:
    """Count the filings in the week leading up to each anomaly in the full history."""
    anomalies_df = detect_historical_anomalies(gold.gold_bars(spark, data_dir), rules)
    return filings.count_prior_filings(
        anomalies_df, read_input(spark, data_dir, "filings")
    )
