"""Gather evidence and assign rule-based anomaly severities without an LLM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import DetectionConfig
from tapelens.evidence.filings import build_filing_evidence
from tapelens.evidence.findings import FINDING_NAMES, Evidence, with_findings
from tapelens.evidence.options import build_options_evidence
from tapelens.evidence.peers import sector_members, sector_peers
from tapelens.evidence.prices import price_history
from tapelens.session import stored
from tapelens.sources.inputs import read_input


def gather_evidence(
    spark: SparkSession, data_dir: str, volume_states: DataFrame, rules: DetectionConfig
) -> list[Evidence]:
    """Build all four evidence types from a data directory and the latest volume states."""
    members_df = sector_members(read_input(spark, data_dir, "watchlist"), volume_states)
    return [
        price_history(read_input(spark, data_dir, "daily_bars")),
        sector_peers(
            stored(
                members_df.select("symbol", "sector", "is_anomaly"), "sector-members"
            )
        ),
        build_filing_evidence(read_input(spark, data_dir, "filings"), rules.now),
        build_options_evidence(read_input(spark, data_dir, "option_contracts")),
    ]


def severity_rule(total_filings: str, is_sector_wide: str) -> str:
    """Assign HIGH for filings or a sector-wide event, MEDIUM if known to be isolated, else LOW."""
    return f"""CASE
        WHEN {total_filings} > 0 OR {is_sector_wide} THEN 'HIGH'
        WHEN NOT {is_sector_wide} THEN 'MEDIUM'
        ELSE 'LOW'
    END"""


TRIAGE_SEVERITY = severity_rule(
    "sec_filings.total_filings", "sector_peers.is_sector_wide_event"
)


def finding_line(name: str) -> str:
    """Summarize a finding in one line: its error if present, otherwise its assessment."""
    return f"coalesce('ERROR: ' || {name}.error, {name}.assessment)"


def triage_anomalies(anomalies: DataFrame, evidence: Sequence[Evidence]) -> DataFrame:
    """Return each anomaly's rule-based severity, with a summary and metric per evidence type."""
    return with_findings(anomalies, evidence).selectExpr(
        "anomaly_id",
        "symbol",
        "anomaly_type",
        "severity_score",
        *(f"{finding_line(name)} AS {name}" for name in FINDING_NAMES),
        "price_history.trend_pct",
        "sector_peers.anomalous_peers_count",
        "sec_filings.total_filings",
        "options_data.put_call_ratio",
        f"{TRIAGE_SEVERITY} AS triage_severity",
    )
