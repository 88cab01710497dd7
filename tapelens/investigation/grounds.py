"""Query the evidence behind saved reports, as stored in the lake rather than recomputed today.

A report's findings embed up to ten filings. Its peers can span a whole sector, so the findings
only reference the sector's set of anomalous symbols, which is stored once per day.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tapelens.evidence.filings import FILING_TYPE
from tapelens.evidence.findings import Evidence
from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal
from tapelens.operators.joins import lookup_join
from tapelens.operators.merge import insert_if_absent, upsert
from tapelens.sources.lake import Lake


def save_peer_sets(lake: Lake, evidence: Sequence[Evidence], now: datetime) -> None:
    """Insert the sets of anomalous symbols that findings reference. Stored sets are immutable."""
    for peer_sets in (
        source.peer_sets for source in evidence if source.peer_sets is not None
    ):
        timestamped = peer_sets.selectExpr(
            "*", f"{timestamp_literal(now)} AS investigated_at"
        )
        insert_if_absent(
            lake.peer_sets(), timestamped, ["sector", "peer_set", "symbol"]
        )


def save_report_tasks(lake: Lake, reports: DataFrame) -> None:
    """Upsert the task ID of the last accepted report for each anomaly."""
    accepted = reports.filter("accepted").groupBy("anomaly_id", "investigated_at")
    upsert(
        lake.report_tasks(),
        accepted.agg(*exprs("max(task_id) AS task_id")),
        ["anomaly_id"],
    )


def report_filings(lake: Lake) -> DataFrame:
    """Return one row per insider trade or material event in each report saved by a worker."""
    schema = f"form4 ARRAY<{FILING_TYPE}>, form8k ARRAY<{FILING_TYPE}>"
    findings = _read_finding_fields(lake, "sec_filings", schema)
    id_cols = ("anomaly_id", "task_id", "symbol")
    by_form = findings.selectExpr(*id_cols, "explode(array(form4, form8k)) AS filings")
    return by_form.selectExpr(
        *id_cols, "posexplode(filings) AS (place, filing)"
    ).selectExpr(
        *id_cols,
        "filing.filing_id",
        "filing.form_type",
        "place + 1 AS list_position",
        "filing.filed_at",
        "filing.entity_name",
        "filing.description",
    )


def report_peers(lake: Lake) -> DataFrame:
    """Return the anomalous peer symbols for each saved report with a sector peers finding."""
    schema = "sector STRING, anomalous_peers_count BIGINT, is_sector_wide_event BOOLEAN"
    findings = _read_finding_fields(lake, "sector_peers", f"{schema}, peer_set STRING")
    grouped = lake.peer_sets().read().groupBy("sector", "peer_set")
    peer_sets = grouped.agg(*exprs("sort_array(collect_set(symbol)) AS members"))
    peers_expr = "coalesce(array_join(array_remove(members, symbol), ','), '')"
    return lookup_join(findings, peer_sets, ["sector", "peer_set"]).selectExpr(
        "* EXCEPT (peer_set, members)",
        f"IF(is_sector_wide_event IS NULL, NULL, {peers_expr}) AS anomalous_peers",
    )


def _read_finding_fields(lake: Lake, name: str, schema: str) -> DataFrame:
    """Extract one finding's fields from the current task-saved reports that contain it."""
    tasks = lake.report_tasks().read()
    task_reports = lake.reports().read().join(tasks, ["anomaly_id", "investigated_at"])
    finding_expr = f"from_json(findings_json, '{name} STRUCT<{schema}>').{name}"
    inline_non_null = f"inline(array_compact(array({finding_expr})))"
    return task_reports.selectExpr("anomaly_id", "task_id", "symbol", inline_non_null)
