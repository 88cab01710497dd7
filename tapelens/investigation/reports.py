"""Maintain one current report per anomaly, and mark reported anomalies in the stored feed."""

from pyspark.sql import DataFrame

from tapelens.evidence.findings import FINDING_NAMES
from tapelens.functions import exprs
from tapelens.functions.text import quoted_list
from tapelens.investigation.index import AnomalyIdSet, ReportIndex
from tapelens.investigation.verdicts import SEVERITIES, VERDICT_FIELDS
from tapelens.operators.merge import insert_if_absent
from tapelens.operators.parsing import with_json_object
from tapelens.session import cached, run_concurrently
from tapelens.sources.lake import Lake

# An anomaly's first report sets the identity columns; later reports overwrite the outcome columns.
IDENTITY_COLUMNS = (
    "report_id",
    "symbol",
    "sector",
    "anomaly_type",
    "anomaly_score",
    "detected_at",
)
OUTCOME_COLUMNS = (
    "investigated_at",
    *VERDICT_FIELDS,
    "findings_json",
    "react_steps",
    "steps_taken",
    "llm_time_seconds",
    "total_time_seconds",
)
REPORT_COLUMNS = ("anomaly_id", *IDENTITY_COLUMNS, *OUTCOME_COLUMNS)

MAX_CONFIDENCE_LENGTH = 10

# The reason a report fails validation, or null if it is valid.
REJECTION_REASON = f"""CASE
    WHEN severity NOT IN ({quoted_list(SEVERITIES)}) THEN 'unknown_severity'
    WHEN length(confidence) > {MAX_CONFIDENCE_LENGTH} THEN 'confidence_too_long'
END"""

_IDENTITY_STRUCT = f"struct({', '.join(IDENTITY_COLUMNS)})"
_OUTCOME_STRUCT = f"struct({', '.join(OUTCOME_COLUMNS)})"


def with_stored_findings(reports: DataFrame) -> DataFrame:
    """Add a ``findings`` struct with one variant per evidence type; null for malformed JSON."""
    schema = ", ".join(f"{name} VARIANT" for name in FINDING_NAMES)
    return with_json_object(reports, "findings_json", schema, "findings")


def load_reports(lake: Lake, stored_reports: DataFrame) -> None:
    """Insert the ``stored_reports`` whose anomaly has no report in the lake yet."""
    index = ReportIndex(lake)
    table = index.reports
    old_folders = index.reports.folders_by_partition()
    if table.exists:
        existing = index.find(AnomalyIdSet(stored_reports))
        stored_reports = stored_reports.join(existing, "anomaly_id", "left_anti")
    table.append(stored_reports)
    changed_partitions = {
        p
        for p, folders in table.folders_by_partition().items()
        if folders != old_folders.get(p)
    }
    index.take_in(stored_reports, changed_partitions)


def save_reports(lake: Lake, saves: DataFrame) -> None:
    """Upsert completed reports into the reports table as if applied in ``save_id`` order.

    Invalid saves are quarantined instead of applied. The upsert is idempotent.
    """
    validated = saves.selectExpr(
        "save_id", *REPORT_COLUMNS, f"{REJECTION_REASON} AS refusal"
    )
    rejected = validated.filter("refusal IS NOT NULL")
    run_concurrently(
        lake.spark,
        lambda: _merge(ReportIndex(lake), validated.filter("refusal IS NULL")),
        lambda: insert_if_absent(
            lake.refused_reports(), rejected, ["save_id", "anomaly_id"]
        ),
    )


def _merge(index: ReportIndex, saves: DataFrame) -> None:
    """Upsert ``saves``, reading and rewriting only those reports' old and new date partitions."""
    table = index.reports
    net_changes = saves.groupBy("anomaly_id").agg(
        *exprs(
            f"min_by({_IDENTITY_STRUCT}, save_id) AS saved_identity",
            f"max_by({_OUTCOME_STRUCT}, save_id) AS saved_outcome",
        )
    )
    with cached(net_changes) as changes:
        saved_keys = changes.select("anomaly_id", "saved_outcome.investigated_at")
        old_partitions, new_partitions = run_concurrently(
            table.spark,
            lambda: index.dates_of(AnomalyIdSet(saved_keys)),
            lambda: table.partitions_of(saved_keys),
        )
        if not new_partitions:
            return
        affected_partitions = old_partitions | new_partitions
        existing = table.read(affected_partitions).selectExpr(
            "anomaly_id",
            f"{_IDENTITY_STRUCT} AS stored_identity",
            f"{_OUTCOME_STRUCT} AS stored_outcome",
        )
        merged = existing.join(changes, "anomaly_id", "full").selectExpr(
            "anomaly_id",
            "coalesce(stored_identity, saved_identity) AS kept",
            "coalesce(saved_outcome, stored_outcome) AS outcome",
        )
        table.replace(
            merged.select("anomaly_id", "kept.*", "outcome.*"), affected_partitions
        )
        index.take_in(saved_keys, affected_partitions)


def mark_investigated(lake: Lake, saves: DataFrame) -> None:
    """Mark the anomalies in ``saves`` as investigated so that they are not dispatched again.

    Marks are stored in a small side table to avoid rewriting the feed. They apply only until the
    next feed refresh, which reads the reports table instead and invalidates them.
    """
    marks = lake.feed_marks()
    sources = {"feed": str(lake.feed().version)}
    latest = saves.groupBy("anomaly_id").agg(
        *exprs("max_by(investigated_at, save_id) AS saved_at")
    )
    overwrite_partitions = () if marks.sources == sources else None
    marks.replace(
        latest.selectExpr("*", f"{marks.version}L AS version"),
        overwrite_partitions,
        sources=sources,
    )
