"""Ranked lists of reports, anomalies and model calls, with deterministic tie-breaking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelens.detection.feed import urgency_order
from tapelens.functions.json import as_json
from tapelens.functions.text import quoted_list
from tapelens.investigation.verdicts import SEVERITIES, VERDICT_FIELDS
from tapelens.operators.ranking import top_n, top_n_per_group

ANY_SEVERITY = "ALL"

_REACT_STEPS_JSON = f"{as_json('react_steps')} AS react_steps"


def newest_first() -> list[Column]:
    return [F.desc("investigated_at"), F.asc("anomaly_id")]


def latest_reports(reports: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest reports, with long text fields truncated for display in a table."""
    return top_n(reports, newest_first(), limit).selectExpr(
        "list_rank",
        "anomaly_id",
        "investigated_at",
        "symbol",
        "anomaly_type",
        "severity",
        "steps_taken",
        "left(hypothesis, 80) AS hypothesis",
        "confidence",
        "left(recommended_action, 60) AS recommended_action",
    )


def reports_by_severity(
    reports: DataFrame, severity: str | None = None, limit: int = 20
) -> DataFrame:
    """Return the latest reports for each severity, plus an ``ALL`` group across severities.

    Args:
        severity: Return only this group (case-insensitive).
    """
    if severity is None:
        groups_expr = f"""IF(severity IN ({quoted_list(SEVERITIES)}),
            array(severity, '{ANY_SEVERITY}'), array('{ANY_SEVERITY}'))"""
        tagged_reports = reports.selectExpr(
            "*", f"explode({groups_expr}) AS severity_filter"
        )
    else:
        tagged_reports = reports.withColumn("severity_filter", F.lit(severity.upper()))
        tagged_reports = tagged_reports.filter(
            f"severity_filter = '{ANY_SEVERITY}' OR severity = severity_filter"
        )
    return top_n_per_group(
        tagged_reports, ["severity_filter"], newest_first(), limit
    ).selectExpr(
        "severity_filter",
        "list_rank",
        "anomaly_id",
        "report_id",
        "symbol",
        "sector",
        "anomaly_type",
        *VERDICT_FIELDS,
        "investigated_at",
        "total_time_seconds",
        "steps_taken",
        _REACT_STEPS_JSON,
    )


def reports_by_symbol(
    reports: DataFrame, symbol: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the latest reports for each symbol, or only for ``symbol`` (upper-cased) if given."""
    if symbol is not None:
        reports = reports.filter(F.col("symbol") == symbol.upper())
    return top_n_per_group(reports, ["symbol"], newest_first(), limit).selectExpr(
        "symbol",
        "list_rank",
        "anomaly_id",
        "report_id",
        "anomaly_type",
        *VERDICT_FIELDS,
        "investigated_at",
        "steps_taken",
        _REACT_STEPS_JSON,
    )


def anomaly_listing(
    feed: DataFrame, investigated: bool | None = None, limit: int = 20
) -> DataFrame:
    """Return the most urgent anomalies per investigation status, optionally for one status only."""
    if investigated is not None:
        feed = feed.filter(F.col("investigated") == investigated)
    return top_n_per_group(feed, ["investigated"], urgency_order(), limit).selectExpr(
        "investigated",
        "list_rank",
        "anomaly_id",
        "symbol",
        "sector",
        "anomaly_type",
        "anomaly_score",
        "severity_score",
        "severity_label",
        "context",
        "detected_at",
        "investigated_at",
    )


def feed_panel(feed: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most urgent anomalies, regardless of investigation status."""
    return top_n(feed, urgency_order(), limit).selectExpr(
        "list_rank",
        "anomaly_id",
        "symbol",
        "anomaly_type",
        "severity_label",
        "round(anomaly_score, 2) AS score",
        "investigated",
    )


def recent_calls(calls: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent model calls."""
    return top_n(calls, [F.desc("called_at"), F.desc("call_id")], limit).selectExpr(
        "list_rank",
        "call_id",
        "called_at",
        "symbol",
        "call_type",
        "input_tokens",
        "output_tokens",
        "latency_ms",
        "success",
    )
