"""Health metrics for the data, the model and the investigation loop."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tapelens.config import as_utc
from tapelens.functions import exprs
from tapelens.functions.clock import timestamp_literal, is_same_day, utc_date
from tapelens.functions.numbers import safe_divide, round_half_up
from tapelens.investigation.verdicts import SEVERITIES

FRESHNESS_WINDOW = timedelta(minutes=5)
HEALTH_WINDOW = timedelta(hours=24)


def daily_report_stats(reports: DataFrame, now: datetime) -> DataFrame:
    """Return daily report counts by severity, with average durations. Today always has a row."""
    with_date = reports.selectExpr("*", f"{utc_date('investigated_at')} AS _day")
    today_placeholder = reports.sparkSession.sql(
        f"SELECT DATE '{as_utc(now).date()}' AS _day"
    )
    severity_counts = {
        f"{name.lower()}_count": f"count_if(severity = '{name}')" for name in SEVERITIES
    }

    def rounded_avg(column: str) -> str:
        return round_half_up(f"try_divide(sum({column}), count({column}))", 2)

    return (
        with_date.unionByName(today_placeholder, allowMissingColumns=True)
        .groupBy(*exprs("_day AS report_date"))
        .agg(
            *exprs(
                "count(investigated_at) AS total_reports",
                *(
                    f"{count_expr} AS {name}"
                    for name, count_expr in severity_counts.items()
                ),
                f"count(investigated_at) - {' - '.join(severity_counts.values())} AS unrated_count",
                f"{rounded_avg('total_time_seconds')} AS avg_investigation_seconds",
                f"{rounded_avg('llm_time_seconds')} AS avg_llm_seconds",
            )
        )
    )


def severity_breakdown(reports: DataFrame, now: datetime) -> DataFrame:
    """Count today's reports by severity."""
    reports_today = reports.filter(is_same_day("investigated_at", now))
    return reports_today.groupBy("severity").agg(*exprs("count(*) AS report_count"))


def data_health(
    silver: DataFrame, reports: DataFrame, feed: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with the last quote time and counts of recent bars, today's reports and pending anomalies."""
    freshness = silver.selectExpr(
        "unix_millis(max(bar_time)) AS last_quote_ms",
        f"count_if(bar_time > {timestamp_literal(now - FRESHNESS_WINDOW)}) AS bars_last_5_min",
    )
    rows_by_metric = {
        "investigations_today": reports.filter(is_same_day("investigated_at", now)),
        "pending_anomalies": feed.filter("NOT investigated"),
    }
    return freshness.withColumns(
        {
            name: rows.selectExpr("count(*)").scalar()
            for name, rows in rows_by_metric.items()
        }
    )


def model_health(calls: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the 24-hour call count, average successful-call latency and success rate."""
    success_latency = "IF(success, latency_ms, NULL)"
    avg_latency = safe_divide(f"sum({success_latency})", f"count({success_latency})")
    return calls.filter(
        f"called_at > {timestamp_literal(now - HEALTH_WINDOW)}"
    ).selectExpr(
        "count(*) AS call_count",
        f"CAST(round({avg_latency}) AS BIGINT) AS avg_latency_ms",
        f"{round_half_up(safe_divide('100 * count_if(success)', 'count(*)'), 1)} AS success_rate_pct",
    )


def loop_health(reports: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the 24-hour average steps per investigation and decision override rate."""
    steps = "IF(steps_taken > 0, steps_taken, NULL)"
    overrides = "filter(react_steps.rationale, rationale -> rationale = 'override')"
    totals = reports.filter(
        f"investigated_at > {timestamp_literal(now - HEALTH_WINDOW)}"
    ).selectExpr(
        f"{round_half_up(safe_divide(f'sum({steps})', f'count({steps})'), 1)} AS avg_steps",
        "coalesce(sum(array_size(react_steps.rationale)), 0) AS step_count",
        f"coalesce(sum(array_size({overrides})), 0) AS override_count",
    )
    override_rate = round_half_up(safe_divide("100 * override_count", "step_count"), 1)
    return totals.selectExpr("*", f"{override_rate} AS override_rate_pct")
