"""Database-style constraint checks: not null, unique keys and allowed values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tapelens.functions import exprs
from tapelens.functions.clock import utc_date, utc_hour, utc_minute, format_utc
from tapelens.functions.text import quoted, quoted_list
from tapelens.investigation.verdicts import ACTIONS, SEVERITIES

# Failure predicate for each Silver bar check. A null result does not count as a failure.
BAR_CHECKS = {
    "symbol_null": "symbol IS NULL",
    "bar_time_null": "bar_time IS NULL",
    "close_null": "close_price IS NULL",
    "volume_null": "volume IS NULL",
    "volume_not_positive": "volume <= 0",
    "price_not_positive": "least(open_price, high_price, low_price, close_price) <= 0",
    "price_order": """high_price < greatest(open_price, low_price, close_price)
        OR low_price > least(open_price, high_price, close_price)""",
    "calendar": f"""(bar_date = {utc_date("bar_time")} AND bar_hour = {utc_hour("bar_time")}
        AND bar_minute = {utc_minute("bar_time")}) IS NOT TRUE""",
}

ALLOWED_VALUES = {
    "severity": SEVERITIES,
    "confidence": SEVERITIES,
    "recommended_action": ACTIONS,
}


def check_bars(silver: DataFrame) -> DataFrame:
    """Return one row per check. Row-level checks share a scan; only the key check needs a shuffle."""
    result_structs = ", ".join(
        f"struct('{name}' AS check_name, count_if({predicate}) AS rows_failed)"
        for name, predicate in BAR_CHECKS.items()
    )
    row_checks = silver.selectExpr(
        "count(*) AS rows_checked", f"array({result_structs}) AS results"
    )
    key_check = (
        silver.groupBy("symbol", "bar_time")
        .agg(*exprs("count(*) AS copies"))
        .selectExpr(
            "'duplicate_key' AS check_name",
            "coalesce(sum(copies), 0) AS rows_checked",
            "coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS rows_failed",
        )
    )
    checks = key_check.unionByName(
        row_checks.selectExpr("rows_checked", "inline_outer(results)")
    )
    return checks.selectExpr("*", "rows_failed = 0 AS passed")


def check_report_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find values outside ``ALLOWED_VALUES`` in the report tables, with counts and time ranges."""
    stack_args = ", ".join(
        f"'{field}', IF({field} IN ({quoted_list(allowed)}), NULL, {field})"
        for field, allowed in ALLOWED_VALUES.items()
    )
    unpivoted_tables = (
        reports.selectExpr(
            f"{quoted(name)} AS table_name",
            f"stack({len(ALLOWED_VALUES)}, {stack_args}) AS (field_name, bad_value)",
            "anomaly_id",
            "investigated_at",
        )
        for name, reports in tables.items()
    )
    return (
        reduce(DataFrame.union, unpivoted_tables)
        .filter("bad_value IS NOT NULL")
        .groupBy("table_name", "field_name", "bad_value")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT anomaly_id) AS anomaly_count",
                "min(investigated_at) AS first_seen",
                "max(investigated_at) AS last_seen",
            )
        )
    )


def bar_conflicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find the (symbol, bar_time) keys that would be duplicated if ``incoming`` were appended."""
    key_text_expr = f"concat(symbol, '|', {format_utc('bar_time')})"
    return _find_key_conflicts(
        "bars", stored, incoming, ["symbol", "bar_time"], key_text_expr
    )


def report_conflicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find the anomalies that would have multiple reports if ``incoming`` were appended."""
    return _find_key_conflicts(
        "reports", stored, incoming, ["anomaly_id"], "anomaly_id"
    )


def _find_key_conflicts(
    target: str,
    stored: DataFrame,
    incoming: DataFrame,
    key_columns: list[str],
    key_text_expr: str,
) -> DataFrame:
    return (
        stored.selectExpr(*key_columns, "true AS is_stored")
        .union(incoming.selectExpr(*key_columns, "false AS is_stored"))
        .groupBy(*key_columns)
        .agg(*exprs("count_if(is_stored) AS stored_rows", "count(*) AS all_rows"))
        .filter("all_rows > 1")
        .selectExpr(
            f"'{target}' AS target",
            f"{key_text_expr} AS key_text",
            "stored_rows",
            "all_rows - stored_rows AS incoming_rows",
        )
    )
