"""Compare a named query's result with that of its reference SQL."""

import json
import math
from pathlib import Path

import duckdb

from tapelens import crosscheck
from tapelens.catalog import get_named_queries
from tapelens.sources.schemas import INPUT_TABLES

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in crosscheck.names()]

# JSON columns are parsed before comparison, since their formatting may differ.
JSON_COLUMNS = {
    "publish_quotes": "payload",
    "anomaly_feed": "context",
    "anomaly_detail": "context",
    "anomaly_listing": "context",
    "report_upsert": "react_steps",
    "reports_by_severity": "react_steps",
    "reports_by_symbol": "react_steps",
}


def rows_of(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, data_dir: Path) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = data_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def expected_rows(name: str, data_dir: Path) -> list[dict]:
    return run_sql(crosscheck.statement(name), data_dir)


def check_query(name: str, spark, data_dir: Path) -> None:
    assert_matches_sql(name, QUERIES[name](spark, str(data_dir)), data_dir)


def assert_matches_sql(name: str, df, data_dir: Path) -> None:
    actual = rows_of(df)
    expected = expected_rows(name, data_dir)
    for row in actual + expected:
        _normalize_row(name, row)
    assert_same_rows(actual, expected)


def _normalize_row(name: str, row: dict) -> None:
    if (column := JSON_COLUMNS.get(name)) and row[column] is not None:
        row[column] = json.loads(row[column])
    if name == "consume_quotes" and row["is_new"]:
        row["processed_at"] = None
    if name == "investigate_anomalies":
        row["findings_json"] = sorted(json.loads(row["findings_json"]))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, within a floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in actual_row
            if not _values_match(actual_row[key], expected_row[key])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _row_sort_key(row: dict) -> list[str]:
    exact_values = (
        value for value in row.values() if not isinstance(value, float | dict | list)
    )
    return [
        str(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in exact_values
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
