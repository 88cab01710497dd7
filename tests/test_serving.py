import pytest

from tapelens.serving import queries
from tests import odd_data
from tests.compare import rows_of
from tests.rows import collect_column


@pytest.mark.parametrize(
    ("severity", "expected"),
    [("high", ["r5", "r0"]), ("all", ["r1", "r3"]), ("x' OR 'a'='a", [])],
)
def test_severity_filter_is_case_insensitive(spark, odd_dir, severity, expected):
    reports = queries.reports_by_severity(spark, str(odd_dir), severity, limit=2)
    assert collect_column(reports, "anomaly_id", "list_rank") == expected


def test_filters_reports_by_symbol(spark, odd_dir):
    reports = queries.reports_by_symbol(spark, str(odd_dir), "aaa", limit=3)
    assert collect_column(reports, "list_rank") == [1, 2, 3]
    assert queries.reports_by_symbol(spark, str(odd_dir), "bbb").isEmpty()


def test_anomaly_listing_filters_by_investigation_status(spark, odd_dir):
    investigated_df = queries.anomaly_listing(spark, str(odd_dir), investigated=True)
    assert collect_column(investigated_df, "anomaly_id") == [odd_data.VOLUME_SPIKE_ID]
    most_urgent_df = queries.anomaly_listing(
        spark, str(odd_dir), investigated=False, limit=1
    )
    assert collect_column(most_urgent_df, "anomaly_id") == [
        odd_data.UNLISTED_PRICE_MOVE_ID
    ]


def test_ask_context_formats_fractional_seconds_and_nulls(spark, odd_dir):
    [row] = rows_of(queries.ask_context(spark, str(odd_dir), limit=2))
    body = "AAA — HIGH\nType: price_move\nHypothesis: None\nEvidence: None\nConclusion: None"
    first_ts = "[2025-03-13 12:00:00.120000+00:00]"
    second_ts = "[2025-03-13 12:00:00+00:00]"
    assert row["context"] == f"{first_ts} {body}\n\n{second_ts} {body}"
