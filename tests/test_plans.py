"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tapelens.plans.monitor import CycleConfig
from tapelens.session import default_settings
from tests.compare import QUERIES
from tests.rows import NOW, minutes

# Skipped because other queries already cover all of their plans.
ITERATIVE_QUERIES = {
    "consumer_batch_log",
    "polls_to_alerts",
    "quotes_to_feed",
    "stream_closed_bars",
    "stream_late_quotes",
    "stream_price_moves",
    "stream_volume_alerts",
    "unstorable_bars",
}

# Two batches or cycles are enough to produce every distinct plan.
SHORT_RUN_OPTIONS = {
    "consumer_metrics": {"batches": 2},
    "stream_progress_log": {"batches": 2},
    "monitor_cycles": {"cycles": CycleConfig(NOW - minutes(5), NOW)},
}

# These broadcasts are bounded: one row per hour of the day and one per cluster, respectively.
FIXED_SIZE_BROADCASTS = {"expected_volume_model", "volume_profile_clusters"}


@pytest.fixture
def plan_of(spark, odd_dir, monkeypatch):
    """Capture the plans of a query's writes, checkpoints and result, with auto-broadcast off."""
    plans = []

    def record_plan(df) -> None:
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )

    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "write", property(lambda df: record_plan(df) or write(df))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: record_plan(df) or checkpoint(df)
    )

    def explain(name: str) -> str:
        plans.clear()
        with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            record_plan(
                QUERIES[name](spark, str(odd_dir), **SHORT_RUN_OPTIONS.get(name, {}))
            )
        return "\n".join(plans)

    return explain


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in ITERATIVE_QUERIES]
)
def test_no_cross_joins_unbounded_broadcasts_or_row_wise_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.findall(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert "BroadcastExchange" not in plan or name in FIXED_SIZE_BROADCASTS


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("volume_baseline", "GreaterThanOrEqual(bar_date,2025-02-21)"),
        ("price_anomalies", "GreaterThanOrEqual(bar_time,"),
        ("sector_summary", "GreaterThanOrEqual(bar_time,"),
        ("ask_context", "LessThan(investigated_at,"),
        ("model_health_tiles", "GreaterThan(called_at,"),
        ("filings_evidence", "GreaterThanOrEqual(filed_on,2025-03-06)"),
    ],
)
def test_time_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_unused_columns_are_pruned(plan_of):
    assert "struct<symbol:string,bar_time:timestamp>" in plan_of("symbol_coverage")
    assert "prompt" not in plan_of("decision_replay")
    assert "result_summary" not in plan_of("loop_health_tiles")


@pytest.mark.parametrize(
    "name", ["minute_bars", "quote_rejects", "ingest_counters", "report_parse"]
)
def test_json_is_parsed_in_one_operator_only(plan_of, name):
    assert sum("from_json(" in line for line in plan_of(name).splitlines()) == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("gold_bars", 0),
        ("latest_reports", 0),
        ("volume_baseline", 1),
        ("decision_replay", 1),
    ],
)
def test_no_unnecessary_shuffles(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "name", ["reports_by_symbol", "reports_by_severity", "anomaly_listing"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["evidence_triage", "investigation_steps", "peers_at_anomaly_time", "feed_changes"],
)
def test_silver_is_scanned_once_for_baseline_and_once_for_recent_bars(plan_of, name):
    assert (
        len(re.findall(r"^Location: .*silver_bars", plan_of(name), re.MULTILINE)) == 2
    )


def test_raw_payloads_are_not_shuffled_even_for_small_topics(plan_of):
    assert "Exchange" not in plan_of("quote_rejects")
