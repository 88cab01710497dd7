"""End-to-end tests that run CLI commands against a data lake."""

import pyarrow.parquet as pq
import pytest

from tapelens.cli import COMMANDS, QUERIES, main
from tapelens.plans.chains import feed_with_origin
from tapelens.sources.lake import TABLE_NAMES
from tests import odd_data
from tests.compare import assert_matches_sql
from tests.rows import NOW, collect_column


@pytest.fixture
def run(spark, odd_dir, lake, tmp_path, capsys):
    """Provide a helper that runs a CLI command with default test options and returns its stdout."""

    def run_command(name: str, *args: str, now: str = NOW.isoformat()) -> str:
        defaults = {
            "lake": lake.root,
            "data": odd_dir,
            "now": now,
            "checkpoint": tmp_path / "checkpoints" / name,
            "model-path": tmp_path / "model",
            "topic": odd_dir / "quote_messages.parquet",
            "polls": odd_dir / "quote_polls.parquet",
            "watchlist": odd_dir / "watchlist.parquet",
            "bars": odd_dir / "silver_bars.parquet",
            "reports": odd_dir / "investigation_reports.parquet",
            "saves": odd_dir / "report_saves.parquet",
            "tasks": odd_dir / "investigation_tasks.parquet",
            "calls": odd_dir / "model_calls.parquet",
        }
        options = [
            f"--{key}={value}"
            for key, value in defaults.items()
            if key in COMMANDS[name][1]
        ]
        main([name, *options, *args])
        return capsys.readouterr().out

    return run_command


def test_list_queries_prints_every_query(capsys):
    main(["list-queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_table_names_resolve_to_distinct_paths(lake):
    assert len({lake.named(name).path for name in TABLE_NAMES}) == len(TABLE_NAMES)


def test_query_prints_results_or_writes_parquet(run, tmp_path):
    assert "price_order" in run("query", "--name=silver_checks")
    run("query", "--name=silver_checks", f"--out={tmp_path / 'checks'}")
    assert pq.read_table(tmp_path / "checks").num_rows == 9


def test_investigation_workflow_end_to_end(run, lake):
    run("load-bars")
    run("load-reports")
    assert "anomaly_feed" in run("refresh")
    run("dispatch", "--limit=3")
    run("investigate", "--max-steps=3")
    run("investigate")
    queued_ids = collect_column(lake.queues().read(), "anomaly_id")
    assert (
        collect_column(lake.current_feed().filter("marked"), "anomaly_id") == queued_ids
    )
    synthesis_calls = lake.traces().read().filter("call_type NOT LIKE 'decide%'")
    assert collect_column(synthesis_calls, "success") == [True] * 3

    run("refresh")
    assert all(
        anomaly_id in run("anomalies", "--investigated") for anomaly_id in queued_ids
    )
    assert "by rule" in run("reports", "--symbol=007")
    assert "list_position" in run("report-filings") and "anomalous_peers" in run(
        "report-peers"
    )
    assert "007" in run("ask", "--question=What explains the move?")
    expected_metrics = {
        "data": "pending",
        "model": "latency",
        "loop": "override",
        "reports": "unrated",
    }
    assert all(
        metric in run("status", f"--of={kind}")
        for kind, metric in expected_metrics.items()
    )
    assert "|3 " in run("sql", "--statement=SELECT count(*) FROM queues")
    assert "success" in run("show", "--table=refresh_runs")
    run("compact", "--table=refresh_runs")
    assert len(lake.refresh_runs().read().inputFiles()) == 1
    assert run("stale-paths", "--table=refresh_runs").count("write=") == 2


def test_catch_up_recovers_from_failure_and_is_idempotent(
    run, lake, odd_dir, stop_before_commit
):
    run("load-bars")
    run("load-reports")
    stop_before_commit("gold/volume_baseline")
    with pytest.raises(RuntimeError):
        run("catch-up", now="2025-03-14T14:30")
    for _ in range(2):
        run("catch-up", now="2025-03-14T10:30-04:00")
        feed = feed_with_origin(lake).drop("context", "investigated_at", "detected_at")
        assert_matches_sql("quotes_to_feed", feed, odd_dir)


def test_remaining_jobs_populate_output_tables(run, lake, tmp_path):
    run("load-bars")
    run("refresh")
    commands_by_table = {
        "lost_tasks": ["replay"],
        "refused_reports": ["save-reports"],
        "traces": ["append-traces"],
        "bronze": ["bronze"],
        "unique_quotes": ["live", "--job=unique-quotes"],
        "price_alerts": ["price-alerts", "--drain"],
        "progress_log": ["closed-bars"],
        "corrected_bars": ["correct"],
        "report_changes": ["stream-saves", "--batch-size=5"],
        "dispatch_rates": ["dispatch-rate"],
        "task_outcomes": ["task-outcomes"],
        "anomaly_history": ["backfill", "--first=2025-03-12"],
        "baselines": ["load-baseline"],
    }
    for table, command in commands_by_table.items():
        run(*command)
        assert not lake.named(table).read().isEmpty()
    run("volume-alerts", "--drain")
    assert collect_column(lake.read("volume_alerts"), "symbol") == ["BBB"]
    run("publish", f"--topic={tmp_path / 'topic'}")
    assert pq.read_table(tmp_path / "topic").num_rows == 3
    run("polls-to-alerts", f"--topic={tmp_path / 'topic'}")
    assert pq.read_table(tmp_path / "topic").num_rows == 3
    assert "bars_and_alerts" in run("stream-metrics")
    assert odd_data.PRICE_MOVE_ID in run(
        "find-report", "--anomaly", odd_data.PRICE_MOVE_ID, "absent"
    )
    run("train-severity")
    assert "predicted_severity" in run("score-severity")


def test_replay_excludes_future_bars_and_next_refresh_catches_up(run, lake, odd_dir):
    run("load-bars")
    run("refresh", "--replay", now="2025-03-13T16:30")
    feed = lake.current_feed()
    assert not feed.isEmpty() and feed.filter("bar_time >= detected_at").isEmpty()
    run("refresh")
    assert_matches_sql("gold_bars", lake.read("gold_bars").drop("trade_date"), odd_dir)
