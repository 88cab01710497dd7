"""Tests for the polls-to-alerts pipeline, its progress log and late-quote corrections."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tapelens.config import DEFAULT_RULES
from tapelens.detection.queries import volume_baseline
from tapelens.ingest.producer import publish_cycles
from tapelens.plans.live import polls_to_alerts
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import Lake
from tapelens.sources.topics import FolderTopic, input_topic
from tapelens.streaming.alerts import build_alerting_job, live_results
from tapelens.streaming.bars import keep_closed_bars
from tapelens.streaming.corrections import get_corrections, merge_late_quotes
from tapelens.streaming.runner import StreamRun
from tapelens.streaming.windows import run_window_job
from tests.compare import assert_matches_sql, rows_of
from tests.rows import (
    NOW,
    at,
    make_bar_series,
    by_key,
    collect_column,
    minutes,
    quote,
    write_data,
)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), drain=True, state_partitions=2)


def test_future_dated_poll_causes_no_late_quotes_regardless_of_batching(
    spark, data_root, lake, run, tmp_path, stop_before_commit
):
    table_names = "quote_polls", "watchlist", "silver_bars"
    tables = {
        name: rows_of(read_input(spark, data_root / "sf0.01", name))
        for name in table_names
    }
    cycles = sorted({poll["cycle_at"] for poll in tables["quote_polls"]})[:3]
    tables["quote_polls"] = [
        poll for poll in tables["quote_polls"] if poll["cycle_at"] in cycles
    ]
    future_poll = {
        "poll_id": -1,
        "cycle_at": cycles[0],
        "fetched_at": cycles[0] + minutes(60),
    }
    future_poll |= {"symbol": "FAST", "history": [{"close_price": 1.0, "volume": 1}]}
    tables["quote_polls"].append(future_poll)
    data_dir = write_data(tmp_path / "data", **tables)
    polls, watchlist = (read_input(spark, data_dir, name) for name in table_names[:2])
    baseline = volume_baseline(spark, str(data_dir))
    topic = FolderTopic(str(tmp_path / "topic"))

    stop_before_commit("live/closed_bars")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        polls_to_alerts(polls, watchlist, baseline, topic, lake, run, DEFAULT_RULES)
    per_cycle_results = polls_to_alerts(
        polls, watchlist, baseline, topic, lake, run, DEFAULT_RULES
    )
    assert_matches_sql("polls_to_alerts", per_cycle_results, data_dir)
    assert collect_column(per_cycle_results.filter("symbol = 'FAST'"), "bar_time") == [
        future_poll["fetched_at"]
    ]
    assert not lake.stragglers().exists and lake.read("progress_log").count() == len(
        cycles
    )

    backlog_lake = Lake(spark, str(tmp_path / "other"))
    topic = FolderTopic(str(tmp_path / "other topic"))
    assert list(publish_cycles(polls, watchlist, topic)) == cycles
    run = replace(run, checkpoint=backlog_lake.path("checkpoint"))
    run_window_job(
        build_alerting_job(baseline, backlog_lake, run, DEFAULT_RULES),
        topic,
        backlog_lake,
        run,
    )
    assert_matches_sql("polls_to_alerts", live_results(backlog_lake), data_dir)


def test_each_batch_is_logged_once_and_writes_bars_before_next_batch(
    spark, data_root, lake, run, stop_before_commit
):
    data_dir = data_root / "sf0.001"
    topic = input_topic(str(data_dir))
    run = replace(run, batch_size=-(-topic.read(spark).count() // 10), upkeep_every=7)
    stop_before_commit("live/progress_log")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        keep_closed_bars(topic, lake, run)
    closed_by_first_batch = lake.read("closed_bars").count()
    assert_matches_sql(
        "stream_closed_bars", keep_closed_bars(topic, lake, run), data_dir
    )

    log = lake.read("progress_log")
    progress = log.drop("straggler_count", "duration_seconds", "received_date")
    assert_matches_sql("batch_progress", progress, data_dir)
    assert (
        collect_column(log, "closed_bars", "batch_number")[0]
        == closed_by_first_batch
        > 0
    )
    assert min(collect_column(log, "duration_seconds")) > 0


def test_late_quote_merge_is_consistent_across_batching_replays_and_failures(
    spark, lake, run, tmp_path, stop_before_commit
):
    first_day = at("2025-03-11 17:00")
    previous_day = at("2025-03-12 17:00")
    late_arrival = at("23:00")
    closes = enumerate([100, 90, 100, 100, 100])
    messages = [
        quote(5, first_day, symbol="EARLY"),
        *(quote(10 + n, previous_day + minutes(2 * n), close) for n, close in closes),
        quote(20, NOW),
        quote(21, NOW + minutes(1), symbol="GONE"),
        quote(22, NOW + minutes(2), symbol="BBB"),
        # Late quotes: a bar between two others, a first copy with a null close, a spike, a duplicate.
        quote(30, previous_day + minutes(5), received=late_arrival),
        quote(1, NOW + minutes(1), None, late_arrival, symbol="GONE"),
        quote(31, at("17:02:30"), received=late_arrival, symbol="BBB", volume=900),
        quote(32, NOW, 7, late_arrival),
    ]
    baseline_bars = make_bar_series("BBB", previous_day, volumes=[8, 9, 10, 11, 12])
    data_dir = write_data(
        tmp_path / "data", quote_messages=messages, silver_bars=baseline_bars
    )
    job = build_alerting_job(
        volume_baseline(spark, str(data_dir)), lake, run, DEFAULT_RULES
    )
    run_window_job(job, input_topic(str(data_dir)), lake, run)

    late_quotes = lake.read("late_quotes")
    lake.late_quotes().replace(late_quotes.filter("message_id != 30"))
    merge_late_quotes(lake, DEFAULT_RULES)
    unaffected_partitions = {("2025-03-11",), ("2025-03-13",)}
    folders_before = lake.corrected_bars().folders(unaffected_partitions)
    lake.late_quotes().append(late_quotes.filter("message_id = 30"))
    stop_before_commit("corrected/price_alerts")
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        merge_late_quotes(lake, DEFAULT_RULES)
    for _ in range(2):
        merge_late_quotes(lake, DEFAULT_RULES)

    assert_matches_sql("late_quote_corrections", get_corrections(lake), data_dir)
    assert_matches_sql("live_results", live_results(lake), data_dir)
    assert lake.corrected_bars().folders(unaffected_partitions) == folders_before
    corrections = by_key(get_corrections(lake), "bar_change")
    assert (corrections["added"]["symbol"], corrections["removed"]["symbol"]) == (
        "AAA",
        "GONE",
    )
    assert (
        corrections["same"]["old_move_pct"],
        corrections["same"]["new_move_pct"],
    ) == (None, 11.111)
    assert (
        corrections["changed"]["old_zscore"] is None
        and corrections["changed"]["new_zscore"] > 4
    )
