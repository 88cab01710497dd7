"""Streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from dataclasses import replace
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapelens.config import DEFAULT_RULES
from tapelens.detection.queries import volume_baseline
from tapelens.ingest.consumer import consume, ingest_bronze
from tapelens.sources import schemas
from tapelens.sources.inputs import read_input, stream_parquet
from tapelens.sources.topics import FolderTopic
from tapelens.streaming import (
    alerts,
    bars,
    corrections,
    outcomes,
    quotes,
    rates,
    runner,
)
from tapelens.streaming.metrics import _observed
from tapelens.streaming.runner import StreamRun
from tests import odd_data
from tests.compare import assert_matches_sql, rows_of
from tests.rows import (
    NOW,
    at,
    by_key,
    collect_column,
    append_stream_file,
    message,
    minutes,
    quote,
)

TOPIC_JOBS = {
    "stream_quote_dedup": quotes.keep_unique_quotes,
    "stream_latest_quote": lambda *args: quotes.with_staleness(
        quotes.keep_latest_quotes(*args)
    ),
    "stream_quote_sessions": quotes.keep_quote_sessions,
    "stream_closed_bars": bars.keep_closed_bars,
    "stream_price_moves": lambda *args: alerts.run_price_alerts(*args, DEFAULT_RULES),
    "stream_publish_rate": rates.count_messages,
}


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(
        str(tmp_path / "checkpoint"), batch_size=17, read_size=1, state_partitions=2
    )


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "stream").mkdir()
    return tmp_path / "stream"


def run_with_restart(job, messages: list[dict], folder, lake, run):
    """Write the messages as six files in arrival order, restarting the job after the fifth."""
    ordered = sorted(messages, key=lambda row: (row["received_at"], row["message_id"]))
    *initial_chunks, last_chunk = batched(ordered, len(ordered) // 6 + 1)
    for chunk in initial_chunks:
        append_stream_file(folder, "quote_messages", list(chunk))
    job(FolderTopic(str(folder)), lake, run)
    append_stream_file(folder, "quote_messages", list(last_chunk))
    return job(FolderTopic(str(folder)), lake, replace(run, drain=True))


@pytest.mark.parametrize("name", TOPIC_JOBS)
def test_results_are_independent_of_batching_and_restarts(
    odd_dir, folder, lake, run, name
):
    result = run_with_restart(
        TOPIC_JOBS[name], odd_data.quote_messages(), folder, lake, run
    )
    assert not result.isEmpty()
    assert_matches_sql(name, result, odd_dir)


def test_restart_reuses_baseline_without_duplicate_alerts(
    spark, data_root, folder, lake, run
):
    data_dir = data_root / "sf0.001"
    baseline = volume_baseline(spark, str(data_dir))
    baselines = [baseline, baseline.limit(0)]

    def job(topic, *args):
        return alerts.run_volume_alerts(topic, baselines.pop(0), *args, DEFAULT_RULES)

    messages = rows_of(read_input(spark, data_dir, "quote_messages"))
    result = run_with_restart(job, messages, folder, lake, replace(run, batch_size=600))
    assert not result.isEmpty()
    assert_matches_sql("stream_volume_alerts", result, data_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_price_moves", "price_alerts"),
        ("stream_latest_quote", "latest_quotes"),
        ("stream_closed_bars", "late_quotes"),
    ],
)
def test_partially_failed_batch_is_replayed_without_duplicates(
    odd_dir, folder, lake, run, stop_before_commit, name, table
):
    append_stream_file(folder, "quote_messages", odd_data.quote_messages())
    run = replace(run, batch_size=40)
    stop_before_commit(table)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        TOPIC_JOBS[name](FolderTopic(str(folder)), lake, run)
    result = TOPIC_JOBS[name](FolderTopic(str(folder)), lake, replace(run, drain=True))
    assert_matches_sql(name, result, odd_dir)


def test_bars_close_on_arrival_time_and_late_quotes_are_stored_separately(
    folder, lake, run
):
    def ingest_and_get_bars(*messages: dict) -> dict:
        append_stream_file(folder, "quote_messages", list(messages))
        return by_key(
            bars.keep_closed_bars(FolderTopic(str(folder)), lake, run), "bar_time"
        )

    clock_skewed = quote(2, at("23:00"), received=at("17:01:30"), symbol="FAST")
    assert ingest_and_get_bars(quote(1, at("17:00:10"), 1), clock_skewed) == {}
    on_time = quote(3, at("17:00:20"), 2, at("17:01:59"))
    duplicate = quote(4, at("17:00:10"), 9)
    duplicate["received_at"] = at("17:01:59")
    late = quote(5, at("17:00:30"), 3, at("17:02:05"))
    closed = ingest_and_get_bars(on_time, duplicate, late, quote(6, at("17:02:00")))
    assert list(closed) == [at("17:00")]
    assert (closed[at("17:00")]["high_price"], closed[at("17:00")]["tick_count"]) == (
        2,
        2,
    )
    assert collect_column(lake.read("late_quotes"), "message_id") == [5]


def test_outlier_arrival_time_closes_no_bars_and_straggler_is_merged(folder, lake, run):
    def ingest_and_get_volumes(*messages: dict) -> list:
        append_stream_file(folder, "quote_messages", list(messages))
        return collect_column(
            bars.keep_closed_bars(FolderTopic(str(folder)), lake, run), "volume"
        )

    assert (
        ingest_and_get_volumes(
            quote(1, at("17:00:10")), quote(2, at("18:00"), symbol="FAST")
        )
        == []
    )
    others = message(4, "no quote", at("17:02")), quote(
        5, at("16:00"), received=at("17:02")
    )
    assert ingest_and_get_volumes(quote(3, at("17:00:20")), *others) == [20]
    assert ingest_and_get_volumes(quote(6, at("17:00:30"), 7, volume=5)) == [20]
    corrections.merge_late_quotes(lake, DEFAULT_RULES)
    corrected_bar = by_key(corrections.get_corrections(lake), "bar_change")["changed"]
    assert (corrected_bar["volume"], corrected_bar["close_price"]) == (25, 7)

    metrics = rows_of(
        lake.stream_metrics().filter("job = 'closed_bars'").orderBy("batch_id")
    )
    count_cols = (
        "message_count",
        "reject_count",
        "late_count",
        "straggler_count",
        "dropped_rows",
    )
    assert [sum(row[name] for row in metrics) for name in count_cols] == [6, 1, 1, 1, 0]
    assert (metrics[-1]["watermark"], metrics[-1]["state_rows"]) == (at("17:02"), 1)


def test_closed_bars_use_a_single_stateful_operator(odd_dir, folder, lake, run):
    append_stream_file(folder, "quote_messages", odd_data.quote_messages())
    run = replace(run, batch_size=None, drain=True)
    closed_df = bars.keep_closed_bars(FolderTopic(str(folder)), lake, run)
    assert [path.name for path in Path(run.checkpoint).glob("closed_bars/state/*")] == [
        "0"
    ]
    assert_matches_sql("stream_closed_bars", closed_df, odd_dir)


def test_non_windowed_streams_record_metrics(folder, lake, run):
    append_stream_file(
        folder, "quote_messages", [quote(1, NOW), message(2, "no quote")]
    )
    append_stream_file(
        folder, "quote_messages", [quote(3, at("16:00"), received=at("17:01"))]
    )
    consume(FolderTopic(str(folder)), lake, replace(run, batch_size=None))
    columns = (
        "job",
        "input_rows",
        "message_count",
        "reject_count",
        "late_count",
        "arrived_through",
    )
    metrics = rows_of(lake.stream_metrics().orderBy("batch_id").select(*columns))
    assert [tuple(row.values()) for row in metrics] == [
        ("silver", 2, 2, 1, 0, NOW),
        ("silver", 1, 1, 0, 1, at("17:01")),
    ]


def test_fixed_size_batches_record_metrics_exactly_once_across_restart(
    folder, lake, run, monkeypatch
):
    observed_counts = []

    def fail_on_first_call(messages) -> dict:
        counts = _observed(messages)
        observed_counts.append(counts.get("message_count", 0))
        if len(observed_counts) == 1:
            raise RuntimeError("stopped on purpose")
        return counts

    monkeypatch.setattr("tapelens.streaming.metrics._observed", fail_on_first_call)
    late = quote(3, at("16:00"), received=at("17:01"))
    append_stream_file(
        folder, "quote_messages", [quote(1, NOW), message(2, "no quote"), late]
    )
    topic = FolderTopic(str(folder))
    run = replace(run, batch_size=2)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        ingest_bronze(topic, lake, run)
    ingest_bronze(topic, lake, run)

    # The replayed batch has nothing left to write, so only it needs a separate count job.
    assert observed_counts == [2, 0, 1]
    columns = (
        "job",
        "batch_id",
        "message_count",
        "reject_count",
        "late_count",
        "arrived_through",
    )
    metrics_df = lake.stream_metrics().filter(
        "input_rows IS NULL AND started_at IS NOT NULL"
    )
    assert sorted(
        tuple(row.values()) for row in rows_of(metrics_df.select(*columns))
    ) == [
        ("bronze", 0, 2, 1, 0, NOW),
        ("bronze", 1, 1, 0, 1, at("17:01")),
    ]


def test_price_alerts_send_only_required_columns_to_python(
    folder, lake, run, monkeypatch
):
    inputs, lag = [], alerts.with_earlier_close
    monkeypatch.setattr(
        alerts, "with_earlier_close", lambda df: inputs.append(df) or lag(df)
    )
    append_stream_file(
        folder,
        "quote_messages",
        [quote(n, NOW + minutes(n), 100 + n) for n in range(7)],
    )
    run = replace(run, drain=True)
    alerts_df = alerts.run_price_alerts(
        FolderTopic(str(folder)), lake, run, DEFAULT_RULES
    )
    assert inputs[0].columns == ["symbol", "bar_time", "close_price", "volume"]
    assert collect_column(alerts_df, "close_5min_ago") == [100, 101]


def test_batch_updates_state_only_for_its_own_symbols(spark, folder, lake, run):
    initial = [quote(n, NOW, symbol=f"S{n}") for n in range(4)]
    rising = [
        quote(10 + n, NOW + minutes(2 * n), 100 + n, symbol="S0") for n in range(1, 7)
    ]
    append_stream_file(folder, "quote_messages", initial + rising)
    run = replace(run, batch_size=5, drain=True)
    alerts_df = alerts.run_price_alerts(
        FolderTopic(str(folder)), lake, run, DEFAULT_RULES
    )
    assert collect_column(alerts_df, "close_5min_ago") == [100, 101]

    state_reader = spark.read.format("statestore").options(
        operatorId=0, stateVarName="closes"
    )
    change_feed_reader = state_reader.options(readChangeFeed=True, changeStartBatchId=0)
    changes = change_feed_reader.load(f"{run.checkpoint}/price_alerts")
    writes = (
        changes.selectExpr("key.symbol", "batch_id")
        .distinct()
        .groupBy("symbol")
        .count()
    )
    assert dict(writes.collect()) == {"S0": 3, "S1": 1, "S2": 1, "S3": 1}


def test_bar_round_trips_through_python_as_a_single_field(spark, folder, lake, run):
    closes = [1e-4, 123.4567, 1e22, 5.0, 7.0, 8.0, 9.0, 10.0]
    edge_values = {"sector": 'a "b" é', "volume": 2**63 - 1}
    messages = [
        quote(n, NOW + minutes(n), close, **edge_values)
        for n, close in enumerate(closes)
    ]
    append_stream_file(folder, "quote_messages", messages)
    plans, output_bars = [], []

    def lag_and_capture_plan(closed_df):
        lagged_df = alerts.with_earlier_close(closed_df)
        plans.append(lagged_df._jdf.queryExecution().analyzed().toString())
        return lagged_df

    def capture_output(lagged_df):
        output_bars.extend(rows_of(lagged_df.orderBy("bar_time")))
        return bars.CLOSED_BAR_OUTPUTS["closed_bars"](lagged_df)

    run = replace(run, drain=True)
    job = bars.build_bar_job(
        "lagged", lake, run, {"closed_bars": capture_output}, lag_and_capture_plan
    )
    bars.run_window_job(job, FolderTopic(str(folder)), lake, run)
    [plan_node] = [
        line for line in plans[0].splitlines() if "TransformWithState" in line
    ]
    assert "open_price" not in plan_node and "bar#" in plan_node
    assert [bar["close_price"] for bar in output_bars] == closes
    assert [bar["close_5min_ago"] for bar in output_bars] == [None] * 5 + closes[:3]
    assert all(edge_values.items() <= bar.items() for bar in output_bars)


def test_deduplication_keeps_lowest_message_id_regardless_of_read_order(
    folder, lake, run
):
    append_stream_file(
        folder, "quote_messages", [quote(1, at("16:00")), quote(9, NOW, 9)]
    )
    append_stream_file(
        folder, "quote_messages", [quote(2, NOW, None), quote(8, at("16:00"), 8)]
    )
    deduped_df = quotes.keep_unique_quotes(
        FolderTopic(str(folder)), lake, replace(run, batch_size=None)
    )
    assert dict(deduped_df.select("message_id", "close_price").collect()) == {
        1: 100,
        2: None,
    }


@pytest.mark.parametrize(
    "name", ["stream_closed_bars", "stream_price_moves", "stream_quote_sessions"]
)
def test_files_with_overlapping_time_ranges_drop_no_quotes(
    odd_dir, folder, lake, run, name
):
    for part in range(3):
        append_stream_file(folder, "quote_messages", odd_data.quote_messages()[part::3])
    result = TOPIC_JOBS[name](
        FolderTopic(str(folder)),
        lake,
        replace(run, batch_size=30, drain=True, state_partitions=3),
    )
    assert_matches_sql(name, result, odd_dir)
    assert not lake.stragglers().exists
    assert {path.name for path in Path(run.checkpoint).glob("*/state/0/[0-9]*")} == {
        "0",
        "1",
        "2",
    }


def test_large_backlog_is_aggregated_across_multiple_tasks(
    spark, folder, lake, run, monkeypatch
):
    monkeypatch.setattr(runner, "TOPIC_BYTES_PER_TASK", 2000)
    monkeypatch.setattr(rates, "COUNTS_PER_TASK", 100)
    append_stream_file(
        folder, "quote_messages", [message(n, None, key=f"S{n}") for n in range(4000)]
    )
    rate_df = rates.count_messages(FolderTopic(str(folder)), lake, run)
    files = Path(lake.message_counts().path).rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 1000
    nodes = rate_df._jdf.queryExecution().executedPlan().toString().strip().splitlines()
    assert (
        "Exchange"
        in [node for node in nodes if "Exchange" in node or "Aggregate" in node][-1]
    )
    assert (
        collect_column(rate_df, "active_keys")
        == collect_column(rate_df, "quotes_per_minute")
        == [4000]
    )


def test_straggler_extends_or_merges_emitted_sessions(folder, lake, run):
    def ingest_and_get_session_sizes(*messages: dict, drain: bool = False) -> list[int]:
        append_stream_file(folder, "quote_messages", list(messages))
        sessions = quotes.keep_quote_sessions(
            FolderTopic(str(folder)), lake, replace(run, drain=drain)
        )
        return collect_column(
            sessions.filter("symbol = 'AAA'"), "quote_count", "first_received_at"
        )

    others = (quote(n, at("10:06"), symbol="BBB") for n in (2, 3))
    assert ingest_and_get_session_sizes(quote(1, at("10:00")), *others) == [1]
    assert ingest_and_get_session_sizes(
        quote(4, at("10:04")), quote(5, at("10:09")), drain=True
    ) == [3]
    assert ingest_and_get_session_sizes(quote(6, at("18:00")), drain=True) == [3, 1]
    assert collect_column(lake.read("stragglers"), "message_id") == [4, 6]


def test_session_continues_across_batch_boundary_at_exact_gap_limit(folder, lake, run):
    tied = quote(2, at("10:05"), symbol="BBB"), quote(3, at("10:05"))
    append_stream_file(folder, "quote_messages", [quote(1, at("10:00")), *tied])
    run = replace(run, batch_size=2, drain=True)
    sessions = quotes.keep_quote_sessions(FolderTopic(str(folder)), lake, run)
    assert (
        collect_column(sessions, "quote_count", "symbol") == [2, 1]
        and not lake.stragglers().exists
    )


def test_drained_stream_cannot_be_resumed(folder, lake, run):
    quotes.keep_quote_sessions(FolderTopic(str(folder)), lake, replace(run, drain=True))
    with pytest.raises(ValueError, match="drained"):
        quotes.keep_quote_sessions(FolderTopic(str(folder)), lake, run)


@pytest.mark.parametrize("name", TOPIC_JOBS)
def test_empty_topic_produces_empty_table(folder, lake, run, name):
    assert TOPIC_JOBS[name](FolderTopic(str(folder)), lake, run).isEmpty()


def test_dispatch_rate_includes_late_tasks(spark, odd_dir, folder, lake, run):
    tasks = stream_parquet(spark, str(folder), schemas.INVESTIGATION_TASKS, 1)
    for chunk in batched(reversed(odd_data.investigation_tasks()), 5):
        append_stream_file(folder, "investigation_tasks", list(chunk))
        rate_df = rates.run_dispatch_rate(tasks, lake, run)
    assert_matches_sql("stream_dispatch_rate", rate_df, odd_dir)
    assert not list(Path(run.checkpoint).glob("*/state"))


def test_new_checkpoint_recomputes_rates(spark, odd_dir, tmp_path, lake):
    append_stream_file(
        tmp_path / "tasks", "investigation_tasks", odd_data.investigation_tasks()
    )
    append_stream_file(tmp_path / "topic", "quote_messages", odd_data.quote_messages())
    tasks = stream_parquet(spark, str(tmp_path / "tasks"), schemas.INVESTIGATION_TASKS)
    for checkpoint in ("lost", "new"):
        run = StreamRun(str(tmp_path / checkpoint))
        dispatch_rate_df = rates.run_dispatch_rate(tasks, lake, run)
        publish_rate_df = rates.count_messages(
            FolderTopic(str(tmp_path / "topic")), lake, run
        )
    assert_matches_sql("stream_dispatch_rate", dispatch_rate_df, odd_dir)
    assert_matches_sql("stream_publish_rate", publish_rate_df, odd_dir)


def test_tasks_and_saves_join_regardless_of_arrival_order(
    spark, odd_dir, tmp_path, lake, run
):
    all_tasks = odd_data.investigation_tasks()
    all_saves = odd_data.report_saves()
    for half in (0, 1):
        append_stream_file(
            tmp_path / "tasks", "investigation_tasks", all_tasks[half::2]
        )
        append_stream_file(tmp_path / "saves", "report_saves", all_saves[1 - half :: 2])
        tasks = stream_parquet(
            spark, str(tmp_path / "tasks"), schemas.INVESTIGATION_TASKS
        )
        saves = stream_parquet(spark, str(tmp_path / "saves"), schemas.REPORT_SAVES)
        result = outcomes.run_task_outcomes(tasks, saves, lake, run)
    assert_matches_sql("stream_task_outcomes", result, odd_dir)
    outcomes_by_task = by_key(result, "task_id")
    assert (outcomes_by_task[11]["answer_seconds"], outcomes_by_task[0]["save_id"]) == (
        420,
        -2,
    )


def test_stream_shuffle_partitions_default_to_core_count(
    spark, folder, lake, run, monkeypatch
):
    session, partition_counts = spark.newSession(), []
    session.conf.unset(runner.SHUFFLE_PARTITIONS_KEY)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    append_stream_file(folder, "quote_messages", [quote(1, NOW)])
    writer = runner.foreach_batch(
        FolderTopic(str(folder)).stream(session),
        lambda df, _: partition_counts.append(
            df.sparkSession.conf.get(runner.SHUFFLE_PARTITIONS_KEY)
        ),
    )
    runner.run_streams(
        replace(lake, spark=session), StreamRun(run.checkpoint), noting=writer
    )
    assert partition_counts == ["12"]
