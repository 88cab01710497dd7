"""Tests for anomaly investigation. All model responses are synthetic."""

import json
from pathlib import Path

import pytest

from tapelens.config import DEFAULT_LIMITS, DetectionConfig, StepLimits
from tapelens.detection.queries import anomaly_feed
from tapelens.evidence.queries import load_anomalies_and_evidence, sector_peers_evidence
from tapelens.investigation import decisions, grounds, queries
from tapelens.investigation.dispatch import dispatch
from tapelens.investigation.reports import load_reports, mark_investigated, save_reports
from tapelens.investigation.traces import append_traces
from tapelens.investigation.verdicts import parse_syntheses
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import Lake
from tests import odd_data
from tests.compare import assert_matches_sql, assert_same_rows, expected_rows, rows_of
from tests.rows import NOW, at, by_key, call, collect_column, make_df, minutes

HISTORY, PEERS, FILINGS, OPTIONS = decisions.TOOLS

VALIDATION_CASES = [
    (0, None, HISTORY, "empty_response"),
    (0, " \t\n", HISTORY, "empty_response"),
    (0, f"  {PEERS}\n", PEERS, ""),
    (1, "Conclude.", HISTORY, "early_conclude_at_step_1"),
    (2, f"Cannot conclude before {PEERS}", "CONCLUDE", ""),
    (0, "options_data or maybe sec_filings", FILINGS, "partial_match"),
    (0, "SEC", PEERS, "partial_match"),
    (0, "+04\tlooks best", OPTIONS, "numeric_choice"),
    *(
        (0, reply, HISTORY, "no_match_fallback")
        for reply in ("2.", "0", "5", "-2", "22", "٢")
    ),
]


def test_every_reply_normalises_to_a_valid_action(spark):
    calls = [
        call(i, "run", step, reply)
        for i, (step, reply, *_) in enumerate(VALIDATION_CASES)
    ]
    normalised = decisions.normalise_decisions(
        make_df(spark, "model_calls", calls), DEFAULT_LIMITS
    )
    actual = [
        (row["action"], row["reason"]) for row in rows_of(normalised.orderBy("call_id"))
    ]
    assert actual == [(action, reason) for *_, action, reason in VALIDATION_CASES]


@pytest.mark.parametrize(
    ("replies", "limits", "tools"),
    [
        (["2", "2", "2", "2"], DEFAULT_LIMITS, [PEERS, FILINGS, OPTIONS, HISTORY]),
        ([OPTIONS, OPTIONS, "CONCLUDE", FILINGS], DEFAULT_LIMITS, [OPTIONS, HISTORY]),
        (["CONCLUDE"] * 4, StepLimits(3, 9), [HISTORY, PEERS, FILINGS]),
        (["CONCLUDE"] * 4, StepLimits(0, 4), []),
        (["4", "3", "2"], StepLimits(1, 1), [OPTIONS]),
    ],
)
def test_replay_uses_each_tool_at_most_once_within_step_limits(
    spark, replies, limits, tools
):
    calls = make_df(
        spark,
        "model_calls",
        [call(i, "run", i, text) for i, text in enumerate(replies)],
    )
    assert collect_column(decisions.replay(calls, limits), "tool", "step") == tools


def test_synthesis_prompt_distinguishes_skipped_from_failed_tools(spark, odd_dir):
    prompts = by_key(queries.synthesis_prompts(spark, str(odd_dir)), "task_id")
    concluded_early = prompts[12]["prompt"]
    complete = prompts[10]["prompt"]
    assert (
        "price_move in 007 at 2025-03-13T16:35:00+00:00, severity 3/3"
        in concluded_early
    )
    assert "Price history: unavailable (No history for 007)" in concluded_early
    assert "Filings: not checked" in concluded_early
    assert '"current_price":102.0001' in complete
    assert "Options: NORMAL put/call (0.31); put/call ratio 0.305" in complete
    assert "0 of 1 peers in Cafés & Bars are anomalous" in complete


def test_evidence_lists_anomalous_peer_symbols(spark, odd_dir, lake):
    evidence = by_key(sector_peers_evidence(spark, str(odd_dir), lake=lake), "symbol")
    peers = (
        lake.evidence("anomalous_symbols")
        .read()
        .filter("sector = 'Tools' AND symbol != 'AAA'")
    )
    assert collect_column(peers, "symbol") == ["BBB", "CCC"]
    assert evidence["AAA"]["anomalous_peers_count"] == 2


def test_dispatch_is_idempotent_per_cycle_and_resends_in_next_cycle(
    spark, odd_dir, lake
):
    feed = anomaly_feed(spark, str(odd_dir))
    for now in (NOW, NOW, NOW + minutes(5)):
        dispatched = rows_of(dispatch(lake, feed, now))
    assert len(by_key(lake.queues().read(), "task_id")) == 2 * len(dispatched)
    assert sum(
        collect_column(lake.dispatch_counts().read(), "dispatch_count")
    ) == 2 * len(dispatched)
    partition_dirs = {
        path.name for path in Path(lake.queues().path).glob("*/*/queue_name=*")
    }
    assert partition_dirs == {f"queue_name={row['queue_name']}" for row in dispatched}
    assert odd_data.VOLUME_SPIKE_ID not in {row["anomaly_id"] for row in dispatched}


def test_report_upserts_are_consistent_across_batching_replays_and_failures(
    spark, odd_dir, lake, tmp_path, stop_before_commit
):
    existing_reports = read_input(spark, odd_dir, "investigation_reports")
    saves = read_input(spark, odd_dir, "report_saves")
    single_batch_lake = Lake(spark, str(tmp_path / "at_once"))
    load_reports(single_batch_lake, existing_reports)
    save_reports(single_batch_lake, saves)
    reports = by_key(single_batch_lake.reports().read(), "anomaly_id")
    volume_spike = reports[odd_data.VOLUME_SPIKE_ID]
    price_move = reports[odd_data.PRICE_MOVE_ID]
    assert (volume_spike["sector"], volume_spike["severity"]) == (None, None)
    assert volume_spike["investigated_at"] == at("2025-03-01 10:00")
    assert (price_move["symbol"], price_move["investigated_at"]) == ("AAA", at("00:09"))

    load_reports(lake, existing_reports)
    save_reports(lake, saves.filter("save_id < 0"))
    stop_before_commit("reports/current")
    with pytest.raises(RuntimeError):
        save_reports(lake, saves.filter("save_id >= 0"))
    assert lake.reports().read().count() == existing_reports.count()
    for batch in (saves.filter("save_id >= 0"), saves):
        save_reports(lake, batch)
        assert_same_rows(rows_of(lake.reports().read()), list(reports.values()))
    rejection_reasons = collect_column(lake.refused_reports().read(), "refusal")
    assert rejection_reasons == [
        "confidence_too_long",
        "unknown_severity",
        "unknown_severity",
    ]


def test_merge_rewrites_only_affected_date_partitions(spark, odd_dir, lake):
    load_reports(lake, read_input(spark, odd_dir, "investigation_reports"))
    files_before = lake.reports().read({("2025-03-12",)}).inputFiles()
    saves = read_input(spark, odd_dir, "report_saves").filter(
        f"anomaly_id = '{odd_data.PRICE_MOVE_ID}'"
    )
    save_reports(lake, saves)
    assert lake.reports().read({("2025-03-12",)}).inputFiles() == files_before != []


def test_mark_investigated_is_cumulative_and_idempotent(spark, odd_dir, lake):
    saves = read_input(spark, odd_dir, "report_saves")
    lake.feed().replace(anomaly_feed(spark, str(odd_dir)))
    mark_investigated(lake, saves)
    expected_feed = rows_of(lake.current_feed())
    mark_investigated(lake, saves.filter(f"anomaly_id = '{odd_data.PRICE_MOVE_ID}'"))
    assert_same_rows(rows_of(lake.current_feed()), expected_feed)
    assert lake.feed().version == 1
    lake.feed().replace(anomaly_feed(spark, str(odd_dir)))
    mark_investigated(lake, saves.filter(f"anomaly_id = '{odd_data.PRICE_MOVE_ID}'"))
    assert collect_column(lake.current_feed().filter("marked"), "anomaly_id") == [
        odd_data.PRICE_MOVE_ID
    ]


def test_append_traces_deduplicates_overlapping_batches(spark, odd_dir, lake):
    calls = read_input(spark, odd_dir, "model_calls")
    for predicate in ("call_id < 20", "call_id > 10", "true"):
        append_traces(lake.traces(), calls.filter(predicate))
    assert collect_column(lake.traces().read(), "call_id") == collect_column(
        calls, "call_id"
    )


def test_worker_can_be_rerun_after_failure(spark, odd_dir, lake, stop_before_commit):
    stop_before_commit("reports/refused")
    with pytest.raises(RuntimeError):
        queries.investigate_anomalies(spark, str(odd_dir), lake=lake)
    reports = by_key(
        queries.investigate_anomalies(spark, str(odd_dir), lake=lake), "task_id"
    )

    saved_report = by_key(lake.reports().read(), "anomaly_id")[
        odd_data.UNLISTED_PRICE_MOVE_ID
    ]
    assert saved_report["hypothesis"] == "LLM unavailable: no response"
    assert [step["tool"] for step in saved_report["react_steps"]] == list(
        decisions.TOOLS
    )
    assert json.loads(saved_report["findings_json"])["options_data"]["error"]
    assert json.loads(reports[0]["findings_json"])["sec_filings"]["total_filings"] == 10
    rejected_ids = sorted(
        task_id for task_id, report in reports.items() if not report["accepted"]
    )
    assert (
        collect_column(lake.refused_reports().read(), "save_id")
        == rejected_ids
        == [4, 12]
    )
    assert rows_of(lake.lost_tasks().read()) == [
        {"task_id": 16, "anomaly_id": "aged-out", "error": "anomaly_not_found"}
    ]
    marked_ids = collect_column(
        lake.current_feed().filter("marked AND investigated"), "anomaly_id"
    )
    assert set(marked_ids) == {report["anomaly_id"] for report in reports.values()}


def test_non_string_json_field_is_null_and_missing_field_uses_default(spark):
    replies = ['{"severity": {"a": 1, "a": 2}, "x": NaN}', '{"x": {"severity": 1}}']
    calls = make_df(
        spark,
        "model_calls",
        [call(i, "run", None, text) for i, text in enumerate(replies)],
    )
    assert collect_column(parse_syntheses(calls), "severity", "call_id") == [
        None,
        "MEDIUM",
    ]


def test_reload_inserts_only_missing_reports(spark, odd_dir, lake):
    reports = read_input(spark, odd_dir, "investigation_reports")
    load_reports(lake, reports.filter(f"anomaly_id = '{odd_data.VOLUME_SPIKE_ID}'"))
    load_reports(lake, reports)
    assert_same_rows(
        rows_of(lake.reports().read().drop("report_date")), rows_of(reports)
    )


def test_saved_findings_match_evidence_and_ignore_later_updates(spark, data_root, lake):
    data_dir = data_root / "sf0.01"
    reports = rows_of(queries.investigate_anomalies(spark, str(data_dir), lake=lake))
    evidence_queries = {
        "price_history": "price_history_evidence",
        "sector_peers": "sector_peers_evidence",
        "sec_filings": "filings_evidence",
        "options_data": "options_evidence",
    }
    for name, query in evidence_queries.items():
        evidence = {row.pop("symbol"): row for row in expected_rows(query, data_dir)}
        findings = [
            (r["symbol"], json.loads(r["findings_json"]).get(name)) for r in reports
        ]
        matched_pairs = [
            (evidence[symbol], finding)
            for symbol, finding in findings
            if finding and symbol in evidence
        ]
        assert matched_pairs
        for expected, finding in matched_pairs:
            assert {key: finding.get(key) for key in expected} == json.loads(
                json.dumps(expected, default=str)
            )

    _, new_evidence = load_anomalies_and_evidence(
        spark, str(data_dir), DetectionConfig(volume_threshold=0)
    )
    grounds.save_peer_sets(lake, new_evidence, NOW)
    assert any(collect_column(grounds.report_peers(lake), "anomalous_peers"))
    assert_matches_sql("report_peers", grounds.report_peers(lake), data_dir)
