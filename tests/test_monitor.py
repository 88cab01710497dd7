"""Tests for incremental refreshes and repeated monitoring cycles on the same lake."""

import json
from dataclasses import replace
from itertools import product

import pytest

from tapelens import crosscheck
from tapelens.config import DEFAULT_LIMITS, DEFAULT_RULES
from tapelens.detection import changes
from tapelens.evidence.findings import FINDING_NAMES
from tapelens.ingest.consumer import consume
from tapelens.ingest.silver import load_bars
from tapelens.investigation.dispatch import dispatch
from tapelens.investigation.inference import InferenceConfig
from tapelens.plans import chains, refresh
from tapelens.plans.monitor import CycleConfig, run_cycles
from tapelens.plans.refresh import refresh_gold, refresh_lake
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import GOLD_TABLES, Lake
from tapelens.sources.table import Table
from tapelens.sources.topics import FolderTopic
from tapelens.streaming.runner import StreamRun
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.rows import (
    NOW,
    at,
    bar,
    make_bar_series,
    by_key,
    collect_column,
    append_stream_file,
    make_df,
    minutes,
    quote,
)


def expected_selections(data_dir, cycles: CycleConfig) -> list[tuple]:
    """Compute each cycle's expected selections from the feed and triage SQL as of that cycle."""
    selections = []
    for now in cycles.times():
        feed, triage = (
            run_sql(
                crosscheck.statement(name)
                .replace("2025-03-13 17:00:00+00", str(now))
                .replace(
                    "FROM silver_bars", f"FROM silver_bars WHERE bar_time < '{now}'"
                ),
                data_dir,
            )
            for name in ("anomaly_feed", "evidence_triage")
        )
        triage_by_id = {
            r["anomaly_id"]: (r["triage_severity"], r["anomalous_peers_count"])
            for r in triage
        }
        selected_ids = {selection[2] for selection in selections}
        pending = sorted(
            (-row["severity_score"], -row["anomaly_score"], row["anomaly_id"])
            for row in feed
            if row["anomaly_id"] not in selected_ids
        )
        for rank, (*_, anomaly_id) in enumerate(pending[: cycles.limit], 1):
            selections.append(
                (now, rank, anomaly_id, len(pending), *triage_by_id[anomaly_id])
            )
    return selections


def assert_matches_full_rebuild(lake, silver, rules) -> None:
    rebuilt = Lake.scratch(lake.spark, "rebuilt")
    refresh_gold(rebuilt, silver, lake.reports().read(), rules)
    for name in GOLD_TABLES:
        assert_same_rows(rows_of(lake.read(name)), rows_of(rebuilt.read(name)))


def test_cycles_advance_and_recover_from_partial_commit_without_loss_or_duplicates(
    spark, odd_dir, lake, stop_before_commit
):
    load_bars(lake, read_input(spark, odd_dir, "silver_bars"))
    cycles = CycleConfig(at("16:30"), NOW, minutes(30), limit=3)
    stop_before_commit("tasks/cycle_picks")
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        run_cycles(lake, str(odd_dir), cycles, DEFAULT_RULES)
    selections = run_cycles(lake, str(odd_dir), cycles, DEFAULT_RULES)

    actual = rows_of(
        selections.select(*selections.columns[:3], *selections.columns[-3:])
    )
    assert sorted(tuple(row.values()) for row in actual) == expected_selections(
        odd_dir, cycles
    )
    anomaly_ids = collect_column(selections, "anomaly_id")
    assert len(anomaly_ids) == 6
    # One commit from the interrupted cycle, plus one from each of the two completed cycles.
    assert lake.feed().version == 3
    assert collect_column(lake.queues().read(), "anomaly_id") == anomaly_ids
    reports = by_key(lake.reports().read(), "anomaly_id")
    assert sorted(reports) == anomaly_ids
    assert {
        tuple(json.loads(report["findings_json"])) for report in reports.values()
    } == {FINDING_NAMES}
    assert not set(
        collect_column(lake.current_feed().filter("NOT investigated"), "anomaly_id")
    ) & set(anomaly_ids)


def test_refresh_rewrites_one_partition_and_matches_full_rebuild_with_extreme_volumes(
    spark, odd_dir, lake, tmp_path
):
    load_bars(lake, read_input(spark, odd_dir, "silver_bars"))
    refresh_lake(lake, DEFAULT_RULES)
    before = [
        lake.named(name).folders_by_partition()
        for name in ("gold_bars", "daily_moments")
    ]

    symbol_minutes = enumerate(product(range(12), range(6)))
    high_volume_quotes = [
        quote(n, NOW + minutes(m), 9.9e7, symbol=f"S{s}", volume=9 * 10**18 + m)
        for n, (s, m) in symbol_minutes
    ]
    append_stream_file(tmp_path / "topic", "quote_messages", high_volume_quotes)
    append_stream_file(
        tmp_path / "topic", "quote_messages", [quote(99, NOW, 5, symbol="S1")]
    )
    rules = replace(DEFAULT_RULES, now=NOW + minutes(6))
    topic = FolderTopic(str(tmp_path / "topic"))
    chains.catch_up(topic, lake, str(tmp_path / "checkpoint"), rules)
    for name, folders in zip(("gold_bars", "daily_moments"), before, strict=True):
        after = lake.named(name).folders_by_partition()
        assert len(after) > 1
        assert [key for key in after if after[key] != folders.get(key)] == [
            ("2025-03-13", "17")
        ]

    assert_matches_full_rebuild(lake, lake.silver_bars(), rules)
    assert collect_column(
        lake.read("volume_baseline").filter("symbol = 'S0'"), "stddev_volume_20d"
    ) == [1.87]


def test_incremental_refreshes_of_sample_match_rebuild_without_full_rescore(
    spark, data_root, lake, monkeypatch
):
    silver = read_input(spark, data_root / "sf0.01", "silver_bars")
    load_bars(lake, silver)
    refresh_lake(lake, replace(DEFAULT_RULES, now=at("15:20")), replay=True)
    monkeypatch.delattr(refresh._GoldRefresh, "score_all")
    for now in (at("16:50"), at("16:55")):
        refresh_lake(lake, rules := replace(DEFAULT_RULES, now=now), replay=True)
    monkeypatch.undo()
    assert_matches_full_rebuild(lake, silver.filter(silver.bar_time < now), rules)


def test_rescores_only_symbols_and_hours_with_changed_bars(
    spark, lake, tmp_path, monkeypatch, stop_before_commit
):
    def load(*bars: dict) -> None:
        load_bars(lake, make_df(spark, "silver_bars", list(bars)))

    def ingest_quotes(*quotes: dict) -> None:
        append_stream_file(tmp_path / "topic", "quote_messages", list(quotes))
        consume(
            FolderTopic(str(tmp_path / "topic")),
            lake,
            StreamRun(str(tmp_path / "checkpoint")),
        )

    def spy_on(score_fn, scored_rows: list):
        def wrapper(bars, *args):
            scored_rows.extend(rows_of(bars.select("symbol", "bar_hour")))
            return score_fn(bars, *args)

        return wrapper

    rising = list(range(100, 116, 2))
    series = product(
        ["AAA", "BBB"], ["2025-03-12 15:00", "2025-03-12 16:00", "15:00", "16:00"]
    )
    load(
        *(
            row
            for name, start in series
            for row in make_bar_series(name, at(start), rising, rising)
        )
    )
    ingest_quotes(quote(1, at("16:30"), 90), quote(2, at("16:31"), 80))
    refresh_lake(lake, DEFAULT_RULES)
    folders_before = [lake.gold(name).folders({("15",)}) for name in GOLD_TABLES[2:4]]

    # One bar is retracted as out of range, one is updated, and one has a null bar_hour.
    ingest_quotes(
        quote(3, at("16:30:30"), 1e9), quote(4, at("16:31:30"), 70, volume=9000)
    )
    load(bar("AAA", at("16:40"), bar_hour=None))
    volume_rows = []
    price_rows = []
    rules = replace(DEFAULT_RULES, now=NOW + minutes(5))
    with monkeypatch.context() as patch:
        patch.setattr(
            refresh, "volume_anomalies", spy_on(refresh.volume_anomalies, volume_rows)
        )
        patch.setattr(
            changes, "price_anomalies", spy_on(changes.price_anomalies, price_rows)
        )
        refresh_lake(lake, rules)
    assert {tuple(row.values()) for row in volume_rows} == {("AAA", 16), ("AAA", None)}
    assert [row["symbol"] for row in price_rows] == ["AAA"] * (5 + 2)
    rescored = by_key(
        refresh.describe_rescored(lake, rules.now), "bar_hour", "changed_since"
    )
    assert set(rescored) == {(16, at("16:30")), (None, at("16:40"))}
    assert sum(row["scored_bars"] for row in rescored.values()) == len(volume_rows)
    assert [
        lake.gold(name).folders({("15",)}) for name in GOLD_TABLES[2:4]
    ] == folders_before
    assert_matches_full_rebuild(lake, lake.silver_bars(), rules)

    load(bar("BBB", at("15:30"), 50))
    stop_before_commit("gold/price_anomalies")
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        refresh_lake(lake, rules)
    refresh_lake(lake, rules)
    assert_matches_full_rebuild(lake, lake.silver_bars(), rules)


def test_refresh_prunes_partitions_between_oldest_hour_and_first_change(
    spark, lake, monkeypatch
):
    def store(
        symbol: str, num_bars: int, *start_times: str, is_new: bool = True
    ) -> None:
        rows = []
        for index, start in enumerate(start_times):
            closes = [
                100 + (7 * n + 3 * index + num_bars) % 11 for n in range(num_bars)
            ]
            rows += make_bar_series(symbol, at(start), closes, closes)
        lake.silver().append(
            make_df(spark, "silver_bars", rows).selectExpr("*", f"{is_new} is_new")
        )

    def refresh_and_track_reads(minute: int) -> set[tuple]:
        partitions_read, original_read = set(), Table.read

        def read_spy(table, partitions=None):
            if table.path.endswith("gold_bars"):
                partitions_read.update(
                    table.partitions if partitions is None else partitions
                )
            return original_read(table, partitions)

        rules = replace(DEFAULT_RULES, now=NOW + minutes(minute))
        with monkeypatch.context() as patch:
            patch.setattr(Table, "read", read_spy)
            patch.delattr(refresh._GoldRefresh, "score_all")
            refresh_lake(lake, rules)
        assert_matches_full_rebuild(lake, lake.silver_bars(), rules)
        return partitions_read

    # RARE is sparse, so the five bars before or after any of its bars span multiple partitions.
    series_starts = (
        "2025-03-11 17:06",
        "2025-03-12 09:00",
        "2025-03-12 14:00",
        "09:00",
        "12:00",
    )
    store("BUSY", 30, *series_starts)
    store("RARE", 2, *series_starts)
    store("OLD", 30, "2025-03-12 13:45", is_new=False)
    refresh_lake(lake, DEFAULT_RULES)
    refresh_lake(lake, replace(DEFAULT_RULES, now=NOW + minutes(5)))
    assert lake.edge_bars().read().count() == 4 * (10 + 2) + 10

    for symbol in ("BUSY", "RARE", "OLD"):
        store(symbol, 3, "17:06")
    boundary_partitions = {("2025-03-11", "17"), ("2025-03-13", "17")}
    assert refresh_and_track_reads(10) == boundary_partitions | {
        ("2025-03-12", "loaded")
    }

    # A late bar updates its partition's boundary bars, which later bars are then compared against.
    store("RARE", 1, "12:30")
    assert ("2025-03-12", "14") not in refresh_and_track_reads(15)
    store("RARE", 1, "17:16")
    assert refresh_and_track_reads(20) == boundary_partitions | {
        ("2025-03-12", "loaded")
    }


def test_rerunning_cycle_preserves_all_tasks_and_logs_all_calls(spark, odd_dir, lake):
    load_bars(lake, read_input(spark, odd_dir, "silver_bars"))
    refresh_lake(lake, DEFAULT_RULES)
    evidence = chains.load_evidence(lake, str(odd_dir), DEFAULT_RULES)
    for _ in range(2):
        dispatch(lake, lake.current_feed(), NOW, limit=3)
        tasks = chains.get_pending_tasks(lake, DEFAULT_RULES)
        limits = replace(DEFAULT_LIMITS, min_steps=1, max_steps=1)
        chains.investigate_live(
            lake, tasks, evidence, InferenceConfig(), DEFAULT_RULES, limits
        )
    tasks = by_key(lake.queues().read(), "task_id")
    assert sorted(task["anomaly_id"] for task in tasks.values()) == collect_column(
        lake.read("reports"), "anomaly_id"
    )
    assert (
        len(tasks)
        == sum(collect_column(lake.read("dispatch_counts"), "dispatch_count"))
        == 6
    )
    assert len(by_key(lake.traces().read(), "call_id")) == 6 * 2
