"""Tests for report lookups by anomaly ID and the change log of streaming upserts."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tapelens.investigation import index
from tapelens.investigation.changes import stream_report_upserts
from tapelens.investigation.index import AnomalyIdSet, ReportIndex, find_reports
from tapelens.investigation.reports import load_reports, save_reports
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import Lake
from tapelens.sources.table import Table
from tapelens.streaming.runner import StreamRun
from tests import odd_data
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.rows import (
    NOW,
    by_key,
    collect_column,
    append_stream_file,
    make_df,
    make_report,
    write_data,
)


def make_daily_reports(spark):
    """Build a DataFrame with 20 reports for each of the six days before NOW."""
    rows = [
        make_report(f"{day}-{n}", NOW - timedelta(day))
        for day in range(1, 7)
        for n in range(20)
    ]
    return make_df(spark, "investigation_reports", rows)


def make_report_saves(spark, *anomaly_ids: str, **fields):
    rows = [
        make_report(anomaly_id, **fields) | {"save_id": n}
        for n, anomaly_id in enumerate(anomaly_ids)
    ]
    return make_df(spark, "report_saves", rows)


def test_upsert_reads_only_date_partitions_with_matching_reports(
    spark, lake, monkeypatch
):
    load_reports(lake, make_daily_reports(spark))
    dates_read, original_read = set(), Table.read

    def read_spy(table, partitions=None):
        if table.path == lake.path("reports/current"):
            dates_read.update(folder[-10:] for folder in table.folders(partitions))
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", read_spy)
    save_reports(
        lake,
        make_report_saves(spark, *(f"3-{n}" for n in range(10, 30)), severity="HIGH"),
    )
    assert dates_read == {"2025-03-10"}
    dates_read.clear()
    assert (
        collect_column(find_reports(lake, "3-10", "3-29", "it's absent"), "severity")
        == ["HIGH"] * 2
    )
    assert dates_read == {"2025-03-13"}
    assert len(by_key(lake.read("reports"), "anomaly_id")) == 130


def test_unindexed_reports_are_found_and_backfilled_into_index(
    spark, lake, stop_before_commit, monkeypatch
):
    load_reports(lake, make_daily_reports(spark))
    stop_before_commit("reports/index")
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        save_reports(lake, make_report_saves(spark, "2-0", "new", symbol="FIRST"))
    unindexed_reports = [make_report("aside", NOW - timedelta(9))]
    lake.reports().append(make_df(spark, "investigation_reports", unindexed_reports))
    assert find_reports(lake, "2-0", "new", "aside").count() == 3

    monkeypatch.setattr(index, "_MOST_FOLDERS", 1)
    save_reports(
        lake,
        make_report_saves(
            spark, "new", investigated=NOW - timedelta(5), symbol="SECOND"
        ),
    )
    assert by_key(lake.read("reports"), "anomaly_id")["new"]["symbol"] == "FIRST"
    assert len(by_key(lake.read("report_index"), "anomaly_id")) == 122
    for max_literal_ids in (1, 1000):
        monkeypatch.setattr(index, "MOST_LITERAL_IDS", max_literal_ids)
        dates = ReportIndex(lake).dates_of(
            AnomalyIdSet(make_report_saves(spark, "aside", "new"))
        )
        assert dates == {("2025-03-04",), ("2025-03-08",)}


def test_lookup_of_missing_anomalies_scans_no_index_rows(spark, lake):
    index_exprs = (
        "md5(string(id)) AS anomaly_id",
        "DATE '2025-03-01' AS report_date",
        "1L AS version",
    )
    lake.report_index().append(spark.range(50_000).selectExpr(*index_exprs))
    matched_df = AnomalyIdSet(spark.range(-20, 0).selectExpr(*index_exprs)).among(
        lake.read("report_index")
    )
    assert matched_df.collect() == []
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_upserts_are_logged_exactly_once_across_batches_crash_and_new_checkpoint(
    spark, lake, tmp_path, stop_before_commit
):
    saves = odd_data.report_saves()
    saves += [
        saves[-2] | {"save_id": 20},
        saves[-2] | {"save_id": 21, "react_steps": [None]},
    ]
    existing_reports = odd_data.investigation_reports()
    data_dir = write_data(
        tmp_path / "data", report_saves=saves, investigation_reports=existing_reports
    )
    batch_lake = Lake(spark, str(tmp_path / "at once"))
    for target in (lake, batch_lake):
        load_reports(target, read_input(spark, data_dir, "investigation_reports"))
    save_reports(batch_lake, read_input(spark, data_dir, "report_saves"))

    source_dir = tmp_path / "saves"
    run = StreamRun(str(tmp_path / "checkpoint"), batch_size=2)
    for offset in (1, 0):
        append_stream_file(source_dir, "report_saves", saves[offset:4:2])
    stop_before_commit("reports/current")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stream_report_upserts(str(source_dir), lake, run)
    assert collect_column(
        stream_report_upserts(str(source_dir), lake, run), "update_count"
    ) == [1, 2, 3, 3]

    append_stream_file(source_dir, "report_saves", saves[4:])
    new_checkpoint_run = replace(run, checkpoint=str(tmp_path / "new"), batch_size=8)
    change_log = stream_report_upserts(str(source_dir), lake, new_checkpoint_run)
    assert_matches_sql("report_changes", change_log, data_dir)
    assert set(collect_column(change_log, "outcome")) == {
        "inserted",
        "refused",
        "unchanged",
        "updated",
    }
    assert_same_rows(rows_of(lake.read("reports")), rows_of(batch_lake.read("reports")))
