import random
import statistics
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapelens.config import DEFAULT_RULES, DetectionConfig
from tapelens.detection.bars import gold_bars
from tapelens.history import incremental
from tapelens.history.backfill import backfill
from tapelens.history.incidents import group_into_incidents
from tapelens.history.incremental import LOAD_DATE, apply_loads
from tapelens.history.robust import clipped_baseline
from tapelens.sources.inputs import read_input
from tests.compare import assert_matches_sql, rows_of
from tests.rows import at, make_bar_series, by_key, collect_column, make_df


@pytest.fixture
def bars(spark, odd_dir):
    return gold_bars(read_input(spark, odd_dir, "silver_bars"))


def test_backfill_by_date_range_matches_full_backfill(bars, lake, odd_dir):
    dates = [date(2025, 3, day) for day in (6, 7, 11, 12)]
    for start_date, end_date in (
        (dates[3], None),
        (None, dates[0]),
        (dates[1], dates[2]),
    ):
        backfill(lake.anomaly_history(), bars, DEFAULT_RULES, start_date, end_date)
    assert_matches_sql("anomaly_backfill", lake.anomaly_history().read(), odd_dir)


def test_backfill_overwrites_only_target_date_even_if_result_is_empty(bars, lake):
    day = date(2025, 3, 12)
    backfill(lake.anomaly_history(), bars, DEFAULT_RULES)
    before = collect_column(lake.anomaly_history().read(), "anomaly_date")
    backfill(
        lake.anomaly_history(), bars, DetectionConfig(price_threshold=50), day, day
    )
    assert day in before
    assert collect_column(lake.anomaly_history().read(), "anomaly_date") == [
        d for d in before if d != day
    ]


def test_incremental_loads_are_order_independent_and_idempotent(bars, lake, odd_dir):
    for predicate in (
        "< '2025-02-21'",
        "> '2025-03-10'",
        "BETWEEN '2025-02-21' AND '2025-03-11'",
    ):
        apply_loads(lake, bars.filter(f"{LOAD_DATE} {predicate}"), DEFAULT_RULES)
    assert_matches_sql("baseline_incremental", lake.baselines().read(), odd_dir)
    apply_loads(lake, bars.filter(f"{LOAD_DATE} = '2025-03-13'"), DEFAULT_RULES)
    assert_matches_sql("baseline_incremental", lake.baselines().read(), odd_dir)


def clip(volumes: list[int]) -> tuple[int, list[int]]:
    threshold = statistics.mean(volumes) + 2.5 * statistics.stdev(volumes)
    inliers = [volume for volume in volumes if volume <= threshold]
    if inliers == volumes:
        return 0, inliers
    remaining_rounds, inliers = clip(inliers)
    return remaining_rounds + 1, inliers


@pytest.mark.parametrize("volumes_per_pass", [4, 1000])
def test_sigma_clipping_matches_reference_for_any_pass_size(spark, volumes_per_pass):
    rng = random.Random(1)
    volumes_by_symbol = {
        "FLAT": [5] * 9,
        "LADDER": [1, 2] * 15 + [10**power for power in range(2, 15)],
        "TWINS": [10] * 50 + [900, 900, 90_000, 90_000],
        **{
            f"S{i}": [int(rng.lognormvariate(5, 1.2)) + 1 for _ in range(60)]
            for i in range(5)
        },
    }
    rows = [
        row
        for s, v in volumes_by_symbol.items()
        for row in make_bar_series(s, at("15:00"), volumes=v)
    ]
    bars = gold_bars(make_df(spark, "silver_bars", rows))
    clipped = by_key(clipped_baseline(bars, DEFAULT_RULES, volumes_per_pass), "symbol")
    for symbol, volumes in volumes_by_symbol.items():
        (rounds, inliers), row = clip(volumes), clipped[symbol]
        assert row["rounds"] == rounds
        assert (row["kept_bars"], row["max_kept_volume"]) == (
            len(inliers),
            max(inliers),
        )
        assert row["clipped_stddev"] == pytest.approx(statistics.stdev(inliers))
    assert clipped["LADDER"]["rounds"] == 13


def test_incidents_connect_long_chains_and_separate_interleaved_chains(spark):
    """Anomalies link symbols every two minutes, forming one chain on even minutes and one on odd."""
    anomalies = spark.range(1200).selectExpr(
        "concat('S', id) AS symbol", "explode(array(id, id + 2)) AS minute"
    )
    anomalies = anomalies.selectExpr(
        "md5(concat(symbol, '|', minute)) AS anomaly_id",
        "symbol",
        "timestamp_seconds(minute * 60 + 80000) AS bar_time",
    )
    watchlist = anomalies.selectExpr("symbol", "'Tools' AS sector").distinct()
    incident_rows = rows_of(group_into_incidents(anomalies, watchlist))
    assert len({row["incident_id"] for row in incident_rows}) == 2
    assert {
        (row["incident_size"], row["incident_symbols"]) for row in incident_rows
    } == {(1200, 600)}
    without_watchlist = group_into_incidents(anomalies, watchlist.limit(0))
    assert set(collect_column(without_watchlist, "incident_size")) == {2}


def test_incidents_span_multiple_date_boundaries(spark):
    """A symbol is flagged every five minutes for four days, with one six-minute gap at midnight."""
    anomalies = spark.range(1152).selectExpr(
        "format_string('%04d', id) AS anomaly_id",
        "'S' AS symbol",
        "timestamp_seconds(id * 300 + IF(id >= 864, 60, 0)) AS bar_time",
    )
    watchlist = spark.sql("SELECT 'S' AS symbol, 'Tools' AS sector")
    incident_rows = rows_of(group_into_incidents(anomalies, watchlist))
    assert len(incident_rows) == 1152
    sizes = {row["incident_id"]: row["incident_size"] for row in incident_rows}
    assert sizes == {"0000": 864, "0864": 288}


def test_baseline_aggregation_scales_tasks_and_partitions_by_symbol(
    spark, lake, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    symbols = [f"S{n}" for n in range(20 * cores)]
    rows = [
        bar
        for symbol in symbols
        for bar in make_bar_series(symbol, at("15:00"), volumes=[7] * 5)
    ]
    monkeypatch.setattr(incremental, "TOTALS_PER_TASK", 5)
    apply_loads(lake, gold_bars(make_df(spark, "silver_bars", rows)), DEFAULT_RULES)
    files = Path(lake.baselines().path).rglob("*.parquet")
    rows_per_task = [pq.read_metadata(file).num_rows for file in files]
    assert len(rows_per_task) > 3 * cores and max(rows_per_task) < 20
    assert collect_column(lake.baselines().read(), "avg_volume_20d") == [7] * len(
        symbols
    )
