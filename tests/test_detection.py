import json
from datetime import datetime, timedelta

import pytest

from tapelens.config import DEFAULT_RULES, DetectionConfig
from tapelens.detection.bars import gold_bars
from tapelens.detection.price import price_anomalies
from tapelens.detection.queries import anomaly_feed
from tapelens.detection.volume import volume_anomalies
from tapelens.plans.refresh import describe_gold, refresh_gold
from tapelens.sources.inputs import read_input
from tapelens.sources.lake import GOLD_TABLES
from tests import odd_data
from tests.compare import assert_matches_sql, rows_of
from tests.rows import at, make_bar_series, by_key, collect_column, make_df


def test_volume_anomalies_use_rounded_zscore(spark):
    baseline = spark.sql(
        "SELECT 'AAA' AS symbol, 16 AS bar_hour, 1e4 AS avg_volume_20d, 1e3 AS stddev_volume_20d"
    )
    volumes = [1, 12_000, 12_504, 12_505, 13_000, 14_004, 14_005]
    bars = gold_bars(
        make_df(
            spark, "silver_bars", make_bar_series("AAA", at("16:00"), volumes=volumes)
        )
    )
    scored = volume_anomalies(bars, baseline, DEFAULT_RULES)
    assert collect_column(scored, "volume_zscore") == [-10, 2, 2.5, 2.51, 3, 4, 4.01]
    severities = collect_column(scored, "anomaly_severity", "bar_time")
    assert severities == ["normal"] * 3 + ["high"] * 3 + ["extreme"]


def test_price_anomalies_use_unrounded_change(spark):
    closes = [100] * 5 + [101.5, 102, 102.0001, 97, 100]
    bars = gold_bars(
        make_df(spark, "silver_bars", make_bar_series("AAA", at("16:00"), closes))
    )
    moves = price_anomalies(bars, DEFAULT_RULES)
    assert collect_column(moves, "price_change_5min_pct", "bar_time") == [
        1.5,
        2,
        2,
        -3,
        0,
    ]
    assert collect_column(moves, "is_anomaly", "bar_time") == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert collect_column(moves, "move_direction", "bar_time") == [
        "up",
        "up",
        "up",
        "down",
        "flat",
    ]
    low_threshold_moves = price_anomalies(bars, DetectionConfig(price_threshold=1.5))
    assert collect_column(low_threshold_moves, "is_anomaly", "bar_time") == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_long_lookback_detects_moves_across_days(spark, odd_dir):
    bars = gold_bars(read_input(spark, odd_dir, "silver_bars")).filter("symbol = 'É/X'")
    assert price_anomalies(bars, DEFAULT_RULES).isEmpty()
    moves = price_anomalies(bars, DetectionConfig(lookback=timedelta(days=20)))
    assert collect_column(moves, "close_5min_ago", "bar_time") == [68, 65]


def test_feed_has_stable_ids_and_retains_investigated_anomalies(spark, odd_dir):
    feed = by_key(anomaly_feed(spark, str(odd_dir)), "anomaly_id")
    assert feed[odd_data.VOLUME_SPIKE_ID]["investigated_at"] == at("2025-03-12 17:00")
    assert not feed[odd_data.PRICE_MOVE_ID]["investigated"]
    assert (
        json.loads(feed[odd_data.PRICE_MOVE_ID]["context"])["current_price"] == 102.0001
    )


def test_config_treats_naive_datetime_as_utc_and_rejects_nan_threshold():
    assert DetectionConfig(datetime(2025, 3, 13, 17)).tested_from == at(
        "2025-03-11 17:00"
    )
    with pytest.raises(ValueError):
        DetectionConfig(volume_threshold=float("nan"))


def test_refresh_overwrites_tables_and_leaves_them_intact_on_failure(
    spark, odd_dir, lake, stop_before_commit
):
    inputs = [
        read_input(spark, odd_dir, name)
        for name in ("silver_bars", "investigation_reports")
    ]
    refresh_gold(
        lake, *inputs, DetectionConfig(volume_threshold=0.1, price_threshold=0.1)
    )
    low_threshold_count = len(rows_of(lake.feed().read()))
    stop_before_commit("gold/price_anomalies")
    with pytest.raises(RuntimeError):
        refresh_gold(lake, *inputs, DEFAULT_RULES)
    assert len(rows_of(lake.feed().read())) == low_threshold_count

    refresh_gold(lake, *inputs, DEFAULT_RULES)
    assert len(rows_of(lake.feed().read())) < low_threshold_count
    for name in GOLD_TABLES:
        assert_matches_sql(name, lake.read(name).drop("trade_date"), odd_dir)
    assert_matches_sql("gold_refresh", describe_gold(lake), odd_dir)
    runs = lake.refresh_runs().read()
    assert collect_column(runs, "status", "finished_at") == [
        "success",
        "failure",
        "success",
    ]
    assert collect_column(runs, "error", "finished_at") == [
        None,
        "stopped on purpose",
        None,
    ]
    assert min(collect_column(runs, "duration_seconds")) > 0
