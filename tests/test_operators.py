"""Tests comparing each operator with a simple, non-scalable reference implementation."""

import pytest
from pyspark.sql import functions as F

from tapelens.operators.joins import lookup_join, with_next_event
from tapelens.operators.ranking import MAP_SIDE_LIMIT, top_n_per_group
from tapelens.operators.sequences import sessionize, with_lags, with_running_totals
from tapelens.session import default_settings
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def series(spark):
    """Five days of minute-level data, with keys ranging from dense to one row every two days."""
    return (
        spark.range(5 * 1440)
        .selectExpr("id", "explode(array(2, 5, 100, 700, 3000)) AS key")
        .filter("pmod(xxhash64(id, key), key) = 0")
        .selectExpr("key", "timestamp_seconds(id * 60) AS time", "id % 97 AS value")
    )


def assert_df_equal(actual, expected):
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_lags_span_multiple_days(series):
    window_clause = "OVER (PARTITION BY key ORDER BY time)"
    expected = series.selectExpr(
        "*",
        f"lag(value, 5) {window_clause} AS far",
        f"lag(value) {window_clause} AS near",
    )
    assert_df_equal(
        with_lags(series, "key", "time", "value", {"far": 5, "near": 1}), expected
    )


@pytest.mark.parametrize("gap", [300, 3600])
def test_sessions_span_midnight_and_multiple_days(series, gap):
    expected = series.groupBy("key", F.session_window("time", f"{gap} seconds")).agg(
        F.min("time").alias("spell_start"),
        F.max("time").alias("spell_end"),
        F.sum("value").alias("value"),
    )
    actual = sessionize(series, "key", "time", gap, {"value": "sum"})
    assert_df_equal(actual, expected.drop("session_window"))


def test_running_total_accumulates_across_days(series):
    single_key_df = series.filter("key = 100")
    expected = single_key_df.selectExpr("*", "sum(value) OVER (ORDER BY time) AS total")
    assert_df_equal(
        with_running_totals(single_key_df, "time", {"total": "value"}), expected
    )


def test_next_event_is_first_at_or_after_probe_time(series):
    events = series.filter("key >= 100")
    probes = events.selectExpr(
        "key", "explode(array(time, time + INTERVAL 2 HOURS)) AS due"
    )
    actual = with_next_event(probes.distinct(), events, ["key"], "due", "time")
    pairs = probes.join(events, "key").groupBy("key", "due")
    expected = pairs.agg(F.expr("min(time) FILTER (WHERE time >= due) AS time"))
    assert_df_equal(actual.select("key", "due", "next_event.time"), expected)


@pytest.mark.parametrize("limit", [0, 3, MAP_SIDE_LIMIT + 200])
def test_top_n_per_group_with_and_without_salting(series, limit):
    rank_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY value DESC, time) AS list_rank"
    )
    expected = series.selectExpr("*", rank_expr).filter(f"list_rank <= {limit}")
    assert_df_equal(
        top_n_per_group(series, ["key"], [F.desc("value"), "time"], limit), expected
    )


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.sql("SELECT * FROM VALUES (1), (2), (NULL) AS t(key)")
    lookup_df = spark.sql("SELECT * FROM VALUES (1, 'a'), (NULL, 'b') AS t(key, name)")
    assert_df_equal(
        lookup_join(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )


def test_lookup_join_lets_aqe_split_skewed_key_unlike_plain_join(spark):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    totals = skewed_df.groupBy("key").count()
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }

    def max_hot_rows_per_partition(joined_df) -> int:
        by_partition = joined_df.groupBy(F.spark_partition_id())
        counts = by_partition.agg(F.expr("count_if(count > 1)"), F.max("id"))
        return max(hot_rows for _, hot_rows, _ in counts.collect())

    with default_settings(spark, skew_join_settings):
        assert (
            max_hot_rows_per_partition(skewed_df.join(totals, "key", "left")) == 100_000
        )
        assert (
            max_hot_rows_per_partition(lookup_join(skewed_df, totals, ["key"])) < 30_000
        )
