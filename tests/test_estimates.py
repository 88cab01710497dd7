"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tapelens.detection.bars import gold_bars
from tapelens.learning import severity
from tapelens.learning.beta import sector_beta
from tapelens.learning.profiles import cluster_profiles
from tapelens.learning.volume import VolumeModel
from tapelens.sources.inputs import read_input
from tests.compare import QUERIES, assert_same_rows, rows_of, run_sql
from tests.rows import at, make_bar_series, by_key, collect_column, make_df


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.1"


def assert_quantile(
    value: int, sorted_values: list[int], quantile: float, tolerance: float
) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_volume_quantiles_are_within_rank_tolerance(spark, data_dir):
    estimates = by_key(
        QUERIES["volume_quantiles"](spark, str(data_dir)), "symbol", "bar_hour"
    )
    exact = run_sql(
        """SELECT symbol, bar_hour, list_sort(list(volume)) AS volumes FROM silver_bars
        WHERE volume > 0 AND bar_date >= '2025-02-21' GROUP BY ALL HAVING count(*) >= 5""",
        data_dir,
    )
    assert len(estimates) == len(exact)
    for group in exact:
        row = estimates[group["symbol"], group["bar_hour"]]
        assert row["sample_bars"] == len(group["volumes"])
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}_volume"], group["volumes"], percentile / 100, 0.01
            )


def test_latency_quantiles_are_within_rank_tolerance(spark, data_dir):
    result = QUERIES["latency_quantiles"](spark, str(data_dir))
    estimates = by_key(result, "model_name", "call_kind")
    exact = run_sql(
        """SELECT model_name, if(call_type LIKE 'decide-step%', 'decision', 'synthesis') AS kind,
            list_sort(list(latency_ms)) AS latencies
        FROM model_calls WHERE success AND latency_ms IS NOT NULL AND call_type IS NOT NULL
        GROUP BY ALL""",
        data_dir,
    )
    assert len(estimates) == len(exact)
    for group in exact:
        row = estimates[group["model_name"], group["kind"]]
        latencies = group["latencies"]
        assert (row["call_count"], row["max_ms"]) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            assert_quantile(
                row[f"p{percentile}_ms"], latencies, percentile / 100, 0.002
            )


def test_symbol_coverage_approximates_exact_distinct_count(spark, data_dir):
    estimates = by_key(
        QUERIES["symbol_coverage"](spark, str(data_dir)), "grain", "period_start"
    )
    exact = run_sql(
        """SELECT grain, date_trunc(grain, bar_time) AS period, count(*) AS bars,
            count(DISTINCT symbol) AS symbols
        FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM silver_bars) GROUP BY ALL""",
        data_dir,
    )
    assert len(estimates) == len(exact)
    for period in exact:
        row = estimates[period["grain"], period["period"]]
        assert row["bar_count"] == period["bars"]
        assert row["approx_symbols"] == pytest.approx(
            period["symbols"], rel=0.05, abs=2
        )


def test_severity_classifier_beats_majority_baseline_on_held_out_reports(
    spark, data_dir
):
    predictions = rows_of(QUERIES["severity_classifier"](spark, str(data_dir)))
    labelled = [row for row in predictions if row["severity"]]
    correct_count = sum(
        row["severity"] == row["predicted_severity"] for row in labelled
    )
    [(_, majority_count)] = Counter(row["severity"] for row in labelled).most_common(1)
    assert (correct_count - majority_count) / len(labelled) >= 0.15
    assert all(1 / 3 <= row["probability"] <= 1 for row in predictions)


def test_reloaded_severity_model_matches_original_and_ignores_label_column(
    spark, data_root, odd_dir, tmp_path
):
    reports = read_input(spark, data_root / "sf0.01", "investigation_reports")
    scoring_df = reports.union(read_input(spark, odd_dir, "investigation_reports"))
    expected = severity.predict(
        severity.train(reports, str(tmp_path / "model")), scoring_df
    )
    relabelled_df = scoring_df.selectExpr("* EXCEPT (severity)", "'LOW' AS severity")
    actual = severity.predict(severity.load(str(tmp_path / "model")), relabelled_df)
    assert_same_rows(
        rows_of(actual.drop("severity")), rows_of(expected.drop("severity"))
    )


@pytest.mark.parametrize("only", ["false", "severity = 'MEDIUM'", "severity = 'LOW'"])
def test_severity_model_handles_empty_or_single_class_training_data(
    spark, odd_dir, tmp_path, only
):
    reports = read_input(spark, odd_dir, "investigation_reports")
    severity.train(reports.filter(only), str(tmp_path / "model"))
    predictions = severity.predict(severity.load(str(tmp_path / "model")), reports)
    assert set(collect_column(predictions, "predicted_severity")) == {
        "LOW" if "LOW" in only else "MEDIUM"
    }


def test_volume_model_beats_per_symbol_mean_baseline(spark, data_dir):
    scored = rows_of(QUERIES["expected_volume_model"](spark, str(data_dir)))
    [baseline] = run_sql(
        """WITH bars AS (SELECT *, bar_time >= '2025-03-13' AS today
                      FROM silver_bars WHERE volume > 0)
        SELECT avg(abs(ln(volume) - level)) AS error, count(level) AS known, count(*) AS bars
        FROM bars LEFT JOIN (SELECT symbol, avg(ln(volume)) AS level FROM bars WHERE NOT today
                             GROUP BY ALL) USING (symbol)
        WHERE today""",
        data_dir,
    )
    abs_errors = [abs(row["surprise"]) for row in scored if row["has_history"]]
    assert (len(scored), len(abs_errors)) == (baseline["bars"], baseline["known"])
    assert statistics.mean(abs_errors) <= 0.85 * baseline["error"]
    assert all(0 < row["expected_volume"] < math.inf for row in scored)


def test_volume_model_handles_empty_training_data(spark):
    bars = make_df(
        spark, "silver_bars", make_bar_series("NEW", at("15:00"), volumes=[1, 100])
    )
    assert collect_column(
        VolumeModel.fit(bars.limit(0)).score(bars), "expected_volume"
    ) == [1, 1]


def test_clusters_explain_at_least_half_of_profile_variance(spark, data_dir):
    clustered = by_key(
        QUERIES["volume_profile_clusters"](spark, str(data_dir)), "symbol"
    )
    hourly_ratios_sql = ", ".join(
        f"coalesce(avg(volume) FILTER (hour(bar_time) = {hour}) / avg(volume), 1)"
        for hour in range(13, 21)
    )
    exact = run_sql(
        f"""SELECT symbol, [{hourly_ratios_sql}] AS profile FROM silver_bars WHERE volume > 0
        GROUP BY symbol HAVING count(*) >= 100""",
        data_dir,
    )
    assert len(clustered) == len(exact)
    profiles = np.array([row["profile"] for row in exact])
    labels = np.array([clustered[row["symbol"]]["cluster_id"] for row in exact])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    expected_distances = ((profiles - centroids) ** 2).sum(axis=1)
    assert set(labels) <= {0, 1, 2, 3}
    actual_distances = [clustered[row["symbol"]]["squared_distance"] for row in exact]
    assert actual_distances == pytest.approx(expected_distances)
    assert (
        expected_distances.sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("symbols", [1, 6])
def test_identical_profiles_share_a_cluster(spark, symbols):
    profiles = spark.range(symbols).selectExpr(
        "string(id) AS symbol", "100L AS bar_count", "array_repeat(1D, 8) AS profile"
    )
    clustered = rows_of(cluster_profiles(profiles))
    assert len({row["cluster_id"] for row in clustered}) == 1
    assert [row["squared_distance"] for row in clustered] == [0] * symbols


def test_beta_is_null_when_peer_returns_have_zero_variance(spark):
    oscillating_closes = [100 + i * 7 % 11 for i in range(40)]
    closes = {"WAVY": oscillating_closes, "FLAT": [3] * 40, "STILL": [7] * 40}
    rows = [
        row
        for symbol, c in closes.items()
        for row in make_bar_series(symbol, at("15:00"), c)
    ]
    watchlist = make_df(
        spark, "watchlist", [{"symbol": s, "sector": "Tools"} for s in closes]
    )
    fits = by_key(
        sector_beta(gold_bars(make_df(spark, "silver_bars", rows)), watchlist), "symbol"
    )
    assert (fits["WAVY"]["beta"], fits["WAVY"]["correlation"]) == (None, None)
    assert (fits["FLAT"]["beta"], fits["FLAT"]["correlation"]) == (0, None)
