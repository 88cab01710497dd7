"""Test evidence and comparison queries on small inputs with hand-computed expected results."""

from datetime import date, timedelta

from tapelens.detection.bars import gold_bars
from tapelens.detection.queries import feed_changes
from tapelens.evidence.filings import count_prior_filings
from tapelens.evidence.options import build_options_evidence
from tapelens.evidence.peers import peers_at_anomaly_time
from tapelens.evidence.prices import price_history
from tapelens.history.patterns import compute_forward_returns
from tapelens.quality.queries import silver_reconcile
from tests.compare import rows_of
from tests.rows import (
    NOW,
    at,
    bar,
    make_bar_series,
    by_key,
    collect_column,
    make_df,
    quote,
    write_data,
)

TODAY = NOW.date()


def make_watchlist(spark, **sectors):
    return make_df(
        spark,
        "watchlist",
        [{"symbol": s, "sector": name} for s, name in sectors.items()],
    )


def test_price_history_computes_averages_and_five_day_trend(spark):
    daily_bars = [
        {
            "symbol": "AAA",
            "trade_date": date(2025, 3, 1 + n),
            "high_price": close + 1.0,
            "low_price": close - 1.0,
            "close_price": float(close),
            "volume": 1000 + n,
        }
        for n, close in enumerate([10, 20, 21, 22, 23, 25, 0])
    ]
    evidence = price_history(make_df(spark, "daily_bars", daily_bars + daily_bars[:1]))
    actual = by_key(
        evidence.for_symbols(make_watchlist(spark, AAA="x", BBB="x")), "symbol"
    )
    assert list(actual["AAA"].values())[1:8] == [6, 1002, 20.17, 26, 9, 25, "up"]
    assert actual["AAA"]["assessment"] == "5d trend +25.00% (up), avg vol 1,002"
    assert actual["BBB"]["error"] == "No history for BBB"


def test_options_evidence_aggregates_nearest_expiry(spark):
    option_chain = [
        (1, "call", 100, 0.2),
        (1, "call", 200, 0.4),
        (1, "put", 400, 0.9),
        (8, "put", 9, 0.1),
    ]
    contracts = [
        {
            "symbol": "AAA",
            "expiry": TODAY + timedelta(days_to_expiry),
            "side": side,
            "volume": volume,
            "implied_volatility": volatility,
        }
        for days_to_expiry, side, volume, volatility in option_chain
    ]
    evidence = build_options_evidence(make_df(spark, "option_contracts", contracts))
    [actual] = rows_of(evidence.for_symbols(make_watchlist(spark, AAA="x")))
    assert list(actual.values())[1:6] == [TODAY + timedelta(1), 300, 400, 1.333, 30]
    assert actual["assessment"].startswith("ELEVATED puts (1.33)")


def test_peer_counts_use_as_of_state_across_days(spark):
    states = [
        ("BBB", at("2025-03-12 20:00"), True),
        ("AAA", at("15:00"), True),
        ("CCC", at("15:10"), True),
        ("AAA", at("15:10"), True),
        ("BBB", at("15:20"), False),
        ("ZZZ", at("15:25"), True),
        ("AAA", at("15:30"), False),
    ]
    scored = spark.createDataFrame(
        states, "symbol STRING, bar_time TIMESTAMP, is_anomaly BOOLEAN"
    )
    anomalies = scored.filter("symbol = 'AAA'").selectExpr(
        "*", "'a' AS anomaly_id", "'t' AS anomaly_type"
    )
    watchlist = make_watchlist(spark, AAA="x", BBB="x", CCC="x", DDD="x", ZZZ="y")
    actual = rows_of(
        peers_at_anomaly_time(anomalies, scored, watchlist).orderBy("bar_time")
    )
    counts = [tuple(row.values())[-4:] for row in actual]
    assert counts == [(3, 1, 1, False), (3, 2, 2, True), (3, 2, 1, False)]


def test_prior_filings_use_inclusive_seven_day_lookback(spark):
    filing_cases = [
        (1, "4", 8),
        (2, "4", 7),
        (2, "4", 7),
        (3, "8-K", 2),
        (4, "4/A", 0),
        (5, "8-K", -1),
    ]
    filings = [
        {
            "filing_id": n,
            "symbol": "AAA",
            "form_type": form,
            "filed_on": TODAY - timedelta(days_ago),
        }
        for n, form, days_ago in filing_cases
    ]
    anomalies = spark.createDataFrame(
        [(symbol, NOW, "price_move", TODAY) for symbol in ("AAA", "BBB")],
        "symbol STRING, bar_time TIMESTAMP, anomaly_type STRING, anomaly_date DATE",
    )
    actual = by_key(
        count_prior_filings(anomalies, make_df(spark, "filings", filings)), "symbol"
    )
    assert list(actual["AAA"].values())[3:] == [1, 1, 3, 2]
    assert list(actual["BBB"].values())[3:] == [0, 0, None, None]


def test_forward_returns_use_first_same_day_bar_at_or_after_horizon(spark):
    closes = {
        "15:00": 100,
        "15:04": 1,
        "15:05": 110,
        "15:20": 95,
        "2025-03-14 15:00": 500,
    }
    bars = gold_bars(
        make_df(spark, "silver_bars", [bar("AAA", at(t), c) for t, c in closes.items()])
    )
    anomaly = bars.filter("close_price = 100").selectExpr(
        "*",
        "bar_date AS anomaly_date",
        "'price_move' AS anomaly_type",
        "1 AS severity_score",
    )
    returns = compute_forward_returns(anomaly, bars)
    assert collect_column(returns, "return_pct", "horizon_minutes") == [10, -5, None]
    assert collect_column(returns, "later_bar_time", "horizon_minutes") == [
        at("15:05"),
        at("15:20"),
        None,
    ]


def test_refresh_adds_new_moves_and_removes_moves_with_expired_lookback_bars(
    spark, tmp_path
):
    closes = [100] * 5 + [104]
    bars = make_bar_series("OLD", at("2025-03-11 16:56"), closes) + make_bar_series(
        "NEW", at("16:52"), closes
    )
    data_dir = write_data(
        tmp_path, silver_bars=bars + make_bar_series("SAME", at("15:00"), closes)
    )
    changes = by_key(feed_changes(spark, str(data_dir)), "symbol")
    assert {symbol: tuple(row.values())[4:] for symbol, row in changes.items()} == {
        "OLD": ("removed", 4, None, 2, None),
        "NEW": ("added", None, 4, None, 2),
    }


def test_silver_reconcile_reports_matching_missing_and_mismatched_bars(spark, tmp_path):
    stored_bars = [bar("AAA", at("16:00"), 100, 10), bar("AAA", at("16:02"), 100, 10)]
    times = ["16:00:05", "16:01:05", "16:02:05", "16:02:30", "16:03:05"]
    messages = [quote(n, at(time)) for n, time in enumerate(times)]
    data_dir = write_data(tmp_path, silver_bars=stored_bars, quote_messages=messages)
    reconciled = silver_reconcile(spark, str(data_dir))
    assert collect_column(reconciled, "status", "bar_time") == [
        "same",
        "missing",
        "differs",
    ]
    assert collect_column(reconciled, "rebuilt_volume", "bar_time") == [10, 10, 20]
