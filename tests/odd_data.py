"""A small test dataset in which nearly every row is an edge case.

The malformed JSON, model responses and all other text are synthetic.
"""

import hashlib
import json
from datetime import date, timedelta
from decimal import Decimal

from tests.rows import (
    NOW,
    at,
    bar,
    make_bar_series,
    call,
    message,
    minutes,
    quote,
    make_report,
    task,
)

NAN = float("nan")
INFINITY = float("inf")


def anomaly_id(symbol: str, time: str, anomaly_type: str) -> str:
    return hashlib.md5(
        f"{symbol}|{at(time):%Y-%m-%d %H:%M:%S}+00|{anomaly_type}".encode()
    ).hexdigest()


VOLUME_SPIKE_ID = anomaly_id("AAA", "16:50", "volume_spike")
PRICE_MOVE_ID = anomaly_id("JUMP", "16:45", "price_move")
UNLISTED_PRICE_MOVE_ID = anomaly_id("007", "16:35", "price_move")


def watchlist() -> list[dict]:
    sectors = {
        "Tools": "AAA BBB CCC FLAT SILENT",
        "Cafés & Bars": "JUMP É/X",
        "Alone": "OWL",
    }
    return [
        {"symbol": s, "sector": sector}
        for sector, symbols in sectors.items()
        for s in symbols.split()
    ]


def silver_bars() -> list[dict]:
    spike_volumes = [1000 + i for i in range(40)] + [90_000]
    oscillating_closes = [100 + (i * 7 % 5) / 10 for i in range(41)]
    return [
        *make_bar_series("AAA", at("16:10"), oscillating_closes, spike_volumes),
        *make_bar_series("BBB", at("16:10"), volumes=spike_volumes),
        *make_bar_series(
            "CCC", at("16:10"), volumes=[v * 10**9 for v in spike_volumes], sector=None
        ),
        *make_bar_series("FLAT", at("15:00"), volumes=[7] * 8),
        # Price changes of exactly 2%, just above 2%, and from a zero close.
        *make_bar_series(
            "JUMP", at("16:39"), [100, 100, 0, 100, 100, 102, 102.0001, 5, 94.9995, 0]
        ),
        *make_bar_series("007", at("16:30"), [0.0001] * 5 + [99_999_999], open_price=0),
        # Price moves and an episode that span midnight, then isolated bars several days apart.
        *make_bar_series(
            "OWL", at("2025-03-11 23:51"), [10] * 6 + [11] * 8, open_price=None
        ),
        *(
            bar("É/X", at("15:00") - timedelta(days), 50 + days)
            for days in range(0, 27, 3)
        ),
        *make_bar_series(
            "HOLE", at("15:00"), volumes=[5, 5, 5, 5, 5, 5, 5, 5, 5, 99], bar_hour=None
        ),
        *make_bar_series(
            "HOLE", at("15:15"), volumes=[None, 0, -4], high_price=1, low_price=None
        ),
        *make_bar_series(
            "HOLE", at("15:22"), volumes=[3] * 6, bar_date=None, processed_at=None
        ),
        *make_bar_series(
            "LATE", at("2025-02-20 15:00"), volumes=[1, 2, 3, 4, 5], processed_at=NOW
        ),
        *make_bar_series("LATE", at("2025-02-21 15:00"), volumes=[6, 7, 8, 9, 10]),
        *make_bar_series("EDGE", at("2025-03-11 16:57"), [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        bar("NEXT", NOW + minutes(3)),
    ]


def quote_messages() -> list[dict]:
    valid = quote(0, NOW)["payload"]
    malformed = [
        None,
        "",
        "null",
        "[]",
        "7",
        f"[{valid}]",
        valid[:-9],
        f"{valid} x",
        f"{valid},{valid}",
    ]
    invalid_timestamps = [
        "2025-03-13",
        "2025-02-30T17:00:00",
        "2025-03-13T24:00:00Z",
        "soon",
        None,
        17,
    ]
    timezone_variants = [
        "17:00:10Z",
        "13:00:10-04:00",
        "22:30:10.000+05:30",
        "17:00:10",
    ]
    messages = [
        quote(0, at("16:50:10"), 1.5),
        quote(0, at("16:55:10"), symbol="GONE"),
        *(message(0, payload, at("16:59"), None) for payload in malformed),
        *(
            quote(0, at("16:59"), fetched_at=timestamp)
            for timestamp in invalid_timestamps
        ),
        *(
            quote(0, at("16:59"), symbol=s)
            for s in ("", "ELEVENCHARS", 7, None, "aaa", "É/X", " ")
        ),
        *(
            quote(0, at("17:00:11"), 5 + i, fetched_at=f"2025-03-13T{time}")
            for i, time in enumerate(timezone_variants)
        ),
        *(
            quote(0, at("17:01:05"), invalid, volume=invalid)
            for invalid in (NAN, None, "n/a", True, [1])
        ),
        quote(0, at("17:02:01"), 1e9, sector="Alpha", volume=1.5),
        quote(
            0,
            at("17:02:02"),
            3.03125,
            sector="Zulu",
            bar_time="2025-03-13T12:00:00-04:00",
        ),
        quote(
            0,
            at("17:02:03"),
            4,
            sector="Mike",
            bar_time="2025-03-13T16:00:00Z",
            volume=0,
        ),
        quote(
            0, at("17:02:04"), 5, sector=None, bar_time="NaT", extra={"deep": [1, {}]}
        ),
        quote(0, at("17:02:05"), 6, sector=12, source=False),
        quote(0, at("17:02:30"), 7, received=at("17:03:59.999999")),
        quote(0, at("17:02:31"), 8, received=at("17:04:00")),
        quote(0, at("2030-01-01 00:00"), 9, received=at("17:04:01"), symbol="FAST"),
        quote(0, at("1969-12-31 23:59:30"), 9, received=at("17:04:02"), symbol="SLOW"),
        *(
            quote(0, at("17:10") + minutes(5 * i), 100 + i * i / 12.5, symbol="007")
            for i in range(9)
        ),
        quote(0, at("17:55:00.000001"), 1, symbol="007"),
        quote(0, at("2025-03-14 13:30"), 500, symbol="007"),
        quote(0, at("2025-03-14 16:00"), volume=10**7, symbol="BBB"),
    ]
    return [row | {"message_id": 3 * i - 20} for i, row in enumerate(messages)]


def quote_polls() -> list[dict]:
    def make_tick(volume, price=1.23455, time=NOW):
        prices = {f"{name}_price": price for name in ("open", "high", "low", "close")}
        return {"bar_time": time, "volume": volume, **prices}

    responses = [
        ("AAA", [make_tick(5), make_tick(6, 2.5), make_tick(0)], 2.00005),
        ("AAA", [make_tick(5, NAN, None), None, make_tick(None)], 0.0),
        ("BBB", [make_tick(0), make_tick(-1)], NAN),
        ("BBB", [], None),
        ("CCC", None, 1.0),
        ("new", [make_tick(1, INFINITY)], INFINITY),
    ]
    return [
        {
            "poll_id": i,
            "cycle_at": NOW + minutes(i % 2),
            "symbol": symbol,
            "fetched_at": NOW + timedelta(seconds=15.25 * i),
            "last_price": price,
            "history": history,
        }
        for i, (symbol, history, price) in enumerate(responses)
    ]


def daily_bars() -> list[dict]:
    def make_daily_series(symbol, closes, **overrides):
        return [
            {
                "symbol": symbol,
                "trade_date": date(2025, 2, 1) + timedelta(i),
                "close_price": close,
            }
            | {
                "high_price": close,
                "low_price": close,
                "volume": 1_234_567 + i,
                **overrides,
            }
            for i, close in enumerate(closes)
        ]

    return [
        *make_daily_series("AAA", [100 + i / 4 for i in range(25)]) * 2,
        *make_daily_series("BBB", [10.01, 10.02], volume=None, high_price=NAN),
        *make_daily_series("CCC", [NAN, None, 0.0, -1.0]),
        *make_daily_series("JUMP", [1000.0, 999.999]),
        *make_daily_series("EXTRA", [2.675]),
    ]


def filings() -> list[dict]:
    def make_filing(filing_id, symbol, form, day, relevance=1.0):
        filed_on = day and date(2025, 3, day)
        columns = ("filing_id", "symbol", "form_type", "filed_on", "relevance")
        return dict(
            zip(columns, (filing_id, symbol, form, filed_on, relevance), strict=True)
        )

    relevances = [NAN, None, 2.0, 2.0, -1.0] + [0.5] * 8
    return [
        *(
            make_filing(i, "AAA", ["4", "8-K", "4/A"][i % 3], 6 + i % 8, relevance)
            for i, relevance in enumerate(relevances)
        ),
        *[make_filing(3, "JUMP", "8-K/A", 13)] * 3,
        *(
            make_filing(20 + i, "BBB", form, 10)
            for i, form in enumerate(["8-k", "4 ", None, "10-Q"])
        ),
        *(
            make_filing(30 + i, "OWL", "4", day)
            for i, day in enumerate([4, 5, 5, 14, None])
        ),
    ]


def option_contracts() -> list[dict]:
    contracts = [
        ("AAA", 14, "call", 1000, 0.25),
        ("AAA", 14, "call", None, NAN),
        ("AAA", 14, "put", 1200, 9.0),
        ("AAA", 21, "put", 99_999, None),
        ("BBB", 14, "put", 12_345, 0.1),
        ("CCC", 14, "call", None, None),
        ("JUMP", 14, "call", 10_000, 0.5),
        ("JUMP", 14, "put", 3045, 0.5),
        ("JUMP", 14, "Put", 77, 0.5),
    ]
    columns = ("symbol", "expiry", "side", "volume", "implied_volatility")
    return [
        dict(
            zip(columns, (symbol, date(2025, 3, day), *rest), strict=True),
            contract_code=str(i),
        )
        for i, (symbol, day, *rest) in enumerate(contracts)
    ]


def model_calls() -> list[dict]:
    verdict = json.dumps(
        {"severity": "HIGH", "hypothesis": "see ``` here", "confidence": 0.8}
    )
    decision_responses = [
        None,
        " \n",
        "GET_SEC_FILINGS",
        "s",
        "+02 fine",
        "1.",
        "9" * 30,
        "Conclude.",
        "価格",
    ]
    synthesis_responses = [
        f"  ```json\r\n{verdict}\r\n```\n",
        f"```json {verdict} ```",
        f"{verdict} Hope this helps!",
        f"[{verdict}]",
        '{"severity": null, "confidence": "VERY VERY HIGH"}',
        "{}",
        None,
    ]
    calls = [
        *(call(0, "run-a", step, "get_options_data") for step in (0, 0, 1, 2, 3, 7)),
        *(call(0, "run-b", step, "CONCLUDE") for step in (0, 2, 3)),
        *(
            call(0, f"run-{i}", i % 4, response, model_name=None)
            for i, response in enumerate(decision_responses)
        ),
        *(
            call(0, f"run-{i}", None, response)
            for i, response in enumerate(synthesis_responses)
        ),
        call(0, "run-a", None, verdict, error_message="é" * 300, success=False),
        call(
            0, "run-b", None, '{"severity": "high"}', error_message="json_parse_failed"
        ),
        call(0, "no-id", 0, "🤔" * 2500, prompt="🤔" * 4500, success=None),
        call(0, "", 1, "3", latency_ms=None, input_tokens=4),
        call(0, None, 1, "3", call_type=None),
        call(0, "run-c", 1, "3", call_type="decide-step10:price_move"),
    ]
    return [row | {"call_id": i} for i, row in enumerate(calls)]


def investigation_tasks() -> list[dict]:
    return [
        *(task(i, VOLUME_SPIKE_ID, f"run-{i}", at("16:00")) for i in range(7)),
        task(10, PRICE_MOVE_ID, "run-a", at("2025-03-12 23:58"), 3),
        task(11, PRICE_MOVE_ID, "run-a", at("2025-03-12 23:53"), 1),
        task(12, UNLISTED_PRICE_MOVE_ID, "run-b", severity=9),
        task(13, UNLISTED_PRICE_MOVE_ID, "never-called"),
        task(14, PRICE_MOVE_ID, "no-id"),
        task(15, anomaly_id("BBB", "16:50", "volume_spike")),
        task(16, "aged-out", "run-c"),
    ]


def investigation_reports() -> list[dict]:
    findings = [
        None,
        "{",
        "[]",
        '{"other": 1}',
        '{"sec_filings": null}',
        '{"sec_filings": {"total_filings": "3", "assessment": ""}}',
        '{"sector_peers": {"is_sector_wide_event": "true", "error": ""}}',
        '{"sector_peers": {"is_sector_wide_event": false, "error": 5, "assessment": "calm"}}',
        json.dumps(
            {
                "sec_filings": {"total_filings": 0.5, "assessment": "🤔" * 120},
                "price_history": {"error": "é" * 70},
                "options_data": {"assessment": "a"},
                "sector_peers": {"assessment": "b"},
            }
        ),
    ]
    react_step_cases = [
        None,
        [],
        [
            {
                "step": 5,
                "tool": "get_sector_peers",
                "rationale": "override",
                "success": False,
            },
            None,
            {"step": 0, "tool": "get_sec_filings", "duration_ms": 7},
        ],
    ]
    reports = [
        make_report(
            f"r{i}",
            at("12:00:00.12") if i % 2 else at("12:00"),
            findings_json=findings_json,
            react_steps=react_step_cases[i % 3],
            steps_taken=i % 3,
            severity=["HIGH", None, "LOW", "MEDIUM", "high"][i % 5],
            total_time_seconds=Decimal("0.01") * i,
        )
        for i, findings_json in enumerate(findings)
    ]
    return [
        *reports,
        make_report(
            VOLUME_SPIKE_ID, at("2025-03-12 17:00"), hypothesis="🤔" * 99, sector=None
        ),
    ]


def report_saves() -> list[dict]:
    saves = [
        make_report(VOLUME_SPIKE_ID, at("16:07"), sector="Changed", severity="HIGH"),
        make_report(VOLUME_SPIKE_ID, at("16:07"), severity="LOW"),
        make_report(VOLUME_SPIKE_ID, at("2025-03-01 10:00"), severity=None),
        make_report(VOLUME_SPIKE_ID, at("16:07:00.000001"), severity="HIGH "),
        make_report(
            PRICE_MOVE_ID, at("00:00:00"), confidence="ELEVENCHARS", symbol="REFUSED"
        ),
        make_report(
            PRICE_MOVE_ID,
            at("00:00:01"),
            confidence="TEN CHARS!",
            recommended_action="",
        ),
        make_report(PRICE_MOVE_ID, at("00:09"), symbol="LATER"),
        make_report("only-refused", severity="CRITICAL"),
    ]
    return [row | {"save_id": i - 2} for i, row in enumerate(saves)]


BUILDERS = (
    watchlist,
    silver_bars,
    quote_messages,
    quote_polls,
    daily_bars,
    filings,
    option_contracts,
    model_calls,
    investigation_tasks,
    investigation_reports,
    report_saves,
)


def tables() -> dict[str, list[dict]]:
    return {builder.__name__: builder() for builder in BUILDERS}
