"""Fuzz the decoder against Python's JSON parser with synthetic, deliberately corrupted payloads."""

import json
import math
import random
import re
from datetime import UTC, datetime

from tapelens.ingest.quotes import decode
from tests.rows import by_key, make_df, message

VALUES = [
    *'null true 0 -0 7 -7 1.0 2.5e3 1e999 NaN -Infinity 9223372036854775807 "" "7" "NaN"'.split(),
    *'9223372036854775808 [] [1] {} {"close":1} "Caf\\u00e9" "ELEVENCHARS" "🤔🤔🤔🤔🤔🤔"'.split(),
]
VALID_FIELDS = {
    "symbol": '"AAA"',
    "sector": '"Tools"',
    "close": "12.5",
    "volume": "100",
    "extra": '{"a": ["b"]}',
    "fetched_at": '"2025-03-13T12:05:06.789-04:00"',
}


def generate_corrupted_payload(rng: random.Random) -> str:
    fields = [
        (name, rng.choice([valid] * 90 + VALUES))
        for name, valid in VALID_FIELDS.items()
    ]
    rng.shuffle(fields)
    payload = "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"
    for _ in range(rng.choice([0, 1, 1, 2])):
        offset = rng.randrange(len(payload) + 1)
        noise = rng.choice(["", *"{}[]\",:\\'/ \n\t09.eTZ+-"])
        payload = (
            payload[:offset] + noise + payload[offset + rng.choice([0, 1, 1, 500]) :]
        )
    return payload


def parse_timestamp(text) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        timestamp = datetime.fromisoformat(re.fullmatch(pattern, text)[0])
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def reference_decode(payload: str) -> dict:
    try:
        # The decoder accepts both +Infinity and -Infinity; Python's parser rejects the plus sign.
        fields = json.loads(re.sub(r"(?<=: )\+(?=Infinity)", "", payload))
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return {"reason": "not_json_object"}
    symbol, sector, close, volume = map(
        fields.get, ("symbol", "sector", "close", "volume")
    )
    if not (isinstance(symbol, str) and 1 <= len(symbol) <= 10):
        return {"reason": "bad_symbol"}
    if not (fetched_at := parse_timestamp(fields.get("fetched_at"))):
        return {"reason": "bad_fetched_at"}
    is_number = type(close) in (int, float)
    return {
        "reason": None,
        "symbol": symbol,
        "fetched_at": fetched_at,
        "sector": sector if isinstance(sector, str) else None,
        "close_price": float(close) if is_number and math.isfinite(close) else None,
        "volume": (
            volume if type(volume) is int and -(2**63) <= volume < 2**63 else None
        ),
    }


def test_decode_matches_python_reference_on_corrupted_payloads(spark):
    rng = random.Random(0)
    payloads = [generate_corrupted_payload(rng) for _ in range(50_000)]
    messages = make_df(
        spark,
        "quote_messages",
        [message(i, payload) for i, payload in enumerate(payloads)],
    )
    decoded = by_key(decode(messages), "message_id")
    mismatches = [
        (payload, decoded[i]["reason"])
        for i, payload in enumerate(payloads)
        if not reference_decode(payload).items() <= decoded[i].items()
    ]
    assert not mismatches, f"{len(mismatches)} differ, such as {mismatches[:12]}"
    assert len({row["reason"] for row in decoded.values()}) == 4
