"""Decode and validate messages from the quote topic.

A message is a valid quote if its payload is one JSON object with a symbol of 1 to 10 characters
and a valid ``fetched_at``. Any other field that is missing or of the wrong type is set to null.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tapelens.functions.clock import parse_iso
from tapelens.functions.json import json_text
from tapelens.functions.numbers import finite
from tapelens.operators.parsing import with_json_object

MAX_SYMBOL_LENGTH = 10

# Maps each quote column to its JSON field, the SQL type it is parsed as, and its converter.
QUOTE_FIELDS = {
    "symbol": ("symbol", "VARIANT", json_text),
    "sector": ("sector", "VARIANT", json_text),
    "open_price": ("open", "DOUBLE", finite),
    "high_price": ("high", "DOUBLE", finite),
    "low_price": ("low", "DOUBLE", finite),
    "close_price": ("close", "DOUBLE", finite),
    "volume": ("volume", "BIGINT", str),
    "market_price": ("market_price", "DOUBLE", finite),
    "market_volume": ("market_volume", "BIGINT", str),
    "source_bar_time": ("bar_time", "STRING", parse_iso),
    "fetched_at": ("fetched_at", "STRING", parse_iso),
    "quote_source": ("source", "VARIANT", json_text),
}
REQUIRED_FIELDS = ("symbol", "fetched_at")

# Columns needed to build bars, in addition to the required ones.
TICK_FIELDS = ("sector", "close_price", "volume")


def decode(
    messages: DataFrame, wanted: Collection[str] = tuple(QUOTE_FIELDS)
) -> DataFrame:
    """Parse each message into typed columns, with a rejection ``reason`` if it is invalid.

    Only rejected messages keep their payload, which halves the size of a cached batch.

    Args:
        wanted: Columns to decode in addition to the required ones. Spark cannot prune the others
            automatically, and decoding dominates the cost of every job that reads the topic.
    """
    specs = {
        name: spec
        for name, spec in QUOTE_FIELDS.items()
        if name in (*REQUIRED_FIELDS, *wanted)
    }
    schema = ", ".join(f"{field} {data_type}" for field, data_type, _ in specs.values())
    column_exprs = ", ".join(
        f"{convert(f'quote.{field}')} AS {name}"
        for name, (field, _, convert) in specs.items()
    )
    parsed = with_json_object(messages, "payload", schema, "quote").selectExpr(
        "message_id",
        "received_at",
        # Use a generator so each value is converted once, however many filters reference it.
        f"inline(array(struct({column_exprs})))",
        "message_key",
        "payload",
        "quote IS NOT NULL AS is_object",
    )
    reason = f"""CASE
        WHEN NOT is_object THEN 'not_json_object'
        WHEN coalesce(length(symbol), 0) NOT BETWEEN 1 AND {MAX_SYMBOL_LENGTH} THEN 'bad_symbol'
        WHEN fetched_at IS NULL THEN 'bad_fetched_at'
    END"""
    return parsed.selectExpr(
        "* EXCEPT (payload, is_object)",
        f"IF({reason} IS NULL, NULL, payload) AS payload",
        f"{reason} AS reason",
    )


def filter_valid_quotes(decoded: DataFrame) -> DataFrame:
    """Return the valid quotes from decoded messages, including late and resent ones."""
    return decoded.filter("reason IS NULL").drop("message_key", "payload", "reason")


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original payload and rejection reason."""
    return decoded.filter("reason IS NOT NULL").selectExpr(
        "message_id", "received_at", "message_key", "payload", "reason"
    )


def parse_quotes(
    messages: DataFrame, wanted: Collection[str] = tuple(QUOTE_FIELDS)
) -> DataFrame:
    """Decode raw messages and return the valid quotes; see ``decode``."""
    return filter_valid_quotes(decode(messages, wanted))
