"""Convert quote service responses into keyed JSON messages."""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tapelens.config import UNKNOWN_SECTOR
from tapelens.functions.clock import EPOCH, format_iso
from tapelens.functions.json import as_json
from tapelens.functions.numbers import finite
from tapelens.functions.text import quoted
from tapelens.operators.joins import lookup_join
from tapelens.sources.topics import FolderTopic, Topic

DEFAULT_SOURCE = "quote-service"
POLL_INTERVAL = timedelta(seconds=60)

# The in-progress minute is reported with a volume of 0.
COMPLETED_BARS = "filter(history, bar -> bar.volume > 0)"


def extract_completed_quotes(
    polls: DataFrame, watchlist: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return each poll's last completed bar as a quote with a JSON ``payload``.

    Failed polls and polls without a completed bar are dropped.
    """
    price_columns = ("open_price", "high_price", "low_price", "close_price")
    latest_bars = polls.selectExpr(
        "*", f"explode(slice({COMPLETED_BARS}, -1, 1)) AS bar"
    ).selectExpr(
        "poll_id",
        "symbol",
        *(
            f"round({finite(f'bar.{column}')}, 4) AS {column}"
            for column in price_columns
        ),
        "bar.volume",
        f"round({finite('nullif(last_price, 0)')}, 4) AS market_price",
        "avg_volume_3m AS market_volume",
        "bar.bar_time",
        "fetched_at",
    )
    quotes = lookup_join(latest_bars, watchlist, ["symbol"]).selectExpr(
        "poll_id",
        "symbol",
        f"coalesce(sector, '{UNKNOWN_SECTOR}') AS sector",
        "* EXCEPT (poll_id, symbol, sector)",
    )
    payload = f"""struct(
        symbol, sector, open_price AS open, high_price AS high, low_price AS low,
        close_price AS close, volume, market_price, market_volume,
        {format_iso("bar_time")} AS bar_time, {format_iso("fetched_at")} AS fetched_at,
        {quoted(source)} AS source)"""
    return quotes.selectExpr("*", f"{as_json(payload)} AS payload")


def publish_polls(
    polls: DataFrame, watchlist: DataFrame, topic: Topic, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Publish the polls' quotes to the topic, keyed by symbol, and return the quotes."""
    quotes = extract_completed_quotes(polls, watchlist, source)
    topic.publish(
        quotes.selectExpr("poll_id AS send_id", "symbol AS message_key", "payload")
    )
    return quotes


def end_of_cycle(cycle_at: datetime) -> datetime:
    return cycle_at + POLL_INTERVAL


def publish_cycles(
    polls: DataFrame,
    watchlist: DataFrame,
    topic: FolderTopic,
    clock: Callable[[datetime], datetime] = end_of_cycle,
) -> Iterator[datetime]:
    """Replay recorded polls in cycle order, yielding each cycle's start time once it is published.

    ``clock`` maps a cycle's start time to its publish time on the topic.
    """
    for [start_micros] in sorted(
        polls.selectExpr("unix_micros(cycle_at)").distinct().collect()
    ):
        cycle_at = EPOCH + timedelta(microseconds=start_micros)
        cycle_polls = polls.filter(f"cycle_at = timestamp_micros({start_micros})")
        publish_polls(cycle_polls, watchlist, topic.at(clock(cycle_at)))
        yield cycle_at
