"""Operational metrics for the producer and the consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.config import UNKNOWN_SECTOR
from tapelens.functions import exprs
from tapelens.functions.clock import MINUTE, floor_timestamp, seconds_between
from tapelens.ingest.bars import BAR_TIME
from tapelens.ingest.producer import COMPLETED_BARS
from tapelens.ingest.quotes import parse_quotes
from tapelens.operators.joins import lookup_join
from tapelens.operators.sequences import with_running_totals

POLL_INTERVAL_SECONDS = 60

_PUBLISHED = f"coalesce(array_size({COMPLETED_BARS}) > 0, false) AS published"
_BATCH_AT = f"{floor_timestamp('received_at', MINUTE)} AS batch_at"


def count_polls_by_symbol(polls: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count total, published, failed and no-bar polls for each watchlist or polled symbol."""
    counts = (
        polls.selectExpr(
            "symbol", "fetched_at", _PUBLISHED, "history IS NULL AS failed"
        )
        .groupBy("symbol")
        .agg(
            *exprs(
                "count(*) AS polls",
                "count_if(published) AS published",
                "count_if(failed) AS failed",
                "max(fetched_at) FILTER (WHERE published) AS last_published_at",
            )
        )
    )
    return watchlist.join(counts, "symbol", "full").selectExpr(
        "symbol",
        f"coalesce(sector, '{UNKNOWN_SECTOR}') AS sector",
        "coalesce(polls, 0) AS poll_count",
        "coalesce(published, 0) AS published_count",
        "coalesce(failed, 0) AS failed_count",
        "coalesce(polls - published - failed, 0) AS no_bar_count",
        "last_published_at",
    )


def count_polls_by_cycle(
    polls: DataFrame,
    watchlist: DataFrame,
    interval_seconds: int = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Count published and missed symbols per poll cycle, and flag cycles that overran."""
    per_symbol = (
        polls.selectExpr("cycle_at", "symbol", "fetched_at", _PUBLISHED)
        .groupBy("cycle_at", "symbol")
        .agg(
            *exprs(
                "count(*) AS polls",
                "count_if(published) AS sent",
                "max(fetched_at) AS ended",
            )
        )
    )
    per_cycle = (
        lookup_join(
            per_symbol, watchlist.selectExpr("symbol", "true AS listed"), ["symbol"]
        )
        .groupBy("cycle_at")
        .agg(
            *exprs(
                "sum(polls) AS poll_count",
                "sum(sent) AS published_count",
                "count_if(sent > 0) AS symbols_published",
                "count_if(sent > 0 AND listed) AS listed_published",
                f"{seconds_between('cycle_at', 'max(ended)')} AS duration_seconds",
            )
        )
    )
    return per_cycle.withColumn(
        "listed", watchlist.agg(F.count("*")).scalar()
    ).selectExpr(
        "cycle_at",
        "poll_count",
        "published_count",
        "symbols_published",
        "listed - listed_published AS symbols_missed",
        "duration_seconds",
        f"duration_seconds > {interval_seconds} AS overran",
    )


def count_writes_by_symbol(messages: DataFrame) -> DataFrame:
    """Count each symbol's quotes and the one-minute batches that wrote it to each layer."""
    return (
        parse_quotes(messages, ["sector"])
        .groupBy(*exprs("symbol", _BATCH_AT))
        .agg(*exprs("count(*) AS quotes", "count(sector) AS ticks"))
        .groupBy("symbol")
        .agg(
            *exprs(
                "sum(quotes) AS quote_count",
                "count(*) AS bronze_writes",
                "count_if(ticks > 0) AS silver_writes",
                "max(batch_at) AS last_batch_at",
            )
        )
    )


def count_messages_by_minute(messages: DataFrame) -> DataFrame:
    """Count messages, rejects, and affected symbols and bars per arrival minute.

    Bars nest within symbols, so the distinct counts use successive roll-ups. This avoids
    expanding the quotes once per distinct aggregate.
    """
    message_counts = messages.groupBy(*exprs(_BATCH_AT)).agg(
        *exprs("count(*) AS message_count")
    )
    quote_stats = (
        parse_quotes(messages, ["sector"])
        .groupBy(*exprs(_BATCH_AT, "symbol", "sector", BAR_TIME))
        .agg(*exprs("count(*) AS quotes"))
        .groupBy("batch_at", "symbol")
        .agg(*exprs("sum(quotes) AS quotes", "count(sector) AS bars"))
        .groupBy("batch_at")
        .agg(
            *exprs(
                "sum(quotes) AS quotes",
                "count(*) AS symbols",
                "count_if(bars > 0) AS symbols_with_bars",
                "sum(bars) AS bars",
            )
        )
    )
    running_totals = with_running_totals(
        message_counts, "batch_at", {"messages_total": "message_count"}
    )
    return running_totals.join(quote_stats, "batch_at", "left").selectExpr(
        "batch_at",
        "message_count",
        "coalesce(quotes, 0) AS quote_count",
        "message_count - coalesce(quotes, 0) AS reject_count",
        "coalesce(symbols, 0) AS bronze_symbols",
        "coalesce(symbols_with_bars, 0) AS silver_symbols",
        "coalesce(bars, 0) AS bars_touched",
        "messages_total",
    )
