"""Evidence from SEC filings: insider trades (Form 4) and material events (Form 8-K)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.config import as_utc
from tapelens.evidence.findings import Evidence
from tapelens.functions import exprs
from tapelens.functions.text import quoted_list
from tapelens.operators.joins import lookup_join
from tapelens.operators.ranking import top_n_per_group

INSIDER_TRADE = "4"
MATERIAL_EVENT = "8-K"
SEARCHED_FORMS = (
    INSIDER_TRADE,
    MATERIAL_EVENT,
    f"{INSIDER_TRADE}/A",
    f"{MATERIAL_EVENT}/A",
)

SEARCH_LOOKBACK_DAYS = 7
MAX_SEARCH_HITS = 10

_FINDING_EXPRS = (
    "CAST(coalesce(hits, 0) AS INT) AS total_filings",
    "CAST(coalesce(trades, 0) AS INT) AS form4_count",
    "CAST(coalesce(events, 0) AS INT) AS form8k_count",
    "coalesce(trades > 0, false) AS has_insider_activity",
    "coalesce(events > 0, false) AS has_material_events",
    "coalesce(trade_ids, '') AS form4_ids",
    "coalesce(event_ids, '') AS form8k_ids",
    """coalesce(
        concat('FOUND: ', trades, ' insider trades, ', events, ' material events'),
        'No recent filings found') AS assessment""",
    "CAST(NULL AS STRING) AS error",
)

FILING_TYPE = """STRUCT<
    filing_id BIGINT, form_type STRING, filed_at DATE, entity_name STRING, description STRING>"""

_FILING_STRUCT = """struct(
    filing_id, form_type, first(period_of_report) AS filed_at,
    coalesce(first(entity_name), '') AS entity_name,
    coalesce(first(file_description), '') AS description)"""


def build_filing_evidence(
    filings: DataFrame,
    now: datetime,
    days: int = SEARCH_LOOKBACK_DAYS,
    max_hits: int = MAX_SEARCH_HITS,
) -> Evidence:
    """Summarize each symbol's most relevant filings in the last ``days``, including amendments."""
    today = as_utc(now).date()
    matches_df = (
        filings.filter(
            f"filed_on BETWEEN DATE '{today - timedelta(days)}' AND DATE '{today}'"
        )
        .filter(f"form_type IN ({quoted_list(SEARCHED_FORMS)})")
        .groupBy(
            *exprs(
                "symbol",
                "filing_id",
                "form_type",
                "nanvl(relevance, NULL) AS relevance",
            )
        )
        .agg(*exprs(f"{_FILING_STRUCT} AS filing"))
    )
    order_by = [F.desc_nulls_last("relevance"), "filing_id"]

    def collect_by_rank(column: str, form_type: str) -> str:
        collected = f"collect_list(struct(hit, {column})) FILTER (WHERE form_type = '{form_type}')"
        return f"sort_array({collected}).{column}"

    def concat_ids(form_type: str) -> str:
        return f"array_join(CAST({collect_by_rank('filing_id', form_type)} AS ARRAY<STRING>), ',')"

    facts_df = (
        top_n_per_group(matches_df, ["symbol"], order_by, max_hits, "hit")
        .groupBy("symbol")
        .agg(
            *exprs(
                "count(*) AS hits",
                f"count_if(form_type = '{INSIDER_TRADE}') AS trades",
                f"count_if(form_type = '{MATERIAL_EVENT}') AS events",
                f"{concat_ids(INSIDER_TRADE)} AS trade_ids",
                f"{concat_ids(MATERIAL_EVENT)} AS event_ids",
                f"{collect_by_rank('filing', INSIDER_TRADE)} AS form4",
                f"{collect_by_rank('filing', MATERIAL_EVENT)} AS form8k",
            )
        )
    )
    return Evidence(
        "sec_filings", facts_df, _FINDING_EXPRS, details=("form4", "form8k")
    )


def count_prior_filings(
    anomalies: DataFrame, filings: DataFrame, days: int = SEARCH_LOOKBACK_DAYS
) -> DataFrame:
    """Count the filings on or up to ``days`` before each historical anomaly's ``anomaly_date``.

    Daily filing counts are exploded onto every date whose lookback window includes them. This
    replaces a range join with an equi-join on symbol and date.
    """
    daily_counts_df = (
        filings.filter(f"form_type IN ('{INSIDER_TRADE}', '{MATERIAL_EVENT}')")
        .filter("filed_on IS NOT NULL")
        .select("symbol", "filed_on", "filing_id", "form_type")
        .distinct()
        .groupBy("symbol", "filed_on")
        .agg(
            *exprs(
                f"count_if(form_type = '{INSIDER_TRADE}') AS trades",
                f"count_if(form_type = '{MATERIAL_EVENT}') AS events",
                "min(filing_id) AS filing_id",
            )
        )
    )
    rolling_counts_df = (
        daily_counts_df.selectExpr("*", f"explode(sequence(0, {days})) AS age")
        .groupBy(*exprs("symbol", "date_add(filed_on, age) AS anomaly_date"))
        .agg(
            *exprs(
                "sum(trades) AS trades",
                "sum(events) AS events",
                "min_by(filing_id, age) AS latest_filing_id",
                "min(age) AS days_since_filing",
            )
        )
    )
    return lookup_join(
        anomalies, rolling_counts_df, ["symbol", "anomaly_date"]
    ).selectExpr(
        "symbol",
        "bar_time",
        "anomaly_type",
        "coalesce(trades, 0) AS form4_count",
        "coalesce(events, 0) AS form8k_count",
        "latest_filing_id",
        "days_since_filing",
    )
