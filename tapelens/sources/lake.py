"""Data lake table definitions and their storage layouts."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapelens.functions import exprs
from tapelens.functions.clock import utc_date, utc_hour
from tapelens.session import new_workspace_path
from tapelens.sources import schemas
from tapelens.sources.files import Folder
from tapelens.sources.table import Partition, Table

GOLD_TABLES = (
    "gold_bars",
    "volume_baseline",
    "volume_anomalies",
    "price_anomalies",
    "sector_summary",
    "anomaly_feed",
)

TABLE_NAMES = (
    *GOLD_TABLES,
    "bronze",
    "quarantine",
    "silver",
    "partial_bars",
    "bar_revisions",
    "unstorable_bars",
    "batch_log",
    "feed_marks",
    "daily_moments",
    "edge_bars",
    "refresh_runs",
    "rescored_hours",
    "anomaly_history",
    "volume_moments",
    "baselines",
    "queues",
    "dispatch_counts",
    "lost_tasks",
    "reports",
    "report_index",
    "report_changes",
    "refused_reports",
    "report_tasks",
    "peer_sets",
    "cycle_picks",
    "traces",
    "closed_bars",
    "timely_quotes",
    "late_quotes",
    "stragglers",
    "progress_log",
    "live_baseline",
    "corrected_bars",
    "corrected_price_alerts",
    "corrected_volume_alerts",
    "quote_sessions",
    "volume_alerts",
    "unique_quotes",
    "latest_quotes",
    "price_alerts",
    "message_counts",
    "dispatch_rates",
    "answers",
    "task_outcomes",
)

# Each Silver date is subpartitioned by slot: one for batch-loaded bars, which are immutable,
# and one per hour for bars aggregated from quotes, which late quotes may revise.
LOADED_SLOT = "loaded"
SILVER_KEY = ("symbol", "bar_time")

STREAM_METRICS = "live/stream_metrics"

_BY_TRADE_DATE = {"trade_date": utc_date("bar_time")}
_HOUR_SLOT_EXPR = f"CAST({utc_hour('bar_time')} AS STRING)"
_PARTITION_BY_QUOTE_HOUR = {
    "quote_date": utc_date("fetched_at"),
    "quote_hour": f"CAST({utc_hour('fetched_at')} AS INT)",
}
_PARTITION_BY_REPORT_DATE = {"report_date": utc_date("investigated_at")}
_PARTITION_BY_DISPATCH_DATE = {"dispatch_date": utc_date("dispatched_at")}
_PARTITION_BY_WINDOW_DATE = {"window_date": utc_date("window_start")}
_PARTITION_BY_RECEIVED_DATE = {"received_date": utc_date("received_at")}
_PARTITION_BY_BAR_HOUR = {**_BY_TRADE_DATE, "slot": _HOUR_SLOT_EXPR}

# Gold bars reuse the Silver slots. Scores are partitioned by hour of day: a new bar changes that
# hour's baseline across all dates, and the bars that age out belong to the same hour.
_PARTITION_BY_HOUR_OF_DAY = {
    "slot": "IF(bar_hour BETWEEN 0 AND 23, string(bar_hour), 'other')"
}
_GOLD_PARTITIONING = {
    "gold_bars": {**_BY_TRADE_DATE, "slot": "slot"},
    "volume_anomalies": _PARTITION_BY_HOUR_OF_DAY,
    "price_anomalies": _PARTITION_BY_HOUR_OF_DAY,
}

# For point lookups by anomaly_id: small row groups, each with an adaptively sized Bloom filter.
_ANOMALY_LOOKUP_OPTIONS = {
    "sort_by": ["anomaly_id"],
    "parquet": {
        "parquet.block.size": 8 << 20,
        "parquet.bloom.filter.enabled#anomaly_id": True,
        "parquet.bloom.filter.fpp#anomaly_id": 0.0001,
        "parquet.bloom.filter.adaptive.enabled": True,
    },
}


@dataclass(frozen=True)
class Lake:
    """All tables under one root path. Each accessor opens its table at the current version."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Lake":
        """Return a new, empty lake in the cluster's shared working directory."""
        return cls(spark, new_workspace_path(spark, name))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _table(
        self, name: str, partition_by: dict[str, str] | None = None, **layout
    ) -> Table:
        return Table(self.spark, self.path(name), partition_by, **layout)

    def named(self, name: str) -> Table:
        """Open a table by its name in ``TABLE_NAMES``."""
        return self.gold(name) if name in GOLD_TABLES else getattr(self, name)()

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table by its name in ``TABLE_NAMES``."""
        if name == "silver":
            return self.silver_bars()
        df = self.current_feed() if name == "anomaly_feed" else self.named(name).read()
        return df.drop("slot")

    def create_views(self) -> None:
        """Register every existing table as a temporary view for ``spark.sql``."""
        for name in TABLE_NAMES:
            if self.named(name).exists:
                self.read(name).createOrReplaceTempView(name)
        self.stream_metrics().createOrReplaceTempView("stream_metrics")

    def bronze(self, symbol_folders: bool = False) -> Table:
        """All valid quotes as received, partitioned by hour and sorted by symbol.

        For a new table, ``symbol_folders`` subpartitions each hour by symbol. This makes
        replaying a single symbol cheap, at the cost of one file per symbol per batch.
        """
        return self._table(
            "bronze/quotes",
            _PARTITION_BY_QUOTE_HOUR,
            subfolders=["symbol"] if symbol_folders else [],
            sort_by=["symbol"],
            schema=schemas.BRONZE_QUOTES,
        )

    def quarantine(self) -> Table:
        """Invalid quote messages, with their payload and rejection reason."""
        return self._table(
            "bronze/quarantine", _PARTITION_BY_RECEIVED_DATE, schema=schemas.QUARANTINE
        )

    def silver(self) -> Table:
        """One bar per symbol and minute. Use ``silver_bars`` to include pending revisions."""
        return self._table(
            "silver/bars",
            {
                **_BY_TRADE_DATE,
                "slot": f"IF(is_new, {_HOUR_SLOT_EXPR}, '{LOADED_SLOT}')",
            },
            sort_by=["bar_time", "symbol"],
            schema=f"{schemas.SILVER_BARS}, is_new BOOLEAN",
        )

    def partial_bars(self) -> Table:
        """Partial bar aggregates per batch, in small Parquet pages because reads are selective."""
        return self._table(
            "silver/partial_bars",
            _PARTITION_BY_BAR_HOUR,
            sort_by=["bar_key"],
            schema=schemas.PARTIAL_BARS,
            # Check the size early, or the first page, which holds the late bars, gets 100 rows.
            parquet={
                "parquet.page.row.count.limit": 32,
                "parquet.page.size.row.check.min": 32,
            },
        )

    def bar_revisions(self) -> Table:
        """Bar revisions not yet merged into Silver. A null close price is a tombstone."""
        schema = f"{schemas.SILVER_BARS}, is_new BOOLEAN, revision BIGINT"
        return self._table(
            "silver/bar_revisions", _PARTITION_BY_BAR_HOUR, schema=schema
        )

    def silver_bars(
        self, partitions: Collection[Partition] | None = None, withdrawn: bool = False
    ) -> DataFrame:
        """Read the latest version of each Silver bar; ``is_new`` flags those built from quotes."""
        revisions = self.bar_revisions()
        silver = self.silver()
        partitions = (
            silver.partitions | revisions.partitions
            if partitions is None
            else set(partitions)
        )
        revised_partitions = revisions.partitions & partitions
        bars_df = silver.read(partitions - revised_partitions)
        if revised_partitions:
            revisions_df = revisions.read(revised_partitions)
            latest_df = revisions_df.groupBy(*SILVER_KEY).agg(
                *exprs(f"max_by(struct({', '.join(bars_df.columns)}), revision) AS bar")
            )
            revised_df = (
                latest_df
                if withdrawn
                else latest_df.filter("bar.close_price IS NOT NULL")
            )
            unchanged_df = silver.read(revised_partitions).join(
                revisions_df, [*SILVER_KEY], "left_anti"
            )
            bars_df = bars_df.unionByName(unchanged_df).unionByName(
                revised_df.select("bar.*")
            )
        return bars_df.drop(*silver.partition_by)

    def unstorable_bars(self) -> Table:
        """Aggregated bars that do not fit the Silver schema, with the rejection reason."""
        return self._table(
            "silver/unstorable_bars",
            _PARTITION_BY_BAR_HOUR,
            schema=schemas.UNSTORABLE_BARS,
        )

    def batch_log(self) -> Table:
        """The message count, bar changes and duration of each consumer batch."""
        partition_by = {"batch_date": utc_date("batch_at")}
        return self._table("silver/batch_log", partition_by, schema=schemas.BATCH_LOG)

    def gold(self, name: str) -> Table:
        """Open one of ``GOLD_TABLES``, whose partitions a refresh can overwrite individually."""
        if name not in GOLD_TABLES:
            raise ValueError(f"{name!r} is not one of {GOLD_TABLES}")
        return self._table(f"gold/{name}", _GOLD_PARTITIONING.get(name))

    def feed(self) -> Table:
        """Anomalies as of the last refresh. Use ``current_feed`` to apply ``feed_marks``."""
        return self.gold("anomaly_feed")

    def feed_marks(self) -> Table:
        """Markers for anomalies investigated since the feed version recorded in ``sources``."""
        return self._table("gold/feed_marks", schema=schemas.FEED_WATERMARKS)

    def current_feed(self) -> DataFrame:
        """Read the feed, applying any investigation markers and flagging them in ``marked``."""
        marks, feed = self.feed_marks(), self.feed()
        feed_df = feed.read()
        if marks.sources.get("feed") != str(feed.version):
            return feed_df
        latest_saves_df = (
            marks.read()
            .groupBy("anomaly_id")
            .agg(*exprs("max_by(saved_at, version) saved_at"))
        )
        was_marked_expr = "marked" if "marked" in feed_df.columns else "false"
        updates = {
            "investigated": "investigated OR saved_at IS NOT NULL",
            "investigated_at": "coalesce(saved_at, investigated_at)",
            "marked": f"{was_marked_expr} OR saved_at IS NOT NULL",
        }
        columns = dict(zip(updates, exprs(*updates.values()), strict=True))
        return (
            feed_df.join(latest_saves_df, "anomaly_id", "left")
            .withColumns(columns)
            .drop("saved_at")
        )

    def daily_moments(self) -> Table:
        """Partial volume aggregates per Gold bar partition, summed to compute the baseline."""
        return self._table(
            "gold/daily_moments", {"trade_date": "trade_date", "slot": "slot"}
        )

    def edge_bars(self) -> Table:
        """Each symbol's first and last five bars in the recent Gold bar partitions."""
        return self._table(
            "gold/edge_bars", {"trade_date": "trade_date", "slot": "slot"}
        )

    def refresh_runs(self) -> Table:
        """The outcome and duration of every Gold refresh."""
        return self._table("gold/refresh_runs")

    def rescored_hours(self) -> Table:
        """The symbols and hours with changed bars in the last incremental Gold refresh."""
        return self._table("gold/rescored_hours", schema=schemas.RESCORED_HOURS)

    def anomaly_history(self) -> Table:
        """Historical anomalies, partitioned by date."""
        return self._table("history/anomalies", {"anomaly_date": "anomaly_date"})

    def volume_moments(self) -> Table:
        """Partial volume aggregates per load, symbol, date and hour, summed into baselines."""
        return self._table("history/volume_moments", {"loaded_on": "loaded_on"})

    def baselines(self) -> Table:
        """Snapshots of the volume baseline after each daily load."""
        return self._table("history/baselines", {"load_date": "load_date"})

    def evidence(self, name: str) -> Table:
        """Evidence of the given type for all symbols."""
        return self._table(f"evidence/{name}")

    def queues(self) -> Table:
        """Dispatched tasks, partitioned by date and priority queue."""
        return self._table(
            "tasks/queues",
            {**_PARTITION_BY_DISPATCH_DATE, "queue_name": "queue_name"},
            schema=f"{schemas.INVESTIGATION_TASKS}, queue_name STRING",
        )

    def dispatch_counts(self) -> Table:
        """Dispatched task counts per cycle and severity."""
        return self._table("tasks/dispatch_counts", _PARTITION_BY_DISPATCH_DATE)

    def lost_tasks(self) -> Table:
        """Orphaned tasks whose anomaly was no longer in the feed."""
        return self._table("tasks/lost")

    def reports(self) -> Table:
        """The current report for each investigated anomaly."""
        return self._table(
            "reports/current",
            _PARTITION_BY_REPORT_DATE,
            schema=schemas.INVESTIGATION_REPORTS,
        )

    def report_index(self) -> Table:
        """The date partition of each anomaly's report; the highest version takes precedence."""
        return self._table(
            "reports/index", schema=schemas.REPORT_INDEX, **_ANOMALY_LOOKUP_OPTIONS
        )

    def report_changes(self) -> Table:
        """The report change log, with the outcome of each streamed save."""
        return self._table(
            "reports/changes", schema=schemas.REPORT_CHANGES, **_ANOMALY_LOOKUP_OPTIONS
        )

    def refused_reports(self) -> Table:
        """Reports that violated the report table's constraints, with the rejection reason."""
        return self._table("reports/refused", _PARTITION_BY_REPORT_DATE)

    def report_tasks(self) -> Table:
        """The source task of each saved report."""
        return self._table(
            "reports/tasks", _PARTITION_BY_REPORT_DATE, schema=schemas.REPORT_TASKS
        )

    def peer_sets(self) -> Table:
        """The per-sector sets of anomalous symbols referenced by each date's reports."""
        return self._table(
            "reports/peer_sets", _PARTITION_BY_REPORT_DATE, schema=schemas.PEER_SETS
        )

    def cycle_picks(self) -> Table:
        """The anomalies selected in each monitor cycle, with their severity."""
        partition_by = {"cycle_date": utc_date("cycle_at")}
        return self._table(
            "tasks/cycle_picks", partition_by, schema=schemas.CYCLE_SELECTIONS
        )

    def traces(self) -> Table:
        """Traces of all LLM calls."""
        partition_by = {"call_date": utc_date("called_at")}
        return self._table("reports/traces", partition_by, schema=schemas.MODEL_CALLS)

    def closed_bars(self) -> Table:
        """Bars from the live stream, each as of the time its window closed."""
        return self._table(
            "live/closed_bars", _BY_TRADE_DATE, schema=schemas.CLOSED_BARS
        )

    def timely_quotes(self) -> Table:
        """The on-time quotes used to build the live bars, including resent duplicates."""
        return self._table(
            "live/timely_quotes",
            _PARTITION_BY_QUOTE_HOUR,
            schema=schemas.ON_TIME_QUOTES,
        )

    def late_quotes(self) -> Table:
        """Quotes that arrived after their bar had closed."""
        return self._table(
            "live/late_quotes", _BY_TRADE_DATE, schema=schemas.LATE_QUOTES
        )

    def stragglers(self) -> Table:
        """Quotes that were on time according to their timestamps but reached a job too late."""
        partition_by = {"quote_date": utc_date("fetched_at")}
        return self._table("live/stragglers", partition_by, schema=schemas.STRAGGLERS)

    def progress_log(self) -> Table:
        """Per-batch progress of the live bar stream: message outcomes, backlog and open bars."""
        partition_by = {"received_date": utc_date("arrived_through")}
        return self._table(
            "live/progress_log", partition_by, schema=schemas.PROGRESS_LOG
        )

    def stream_metrics(self) -> DataFrame:
        """Read one row per micro-batch of every stream; metrics that do not apply are null.

        A non-windowed job with a batch size limit reports ``input_rows`` in one row per backlog,
        and its counts in one row per batch.
        """
        metrics_dir = Folder(self.spark, self.path(STREAM_METRICS))
        reader = self.spark.read.schema(schemas.STREAM_METRICS)
        return reader.json([metrics_dir.path] if metrics_dir.exists() else [])

    def live_baseline(self) -> Table:
        """The volume baseline used to score live alerts."""
        return self._table("live/baseline")

    def corrected_bars(self) -> Table:
        """Closed bars corrected to include late quotes."""
        return self._table("corrected/bars", _BY_TRADE_DATE, schema=schemas.CLOSED_BARS)

    def corrected_price_alerts(self) -> Table:
        """Price moves detected in the corrected bars."""
        return self._table(
            "corrected/price_alerts", _BY_TRADE_DATE, schema=schemas.PRICE_ALERTS
        )

    def corrected_volume_alerts(self) -> Table:
        """Volume spikes detected in the corrected bars."""
        return self._table(
            "corrected/volume_alerts", _BY_TRADE_DATE, schema=schemas.VOLUME_ALERTS
        )

    def quote_sessions(self) -> Table:
        """Completed quote sessions for each symbol."""
        partition_by = {"received_date": utc_date("first_received_at")}
        return self._table(
            "live/quote_sessions", partition_by, schema=schemas.QUOTE_SESSIONS
        )

    def volume_alerts(self) -> Table:
        """Volume spikes detected in the live stream."""
        return self._table(
            "live/volume_alerts", _BY_TRADE_DATE, schema=schemas.VOLUME_ALERTS
        )

    def unique_quotes(self) -> Table:
        """Deduplicated quotes, keeping the first from each poll."""
        return self._table(
            "live/unique_quotes", _PARTITION_BY_QUOTE_HOUR, schema=schemas.UNIQUE_QUOTES
        )

    def latest_quotes(self) -> Table:
        """The latest quote with a price for each symbol."""
        return self._table("live/latest_quotes", schema=schemas.LATEST_QUOTES)

    def price_alerts(self) -> Table:
        """Price moves detected in the live stream."""
        return self._table(
            "live/price_alerts", _BY_TRADE_DATE, schema=schemas.PRICE_ALERTS
        )

    def message_counts(self) -> Table:
        """Message counts per micro-batch, minute and key."""
        return self._table(
            "live/message_counts",
            _PARTITION_BY_WINDOW_DATE,
            schema=schemas.MESSAGE_COUNTS,
        )

    def dispatch_rates(self) -> Table:
        """Task dispatch rates per sliding window and severity."""
        return self._table(
            "live/dispatch_rates",
            _PARTITION_BY_WINDOW_DATE,
            schema=schemas.DISPATCH_RATES,
        )

    def answers(self) -> Table:
        """Report completion times, for joining with tasks."""
        return self._table("live/answers", _PARTITION_BY_REPORT_DATE)

    def task_outcomes(self) -> Table:
        """The status of every task, answered or pending."""
        return self._table(
            "live/task_outcomes",
            _PARTITION_BY_DISPATCH_DATE,
            schema=schemas.TASK_OUTCOMES,
        )
