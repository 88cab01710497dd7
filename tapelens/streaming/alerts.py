"""Emit alerts as bars close, using the same rules as the Gold detectors."""

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tapelens.config import DetectionConfig
from tapelens.detection.price import (
    MOVE_BARS,
    MOVE_DIRECTION,
    MOVE_SEVERITY,
    is_move,
    price_change_pct,
)
from tapelens.detection.volume import score_volume
from tapelens.functions.clock import utc_hour
from tapelens.functions.json import as_json
from tapelens.sources.files import Folder
from tapelens.sources.lake import Lake
from tapelens.sources.topics import Topic
from tapelens.streaming.bars import CLOSED_BAR_OUTPUTS, Outputs, build_bar_job
from tapelens.streaming.runner import StreamRun
from tapelens.streaming.windows import WindowJob, run_window_job

_LAGGED_SCHEMA = "symbol STRING, bar STRING, close_5min_ago DOUBLE"


class LaggedCloseProcessor(StatefulProcessor):
    """Keeps the close prices of a symbol's last five traded bars as a list in the state store.

    State is read and written only for symbols with a closed bar in the batch. A symbol has at most
    one bar per minute, regardless of its quote count, and its bars close in time order.

    Each field adds serialization overhead, so a bar reaches Python as one space-delimited string:
    its time, its close (empty if it has no volume), and a JSON payload that is passed through.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._closes = handle.getListState("closes", "close_price DOUBLE")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], _: TimerValues
    ) -> Iterator[Row]:
        closes = deque((close for (close,) in self._closes.get()), MOVE_BARS)
        make_row = Row("symbol", "bar", "close_5min_ago")
        bars = (serialized_bar.split(" ", 2) for _, serialized_bar in rows)
        for _, close, bar_json in sorted(bars, key=lambda parts: int(parts[0])):
            lagged_close = None
            if close:
                lagged_close = closes[0] if len(closes) == MOVE_BARS else None
                closes.append(float(close))
            yield make_row(key[0], bar_json, lagged_close)
        if closes:
            self._closes.put([(close,) for close in closes])


def with_earlier_close(bars: DataFrame) -> DataFrame:
    """Add ``close_5min_ago`` to a stream of closed bars; it is null for a bar without volume."""
    timestamp_columns = [name for name, dtype in bars.dtypes if dtype == "timestamp"]
    # Epoch microseconds round-trip through Python regardless of the year or session time zone.
    with_micros = bars.withColumns(
        {name: F.unix_micros(name) for name in timestamp_columns}
    )
    payload_schema = with_micros.drop("symbol").schema
    traded_close_expr = "IF(volume > 0, string(close_price), '')"
    payload_expr = as_json(f"struct({', '.join(payload_schema.names)})")
    serialized_expr = (
        f"concat_ws(' ', string(bar_time), {traded_close_expr}, {payload_expr})"
    )
    serialized = with_micros.selectExpr("symbol", f"{serialized_expr} AS bar")
    lagged = serialized.groupBy("symbol").transformWithState(
        LaggedCloseProcessor(), _LAGGED_SCHEMA, "Append", "None"
    )
    bar_fields = F.inline(F.array(F.from_json("bar", payload_schema)))
    deserialized = lagged.select("symbol", bar_fields, "close_5min_ago")
    return deserialized.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_columns}
    )


def price_alerts(bars: DataFrame, threshold: float) -> DataFrame:
    """Return the bars whose close differs from ``close_5min_ago`` by over ``threshold`` percent."""
    prices = bars.withColumnRenamed("close_price", "current_price").selectExpr(
        "*",
        "try_cast(close_5min_ago AS DECIMAL(18, 4)) AS exact_before",
        "try_cast(current_price AS DECIMAL(18, 4)) AS exact_after",
    )
    # Streaming close prices are unbounded; fall back to doubles when the decimal cast overflows.
    fits_decimal = "exact_before + exact_after IS NOT NULL"
    exceeds_threshold = f"IF({fits_decimal}, {is_move(threshold, 'exact_before', 'exact_after')}, {is_move(threshold)})"
    change = f"IF({fits_decimal}, {price_change_pct('exact_before', 'exact_after')}, {price_change_pct('close_5min_ago')})"
    moves = prices.filter(exceeds_threshold).selectExpr(
        "symbol",
        "bar_time",
        "current_price",
        "close_5min_ago",
        f"{change} AS price_change_5min_pct",
        f"{MOVE_DIRECTION} AS move_direction",
    )
    return moves.selectExpr("*", f"{MOVE_SEVERITY} AS severity_label")


def volume_alerts(bars: DataFrame, baseline: DataFrame, threshold: float) -> DataFrame:
    """Return the closed bars with a volume spike relative to a stored baseline."""
    with_hour = bars.selectExpr(
        "symbol", "bar_time", "volume", f"{utc_hour('bar_time')} AS bar_hour"
    )
    scored = score_volume(with_hour, baseline, ["symbol", "bar_hour"], threshold)
    return scored.filter("is_anomaly").drop(
        "bar_hour", "stddev_volume_20d", "is_anomaly"
    )


def run_price_alerts(
    topic: Topic, lake: Lake, run: StreamRun, rules: DetectionConfig
) -> DataFrame:
    """Append price alerts to the lake, and return those stored so far."""
    job = build_bar_job(
        "price_alerts", lake, run, _build_price_output(rules), _with_lagged_close
    )
    run_window_job(job, topic, lake, run)
    return lake.price_alerts().read().drop("trade_date")


def run_volume_alerts(
    topic: Topic,
    baseline: DataFrame,
    lake: Lake,
    run: StreamRun,
    rules: DetectionConfig,
) -> DataFrame:
    """Append volume alerts to the lake, and return those stored so far.

    The baseline is stored in the lake when the job first starts. A restart reuses that snapshot
    and ignores ``baseline``; a new baseline requires a new checkpoint.
    """
    job = build_bar_job(
        "volume_alerts", lake, run, _build_volume_output(baseline, lake, run, rules)
    )
    run_window_job(job, topic, lake, run)
    return lake.volume_alerts().read().drop("trade_date")


def build_alerting_job(
    baseline: DataFrame, lake: Lake, run: StreamRun, rules: DetectionConfig
) -> WindowJob:
    """Build a single job that writes closed bars, price alerts and volume alerts."""
    outputs = {
        **CLOSED_BAR_OUTPUTS,
        **_build_price_output(rules),
        **_build_volume_output(baseline, lake, run, rules),
    }
    return build_bar_job("bars_and_alerts", lake, run, outputs, with_earlier_close)


def with_alerts(bars: DataFrame, price: DataFrame, volume: DataFrame) -> DataFrame:
    """Left join each bar to the metric and severity of its price and volume alerts."""
    join_keys = ["symbol", "bar_time"]
    moves = price.selectExpr(
        *join_keys, "price_change_5min_pct", "severity_label AS price_severity"
    )
    spikes = volume.selectExpr(
        *join_keys, "volume_zscore", "anomaly_severity AS volume_severity"
    )
    return (
        bars.drop("trade_date")
        .join(moves, join_keys, "left")
        .join(spikes, join_keys, "left")
    )


def live_results(lake: Lake) -> DataFrame:
    """Return the closed bars with their alerts, as they were emitted."""
    return with_alerts(
        *map(lake.read, ("closed_bars", "price_alerts", "volume_alerts"))
    )


def _with_lagged_close(bars: DataFrame) -> DataFrame:
    return with_earlier_close(
        bars.select("symbol", "bar_time", "close_price", "volume")
    )


def _build_price_output(rules: DetectionConfig) -> Outputs:
    return {"price_alerts": lambda bars: price_alerts(bars, rules.price_threshold)}


def _build_volume_output(
    baseline: DataFrame, lake: Lake, run: StreamRun, rules: DetectionConfig
) -> Outputs:
    checkpoint = Folder(lake.spark, run.checkpoint)
    if not checkpoint.has("baseline_stored"):
        lake.live_baseline().replace(baseline)
        checkpoint.create_text("baseline_stored", "")
    stored_baseline = lake.live_baseline().read()
    return {
        "volume_alerts": lambda bars: volume_alerts(
            bars, stored_baseline, rules.volume_threshold
        )
    }
