"""Build small input tables for tests. All symbols, prices, responses and reports are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapelens.config import SNAPSHOT_TIME
from tapelens.sources.schemas import INPUT_TABLES

NOW = SNAPSHOT_TIME


def at(text: str) -> datetime:
    """Parse a UTC timestamp. Time-only values such as ``16:05:30`` use the date of ``NOW``."""
    timestamp_str = text if "-" in text else f"{NOW.date()} {text}"
    return datetime.fromisoformat(timestamp_str).replace(tzinfo=UTC)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table]))
    )


def make_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(
        arrow(table, rows), StructType.fromDDL(INPUT_TABLES[table])
    )


def write_data(folder: Path, **tables: list[dict]) -> Path:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(arrow(table, tables.get(table, [])), folder / f"{table}.parquet")
    return folder


def append_stream_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Add a file to a streaming source directory, with an mtime after the existing files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.glob("*.parquet")))
    path = folder / f"{file_index:04d}.parquet"
    pq.write_table(arrow(table, rows), path)
    os.utime(path, (NOW.timestamp() + file_index,) * 2)


def collect_column(df, column: str, *order_by: str) -> list:
    """Collect a column as a list, sorted by ``order_by`` or, by default, by the column itself."""
    return (
        df.orderBy(*(order_by or [column])).select(column).toArrow()[column].to_pylist()
    )


def by_key(df, *key: str) -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        tuple(row[k] for k in key) if len(key) > 1 else row[key[0]]: row for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def bar(symbol: str, time: datetime, close=100, volume=1000, **overrides) -> dict:
    row = {
        "symbol": symbol,
        "sector": "Tools",
        "bar_time": time,
        "bar_date": time.date(),
        "bar_hour": time.hour,
        "bar_minute": time.minute,
        **{f"{prefix}_price": close for prefix in ("open", "high", "low", "close")},
        "volume": volume,
        "tick_count": 1,
        "bar_start": time,
        "bar_end": time,
        "processed_at": time + minutes(1),
        **overrides,
    }
    prices = {
        k: Decimal(str(v))
        for k, v in row.items()
        if k.endswith("_price") and v is not None
    }
    return row | prices


def make_bar_series(
    symbol: str, start: datetime, closes=None, volumes=None, **overrides
) -> list[dict]:
    """Build consecutive one-minute bars beginning at ``start``."""
    closes = closes or [100] * len(volumes)
    volumes = volumes or [1000] * len(closes)
    pairs = enumerate(zip(closes, volumes, strict=True))
    return [bar(symbol, start + minutes(i), *pair, **overrides) for i, pair in pairs]


def message(
    message_id: int, payload: str | None, received: datetime = NOW, key="AAA"
) -> dict:
    return {
        "message_id": message_id,
        "received_at": received,
        "message_key": key,
        "payload": payload,
    }


def quote(
    message_id: int, fetch_time: datetime, close=100.0, received=None, **overrides
) -> dict:
    payload = {
        "symbol": "AAA",
        "sector": "Tools",
        "close": close,
        "volume": 10,
        "fetched_at": fetch_time.isoformat(),
        **overrides,
    }
    return message(
        message_id, json.dumps(payload), received or fetch_time, str(payload["symbol"])
    )


def call(
    call_id: int, trace_id: str | None, step: int | None, response, **overrides
) -> dict:
    """Build a model call row: a decision call, or the final synthesis call if ``step`` is None."""
    return {
        "call_id": call_id,
        "called_at": NOW - minutes(60) + timedelta(seconds=call_id),
        "trace_id": trace_id,
        "symbol": "AAA",
        "call_type": "price_move" if step is None else f"decide-step{step}:price_move",
        "model_name": "tiny",
        "prompt": "Pick one.",
        "response": response,
        "latency_ms": 100 + call_id,
        "success": True,
        **overrides,
    }


def task(
    task_id: int, anomaly_id: str, trace_id=None, dispatched_at=NOW, severity=2
) -> dict:
    return {
        "task_id": task_id,
        "anomaly_id": anomaly_id,
        "severity_score": severity,
        "dispatched_at": dispatched_at,
        "trace_id": trace_id,
    }


def make_report(anomaly_id: str, investigated: datetime = NOW, **overrides) -> dict:
    return {
        "anomaly_id": anomaly_id,
        "report_id": f"inv_{anomaly_id[:8]}",
        "symbol": "AAA",
        "anomaly_type": "price_move",
        "investigated_at": investigated,
        "severity": "MEDIUM",
        **overrides,
    }
