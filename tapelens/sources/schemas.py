"""Explicit schemas for the inputs and streaming output tables. Schemas are never inferred."""

WATCHLIST = "symbol STRING, sector STRING"

QUOTE_POLLS = """
    poll_id BIGINT, cycle_at TIMESTAMP, symbol STRING, fetched_at TIMESTAMP, last_price DOUBLE,
    avg_volume_3m BIGINT,
    history ARRAY<STRUCT<bar_time TIMESTAMP, open_price DOUBLE, high_price DOUBLE,
                         low_price DOUBLE, close_price DOUBLE, volume BIGINT>>"""

QUOTE_MESSAGES = (
    "message_id BIGINT, received_at TIMESTAMP, message_key STRING, payload STRING"
)

SILVER_BARS = """
    symbol STRING, sector STRING, bar_time TIMESTAMP, bar_date DATE, bar_hour SMALLINT,
    bar_minute SMALLINT, open_price DECIMAL(12, 4), high_price DECIMAL(12, 4),
    low_price DECIMAL(12, 4), close_price DECIMAL(12, 4), volume BIGINT, tick_count INT,
    bar_start TIMESTAMP, bar_end TIMESTAMP, processed_at TIMESTAMP"""

DAILY_BARS = """
    symbol STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE,
    close_price DOUBLE, volume BIGINT"""

FILINGS = """
    filing_id BIGINT, symbol STRING, form_type STRING, filed_on DATE, period_of_report DATE,
    entity_name STRING, file_description STRING, relevance DOUBLE"""

OPTION_CONTRACTS = """
    contract_code STRING, symbol STRING, expiry DATE, side STRING, strike DOUBLE, volume BIGINT,
    implied_volatility DOUBLE"""

INVESTIGATION_TASKS = """
    task_id BIGINT, anomaly_id STRING, severity_score INT, dispatched_at TIMESTAMP,
    trace_id STRING"""

MODEL_CALLS = """
    call_id BIGINT, called_at TIMESTAMP, trace_id STRING, symbol STRING, call_type STRING,
    model_name STRING, prompt STRING, response STRING, input_tokens INT, output_tokens INT,
    latency_ms INT, success BOOLEAN, error_message STRING"""

INVESTIGATION_REPORTS = """
    anomaly_id STRING, report_id STRING, symbol STRING, sector STRING, anomaly_type STRING,
    anomaly_score DECIMAL(10, 3), detected_at TIMESTAMP, investigated_at TIMESTAMP,
    severity STRING, hypothesis STRING, evidence_summary STRING, conclusion STRING,
    confidence STRING, recommended_action STRING, findings_json STRING,
    react_steps ARRAY<STRUCT<step INT, decision STRING, tool STRING, rationale STRING,
                             result_summary STRING, duration_ms INT, success BOOLEAN>>,
    steps_taken SMALLINT, llm_time_seconds DECIMAL(8, 2), total_time_seconds DECIMAL(8, 2)"""

REPORT_SAVES = f"save_id BIGINT, {INVESTIGATION_REPORTS}"

INPUT_TABLES = {
    "watchlist": WATCHLIST,
    "quote_polls": QUOTE_POLLS,
    "quote_messages": QUOTE_MESSAGES,
    "silver_bars": SILVER_BARS,
    "daily_bars": DAILY_BARS,
    "filings": FILINGS,
    "option_contracts": OPTION_CONTRACTS,
    "investigation_tasks": INVESTIGATION_TASKS,
    "model_calls": MODEL_CALLS,
    "investigation_reports": INVESTIGATION_REPORTS,
    "report_saves": REPORT_SAVES,
}

BRONZE_QUOTES = """
    message_id BIGINT, received_at TIMESTAMP, symbol STRING, sector STRING, open_price DOUBLE,
    high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume BIGINT, market_price DOUBLE,
    market_volume BIGINT, source_bar_time TIMESTAMP, fetched_at TIMESTAMP, quote_source STRING"""

QUARANTINE = f"{QUOTE_MESSAGES}, reason STRING"

UNIQUE_QUOTES = """
    symbol STRING, fetched_at TIMESTAMP, message_id BIGINT, received_at TIMESTAMP, sector STRING,
    close_price DOUBLE, volume BIGINT"""

LATEST_QUOTES = """
    symbol STRING, message_id BIGINT, fetched_at TIMESTAMP, sector STRING, close_price DOUBLE,
    volume BIGINT, market_price DOUBLE, quote_count BIGINT"""

PRICE_ALERTS = """
    symbol STRING, bar_time TIMESTAMP, current_price DOUBLE, close_5min_ago DOUBLE,
    price_change_5min_pct DOUBLE, move_direction STRING, severity_label STRING"""

MESSAGE_COUNTS = (
    "window_start TIMESTAMP, window_end TIMESTAMP, message_key STRING, messages BIGINT"
)

DISPATCH_RATES = """
    window_start TIMESTAMP, window_end TIMESTAMP, severity_label STRING, task_count BIGINT,
    tasks_per_minute DOUBLE"""

TASK_OUTCOMES = """
    task_id BIGINT, anomaly_id STRING, dispatched_at TIMESTAMP, answered BOOLEAN, save_id BIGINT,
    severity STRING, answer_seconds DOUBLE"""

_OHLCV_FIELDS = """open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE,
    volume BIGINT, tick_count INT"""

UNSTORABLE_BARS = (
    f"symbol STRING, sector STRING, bar_time TIMESTAMP, {_OHLCV_FIELDS}, reason STRING"
)

CLOSED_BARS = f"""
    symbol STRING, bar_time TIMESTAMP, sector STRING, {_OHLCV_FIELDS}, last_received_at TIMESTAMP"""

PARTIAL_BARS = """
    symbol STRING, sector STRING, bar_time TIMESTAMP, open_id BIGINT, open_price DOUBLE,
    high_price DOUBLE, low_price DOUBLE, close_id BIGINT, close_price DOUBLE, volume DECIMAL(38, 0),
    tick_count BIGINT, bar_start TIMESTAMP, bar_end TIMESTAMP, bar_key BIGINT"""

BATCH_LOG = """
    batch_at TIMESTAMP, message_count BIGINT, bars_added BIGINT, bars_changed BIGINT,
    silver_rows BIGINT, duration_seconds DOUBLE, first_message_id BIGINT"""

LATE_QUOTES = """
    message_id BIGINT, received_at TIMESTAMP, symbol STRING, sector STRING, bar_time TIMESTAMP,
    fetched_at TIMESTAMP, close_price DOUBLE, volume BIGINT, delay_seconds DOUBLE"""

TICKS = """
    message_id BIGINT, received_at TIMESTAMP, symbol STRING, sector STRING, close_price DOUBLE,
    volume BIGINT, fetched_at TIMESTAMP"""

ON_TIME_QUOTES = f"{TICKS}, admission BIGINT"

STRAGGLERS = f"job STRING, {TICKS}"

PROGRESS_LOG = """
    batch_number INT, message_count BIGINT, reject_count BIGINT, no_sector_count BIGINT,
    late_count BIGINT, straggler_count BIGINT, resent_count BIGINT, accepted_count BIGINT,
    arrived_through TIMESTAMP, waiting_messages BIGINT, closed_bars BIGINT, open_bars BIGINT,
    duration_seconds DOUBLE"""

RESCORED_HOURS = "symbol STRING, bar_hour SMALLINT, since TIMESTAMP, as_of TIMESTAMP"

STREAM_METRICS = """
    job STRING, stream_id STRING, batch_id BIGINT, started_at TIMESTAMP, duration_seconds DOUBLE,
    input_rows BIGINT, message_count BIGINT, reject_count BIGINT, late_count BIGINT,
    straggler_count BIGINT, arrived_through TIMESTAMP, watermark TIMESTAMP, state_rows BIGINT,
    dropped_rows BIGINT"""

QUOTE_SESSIONS = """
    symbol STRING, first_received_at TIMESTAMP, last_received_at TIMESTAMP, quote_count BIGINT,
    max_delay_seconds DOUBLE"""

VOLUME_ALERTS = """
    symbol STRING, bar_time TIMESTAMP, volume BIGINT, avg_volume_20d DOUBLE, volume_zscore DOUBLE,
    volume_ratio DOUBLE, anomaly_severity STRING"""

PEER_SETS = "sector STRING, peer_set STRING, symbol STRING, investigated_at TIMESTAMP"

REPORT_INDEX = "anomaly_id STRING, report_date DATE, version BIGINT"

REPORT_CHANGES = """
    save_id BIGINT, anomaly_id STRING, outcome STRING, report_id STRING, old_severity STRING,
    new_severity STRING, old_recommended_action STRING, new_recommended_action STRING,
    old_investigated_at TIMESTAMP, new_investigated_at TIMESTAMP, update_count BIGINT"""

FEED_WATERMARKS = "anomaly_id STRING, saved_at TIMESTAMP, version BIGINT"

REPORT_TASKS = "anomaly_id STRING, investigated_at TIMESTAMP, task_id BIGINT"

CYCLE_SELECTIONS = """
    cycle_at TIMESTAMP, dispatch_rank INT, anomaly_id STRING, symbol STRING, anomaly_type STRING,
    anomaly_score DOUBLE, severity_score INT, queue_name STRING, pending_count BIGINT,
    severity STRING, anomalous_peers_count BIGINT"""
