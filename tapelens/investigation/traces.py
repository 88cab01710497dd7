"""The trace log of language model calls."""

from pyspark.sql import DataFrame

from tapelens.operators.merge import insert_if_absent
from tapelens.sources.table import Table

# Sentinel for calls made outside any run. Calls that share it are not necessarily related.
MISSING_TRACE_ID = "no-id"

HAS_TRACE_ID = f"trace_id != '{MISSING_TRACE_ID}'"
IS_DECISION = "startswith(call_type, 'decide-step')"
IS_SYNTHESIS = f"NOT {IS_DECISION}"
DECISION_STEP = (
    "CAST(nullif(regexp_extract(call_type, '^decide-step([0-9]):'), '') AS INT)"
)

# Maximum stored length of each text column, in characters.
MAX_PROMPT_LENGTH = 4000
MAX_RESPONSE_LENGTH = 2000
MAX_ERROR_LENGTH = 200


def to_trace_rows(calls: DataFrame) -> DataFrame:
    """Prepare calls for storage: truncate long text and fill missing trace IDs and token counts."""
    return calls.selectExpr(
        "call_id",
        "called_at",
        f"coalesce(nullif(trace_id, ''), '{MISSING_TRACE_ID}') AS trace_id",
        "symbol",
        "call_type",
        "model_name",
        f"left(prompt, {MAX_PROMPT_LENGTH}) AS prompt",
        f"left(response, {MAX_RESPONSE_LENGTH}) AS response",
        "coalesce(input_tokens, 0) AS input_tokens",
        "coalesce(output_tokens, 0) AS output_tokens",
        "latency_ms",
        "success",
        f"left(error_message, {MAX_ERROR_LENGTH}) AS error_message",
    )


def append_traces(traces: Table, calls: DataFrame) -> None:
    """Insert calls not yet in the trace table. ``call_id`` alone is not unique across runs."""
    insert_if_absent(traces, to_trace_rows(calls), ["trace_id", "call_id"])
