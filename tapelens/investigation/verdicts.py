"""Parse the model's synthesis reply into the six verdict fields of a report."""

from pyspark.sql import DataFrame

from tapelens.functions.json import json_text
from tapelens.functions.text import quoted, render_template, strip_whitespace
from tapelens.investigation.traces import IS_SYNTHESIS
from tapelens.operators.parsing import with_json_object

# The error logged when a call returns a reply that is not valid JSON.
JSON_PARSE_ERROR = "json_parse_failed"

SEVERITIES = ("HIGH", "MEDIUM", "LOW")
ACTIONS = ("MONITOR", "INVESTIGATE_FURTHER", "ESCALATE", "NO_ACTION")

# Verdict field -> (default if missing from the reply, fallback if the call failed).
VERDICT_FIELDS = {
    "severity": ("MEDIUM", "MEDIUM"),
    "hypothesis": ("", "LLM unavailable: {reason}"),
    "evidence_summary": ("", "Investigation incomplete — LLM error"),
    "conclusion": ("", "Manual review required"),
    "confidence": ("LOW", "LOW"),
    "recommended_action": ("MONITOR", "INVESTIGATE_FURTHER"),
}

MAX_REASON_LENGTH = 80

# Matches a line that opens or closes a Markdown code block.
_CODE_FENCE_PATTERN = r"(?Umd)^[^\S\n]*```.*$"


def with_verdict(df: DataFrame, response: str, error: str) -> DataFrame:
    """Add ``parsed`` and the verdict fields, given SQL expressions for a call's reply and error."""
    body = strip_whitespace(f"regexp_replace({response}, r'{_CODE_FENCE_PATTERN}', '')")
    schema = ", ".join(f"{field} VARIANT" for field in VERDICT_FIELDS)
    replies = with_json_object(
        df.selectExpr("*", f"{body} AS _body"), "_body", schema, "_said"
    )
    failure_expr = f"""coalesce(
        nullif({error}, '{JSON_PARSE_ERROR}'), IF(_said IS NULL, 'JSON parse failed', NULL))"""
    # A value that VARIANT cannot represent is null, just like a missing one, so check the keys too.
    json_keys = "json_object_keys(regexp_replace(_body, '[+-]?(NaN|Infinity)', '0'))"
    field_exprs = [f"""CASE
            WHEN _failure IS NOT NULL
                THEN {render_template(fallback, reason=f"left(_failure, {MAX_REASON_LENGTH})")}
            WHEN _said.{field} IS NULL AND array_contains({json_keys}, '{field}') IS NOT TRUE
                THEN {quoted(default)}
            ELSE {json_text(f"_said.{field}")}
        END AS {field}""" for field, (default, fallback) in VERDICT_FIELDS.items()]
    return replies.selectExpr("*", f"{failure_expr} AS _failure").selectExpr(
        *df.columns, "_failure IS NULL AS parsed", *field_exprs
    )


def parse_syntheses(calls: DataFrame) -> DataFrame:
    """Return the parsed verdict for each synthesis call."""
    verdicts = with_verdict(calls.filter(IS_SYNTHESIS), "response", "error_message")
    return verdicts.selectExpr("call_id", "trace_id", "parsed", *VERDICT_FIELDS)
