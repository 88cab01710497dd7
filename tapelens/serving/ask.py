"""Answer a free-text question from today's most important reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.functions.clock import format_iso, is_same_day
from tapelens.functions.text import render_template
from tapelens.investigation.inference import InferenceConfig, with_reply
from tapelens.serving.listings import newest_first

MAX_CONTEXT_REPORTS = 10

# Template for a single report in the prompt context.
REPORT_TEMPLATE = """\
[{time}] {symbol} — {severity}
Type: {anomaly_type}
Hypothesis: {hypothesis}
Evidence: {evidence_summary}
Conclusion: {conclusion}"""

QUESTION_PROMPT = "Reports of today:\n\n{context}\n\nQuestion: {question}"
NO_REPORTS_MESSAGE = "There are no reports for today yet."


def build_question_context(
    reports: DataFrame, now: datetime, limit: int = MAX_CONTEXT_REPORTS
) -> DataFrame:
    """Return one row with the text, symbols and count of today's top reports by severity, then recency."""
    top_reports = (
        reports.filter(is_same_day("investigated_at", now))
        .selectExpr(
            "*",
            "CASE severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END AS tier",
        )
        .orderBy("tier", *newest_first())
        .limit(limit)
    )
    report_text_expr = render_template(
        REPORT_TEMPLATE, time=format_iso("investigated_at", " ")
    )
    entry_struct = f"struct(tier, -unix_micros(investigated_at), anomaly_id, symbol, {report_text_expr} AS block)"
    return top_reports.selectExpr(
        f"sort_array(collect_list({entry_struct})) AS entries"
    ).selectExpr(
        "array_size(entries) AS based_on",
        "array_join(entries.symbol, ',') AS sources",
        r"array_join(entries.block, '\n\n') AS context",
    )


def answer(context: DataFrame, question: str, inference: InferenceConfig) -> DataFrame:
    """Send the question and ``build_question_context`` output to the model, if there are reports."""
    with_question = context.withColumn("question", F.lit(question))
    with_prompt = with_question.selectExpr(
        "*", f"{render_template(QUESTION_PROMPT)} AS prompt"
    )
    call_type_expr = "IF(based_on > 0, 'question', NULL)"
    return with_reply(with_prompt, "question", call_type_expr, inference).selectExpr(
        "question",
        f"IF(based_on > 0, reply.response, '{NO_REPORTS_MESSAGE}') AS answer",
        "sources",
        "based_on",
        "reply.error_message AS error",
    )
