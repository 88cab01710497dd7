"""Prompt templates and the SQL expressions that render them."""

from pyspark.sql import DataFrame

from tapelens.config import StepLimits
from tapelens.evidence.findings import FINDING_NAMES
from tapelens.functions.clock import format_iso
from tapelens.functions.json import json_member, json_text
from tapelens.functions.text import render_template
from tapelens.investigation.cases import tool_result
from tapelens.investigation.decisions import (
    ALL_TOOLS_ARRAY,
    CONCLUDE,
    TOOL_PREFIX,
    explode_steps,
    finding_name_for_tool,
)
from tapelens.investigation.reports import with_stored_findings

# Placeholders used when no tool has run yet, and when no tool produced an evidence line.
NO_EVIDENCE = "No evidence collected yet."
NO_FINDINGS = "No meaningful findings yet."

# Prompt templates for each decision step and for the final synthesis.
DECISION_PROMPT = """\
SITUATION:
Symbol: {symbol} | Anomaly: {anomaly_type} | Severity: {severity_score}/3

EVIDENCE SO FAR:
{evidence}

TOOLS AVAILABLE:
{options}

Reply with ONLY the tool name or CONCLUDE. No other text."""

SYNTHESIS_PROMPT = """\
Anomaly: {anomaly_type} in {symbol} at {time}, severity {severity_score}/3
Measured: {context}

Price history: {price_history}
Sector peers: {sector_peers}
Filings: {sec_filings}
Options: {options_data}

Give your verdict as one JSON object."""

# Templates for the metrics that follow each finding's assessment in the synthesis prompt.
FINDING_TEMPLATES = {
    "price_history": (
        "over {price_history.days_used} days the mean close was {price_history.avg_close_price}"
        " in a range of {price_history.period_low} to {price_history.period_high}"
    ),
    "sector_peers": (
        "{sector_peers.anomalous_peers_count} of {sector_peers.peers_checked} peers"
        " in {sector_peers.sector} are anomalous"
    ),
    "sec_filings": "{sec_filings.total_filings} in the last week, counting amendments",
    "options_data": (
        "put/call ratio {options_data.put_call_ratio} and implied volatility"
        " {options_data.avg_iv_pct}% for {options_data.expiry}"
    ),
}


def format_evidence_line(name: str, error: str, assessment: str) -> str:
    """Build SQL for a one-line finding summary; null if it has neither error nor assessment."""
    return f"""concat('- ', {name}, ': ', coalesce(
        concat('ERROR — ', left({error}, 60)), left(nullif({assessment}, ''), 100)))"""


def build_decision_prompt(step: str, limits: StepLimits) -> str:
    """Build SQL for a case's decision prompt at ``step``, based on the preceding steps."""
    used_tools = f"slice(steps.tool, 1, {step})"
    evidence_line = format_evidence_line(
        finding_name_for_tool("used"),
        tool_result("used", "error"),
        tool_result("used", "assessment"),
    )
    conclude_option = f"IF({step} >= {limits.min_steps}, array('{CONCLUDE}'), array())"
    options = (
        f"concat(array_except({ALL_TOOLS_ARRAY}, {used_tools}), {conclude_option})"
    )
    return render_template(
        DECISION_PROMPT,
        evidence=rf"""IF({step} = 0, '{NO_EVIDENCE}',
            array_join(transform({used_tools}, used -> {evidence_line}), '\n'))""",
        options=rf"array_join(transform({options}, (name, i) -> concat(i + 1, '. ', name)), '\n')",
    )


def build_synthesis_prompt() -> str:
    """Build SQL for a case's synthesis prompt, including only findings from tools it called."""
    sections = {name: f"""CASE
            WHEN NOT array_contains(steps.tool, '{TOOL_PREFIX}{name}') THEN 'not checked'
            WHEN {name}.error IS NOT NULL THEN concat('unavailable (', {name}.error, ')')
            ELSE concat({name}.assessment, '; ', {render_template(template, missing="n/a")})
        END""" for name, template in FINDING_TEMPLATES.items()}
    return render_template(SYNTHESIS_PROMPT, time=format_iso("bar_time"), **sections)


def decision_prompts(cases: DataFrame, limits: StepLimits) -> DataFrame:
    """Return the decision prompt for each step of each case."""
    prompt_expr = build_decision_prompt("step", limits)
    return explode_steps(cases).selectExpr(
        "task_id", "step", f"{prompt_expr} AS prompt"
    )


def synthesis_prompts(cases: DataFrame) -> DataFrame:
    """Return the synthesis prompt for each case."""
    return cases.selectExpr(
        "task_id",
        "anomaly_id",
        "symbol",
        "anomaly_type",
        "array_join(steps.tool, ',') AS tool_path",
        f"{build_synthesis_prompt()} AS prompt",
    )


def findings_digest(reports: DataFrame) -> DataFrame:
    """Format each stored report's findings as evidence lines, in tool execution order."""
    entries = ", ".join(f"""struct(
            coalesce(nullif(array_position(react_steps.tool, '{TOOL_PREFIX}{name}'), 0),
                     double('Infinity')) AS position,
            '{name}' AS name,
            {_format_stored_finding(name)} AS line)""" for name in FINDING_NAMES)
    has_findings = " OR ".join(f"findings.{name} IS NOT NULL" for name in FINDING_NAMES)
    return (
        with_stored_findings(reports)
        .selectExpr(
            "*",
            f"filter(sort_array(array({entries})).line, l -> l IS NOT NULL) AS lines",
        )
        .selectExpr(
            "anomaly_id",
            "array_size(lines) AS line_count",
            rf"""CASE
                WHEN array_size(lines) > 0 THEN array_join(lines, '\n')
                WHEN {has_findings} THEN '{NO_FINDINGS}'
                ELSE '{NO_EVIDENCE}'
            END AS digest""",
        )
    )


def _format_stored_finding(name: str) -> str:
    error, assessment = (
        json_text(json_member(f"findings.{name}", field))
        for field in ("error", "assessment")
    )
    return format_evidence_line(f"'{name}'", error, assessment)
