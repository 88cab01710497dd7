"""Parse model replies into investigation actions.

Small models rarely reply with just a tool name. Every reply is therefore mapped to an available
action, together with a ``reason`` that is empty only if the reply needed no override.
"""

from pyspark.sql import DataFrame

from tapelens.config import StepLimits
from tapelens.evidence.findings import FINDING_NAMES
from tapelens.functions import exprs
from tapelens.functions.text import ascii_lower, quoted_list, strip_whitespace
from tapelens.investigation.traces import DECISION_STEP, HAS_TRACE_ID, IS_SYNTHESIS

CONCLUDE = "CONCLUDE"
TOOL_PREFIX = "get_"
TOOLS = tuple(TOOL_PREFIX + name for name in FINDING_NAMES)
ALL_TOOLS_ARRAY = f"array({quoted_list(TOOLS)})"

_STEP_TYPE = (
    "STRUCT<step INT, call_id BIGINT, decision STRING, tool STRING, reason STRING>"
)

# Matches a reply whose first word is an integer from 1 to 9, such as "2" or "+02 looks best".
_LEADING_NUMBER_PATTERN = r"(?U)^\+?0*([1-9])(?:\s|\z)"


def finding_name_for_tool(tool: str) -> str:
    """Build a SQL expression for the name of the finding that a tool returns."""
    return f"substr({tool}, {len(TOOL_PREFIX) + 1})"


def rationale(reason: str) -> str:
    return f"IF({reason} = '', 'model_choice', 'override')"


def step_count(limits: StepLimits) -> int:
    """Return the maximum number of steps in a run, given that no tool is used twice."""
    return min(limits.max_steps, len(TOOLS))


def parse_decision(
    reply: str, reply_lower: str, step: str, available_tools: str, limits: StepLimits
) -> str:
    """Build a SQL expression that maps a stripped reply to an ``action`` and a ``reason``.

    ``reply_lower`` is the same reply in lowercase, and ``available_tools`` must be a non-empty
    array. The first matching rule is used.
    """
    fallback_tool = f"{available_tools}[0]"
    partial_match = f"""get(filter({available_tools}, offer ->
        contains({reply_lower}, {finding_name_for_tool("offer")}) OR contains(offer, {reply_lower})), 0)"""
    tool_number = f"CAST(nullif(regexp_extract({reply}, r'{_LEADING_NUMBER_PATTERN}'), '') AS INT)"
    numeric_match = f"get({available_tools}, {tool_number} - 1)"
    has_conclude = f"contains({reply_lower}, '{CONCLUDE.lower()}')"
    rules = [
        (f"coalesce({reply}, '') = ''", fallback_tool, "'empty_response'"),
        (f"array_contains({available_tools}, {reply})", reply, "''"),
        (f"{has_conclude} AND {step} >= {limits.min_steps}", f"'{CONCLUDE}'", "''"),
        (has_conclude, fallback_tool, f"concat('early_conclude_at_step_', {step})"),
        (f"{partial_match} IS NOT NULL", partial_match, "'partial_match'"),
        (f"{numeric_match} IS NOT NULL", numeric_match, "'numeric_choice'"),
        ("true", fallback_tool, "'no_match_fallback'"),
    ]
    branches = (
        f"WHEN {condition} THEN struct({action} AS action, {reason} AS reason)"
        for condition, action, reason in rules
    )
    return f"CASE {' '.join(branches)} END"


def normalise_decisions(calls: DataFrame, limits: StepLimits) -> DataFrame:
    """Parse each decision call independently, treating all tools as available."""
    return (
        calls.selectExpr(
            "*", f"{DECISION_STEP} AS step", f"{strip_whitespace('response')} AS reply"
        )
        .filter("step IS NOT NULL")
        .selectExpr("*", f"{ascii_lower('reply')} AS lowered")
        .selectExpr(
            "*",
            f"{parse_decision('reply', 'lowered', 'step', ALL_TOOLS_ARRAY, limits)} AS judged",
        )
        .selectExpr("call_id", "trace_id", "step", "judged.*")
    )


def aggregate_recorded_runs(calls: DataFrame, limits: StepLimits) -> DataFrame:
    """Return each run's latest ``replies`` per step, latest ``synthesis`` and total ``model_ms``.

    At most five calls per run and Spark task reach the shuffle, however often they were repeated.
    """
    replies = ", ".join(
        f"max_by(struct(call_id, response), call_id) FILTER (WHERE step = {step})"
        for step in range(step_count(limits))
    )
    synthesis = "max_by(struct(response, error_message, latency_ms), call_id)"
    return (
        calls.filter(HAS_TRACE_ID)
        .selectExpr("*", f"{DECISION_STEP} AS step")
        .groupBy("trace_id")
        .agg(
            *exprs(
                f"array({replies}) AS replies",
                f"{synthesis} FILTER (WHERE {IS_SYNTHESIS}) AS synthesis",
                "sum(latency_ms) AS model_ms",
            )
        )
    )


def with_steps(
    runs: DataFrame, limits: StepLimits, until: int | None = None, since: int = 0
) -> DataFrame:
    """Add ``steps``: the sequence of distinct tools selected by each row's ``replies``.

    A missing reply is treated as empty. The sequence ends before the concluding step, or after
    ``until`` steps if given. If ``since`` is set, rows must already have the ``steps`` for that
    many replies, and only later replies are parsed.
    """
    empty_steps = f"CAST(array() AS ARRAY<{_STEP_TYPE}>) AS steps"
    runs_with_steps = runs if since else runs.drop("steps").selectExpr("*", empty_steps)
    num_steps = step_count(limits) if until is None else until
    if num_steps == since:
        return runs_with_steps
    reply = strip_whitespace("get(replies, n).response")
    turns = f"""transform(sequence({since}, {num_steps - 1}), n -> struct(
        n AS step, get(replies, n).call_id AS call_id, get(replies, n).response AS said,
        {reply} AS reply, {ascii_lower(reply)} AS lowered))"""
    unused_tools = f"array_except({ALL_TOOLS_ARRAY}, taken.tool)"
    decision = parse_decision(
        "turn.reply", "turn.lowered", "turn.step", unused_tools, limits
    )
    steps_expr = f"""aggregate(
        {turns},
        steps,
        (taken, turn) -> IF(array_contains(taken.tool, '{CONCLUDE}'), taken, concat(taken,
            transform(array({decision}), choice -> struct(
                turn.step AS step, turn.call_id AS call_id, coalesce(turn.said, '') AS decision,
                choice.action AS tool, choice.reason AS reason)))),
        taken -> filter(taken, one -> one.tool != '{CONCLUDE}'))"""
    is_concluded = f"array_size(steps) < {since}"
    return runs_with_steps.selectExpr(
        "* EXCEPT (steps)", f"IF({is_concluded}, steps, {steps_expr}) AS steps"
    )


def explode_steps(runs: DataFrame) -> DataFrame:
    """Return one row per element of ``steps``."""
    # A plain inline makes Spark add a filter for empty arrays, which recomputes the steps.
    return runs.selectExpr("*", "inline_outer(steps)").filter("step IS NOT NULL")


def replay(calls: DataFrame, limits: StepLimits) -> DataFrame:
    """Return one row per step of every recorded run."""
    return explode_steps(
        with_steps(aggregate_recorded_runs(calls, limits), limits)
    ).selectExpr(
        "trace_id",
        "step",
        "call_id",
        "tool",
        "reason",
        f"{rationale('reason')} AS rationale",
    )
