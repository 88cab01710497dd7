"""Run many investigations against a live model using batch inference.

Cases advance in lockstep: one batch call for all first decisions, one for all second
decisions, and so on, then a final one for the verdicts. The number of Spark jobs therefore
depends on the step limit rather than the number of cases.

Each case holds all its evidence and turns, so shuffling is expensive. Cases are repartitioned
once for all decisions, and once more for the verdicts, which take longer to generate.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tapelens.config import StepLimits
from tapelens.investigation.decisions import TOOLS, step_count, with_steps
from tapelens.investigation.inference import (
    REPLY_SCHEMA,
    InferenceConfig,
    to_model_calls,
    with_reply,
)
from tapelens.investigation.prompts import build_decision_prompt, build_synthesis_prompt

# A task's calls get consecutive IDs: one per tool and one for the verdict.
CALLS_PER_TASK = len(TOOLS) + 1

_TURN_TYPE = f"STRUCT<call_id BIGINT, call_type STRING, prompt STRING, reply STRUCT<{REPLY_SCHEMA}>>"


def run_dialogues(
    cases: DataFrame, inference: InferenceConfig, limits: StepLimits
) -> DataFrame:
    """Run the decision steps and generate a verdict for each open case.

    Returns:
        The cases in the format of ``build_recorded_cases``, with their calls in a ``turns`` array.
    """
    dialogues = cases.selectExpr("*", f"CAST(array() AS ARRAY<{_TURN_TYPE}>) AS turns")
    for step in range(step_count(limits)):
        dialogues = _run_turn(
            _with_partial_steps(dialogues, limits, step),
            inference,
            key=None if step else "task_id",
            kind=f"IF(array_size(steps) = {step}, 'decision', NULL)",
            call_type=f"concat('decide-step{step}:', anomaly_type)",
            prompt=build_decision_prompt(str(step), limits),
        )
    dialogues = _run_turn(
        _with_partial_steps(dialogues, limits, step_count(limits)),
        inference,
        key="task_id",
        kind="'synthesis'",
        call_type="anomaly_type",
        prompt=build_synthesis_prompt(),
    )
    return dialogues.selectExpr(
        "*",
        "element_at(turns, -1).reply AS synthesis",
        "aggregate(turns.reply.latency_ms, 0L, (total, ms) -> total + ms) AS model_ms",
    )


def turns_to_model_calls(
    dialogues: DataFrame, inference: InferenceConfig, now: datetime
) -> DataFrame:
    """Convert the turns of completed dialogues into call log rows."""
    turns = dialogues.selectExpr("trace_id", "symbol", "inline_outer(turns)")
    return to_model_calls(turns, inference, now)


def _with_partial_steps(
    dialogues: DataFrame, limits: StepLimits, num_decisions: int
) -> DataFrame:
    replies = "transform(turns, t -> struct(t.call_id AS call_id, t.reply.response AS response))"
    with_replies = dialogues.selectExpr("*", f"{replies} AS replies")
    return with_steps(
        with_replies, limits, num_decisions, since=max(num_decisions - 1, 0)
    )


def _run_turn(
    dialogues: DataFrame,
    inference: InferenceConfig,
    key: str | None,
    kind: str,
    call_type: str,
    prompt: str,
) -> DataFrame:
    requests = dialogues.selectExpr(
        "*", f"IF({kind} IS NULL, NULL, {prompt}) AS prompt"
    )
    responses = with_reply(requests, key, kind, inference)
    turn = f"""struct(task_id * {CALLS_PER_TASK} + array_size(turns) AS call_id,
        {call_type} AS call_type, prompt, reply)"""
    return responses.selectExpr(
        "* EXCEPT (turns, replies, prompt, reply)",
        f"IF(reply.response IS NULL, turns, array_append(turns, {turn})) AS turns",
    )
