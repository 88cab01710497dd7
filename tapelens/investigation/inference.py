"""Run batch inference against a language model from the executors."""

import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from queue import Empty, SimpleQueue

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.functions.clock import timestamp_literal
from tapelens.functions.text import quoted
from tapelens.investigation.models import LanguageModel, ModelRequest, RuleBasedModel
from tapelens.investigation.traces import IS_DECISION, IS_SYNTHESIS
from tapelens.investigation.verdicts import (
    ACTIONS,
    SEVERITIES,
    JSON_PARSE_ERROR,
    with_verdict,
)
from tapelens.session import cached, checkpoint_to_shared_dir, compute_num_tasks

# Call kind -> (system prompt, temperature, maximum output tokens).
CALL_KINDS = {
    "decision": (
        "You choose the next check in the investigation of a market anomaly. "
        "Answer with one of the listed options and nothing else.",
        0.0,
        100,
    ),
    "synthesis": (
        "You close the investigation of a market anomaly. Answer with a single JSON object whose "
        f"members are all strings: severity and confidence (each one of {', '.join(SEVERITIES)}), "
        "hypothesis, evidence_summary and conclusion (two sentences each at most), and "
        f"recommended_action (one of {', '.join(ACTIONS)}). Rate the severity HIGH when there "
        "are filings or the event is sector-wide, MEDIUM when it is isolated, and otherwise LOW.",
        0.1,
        300,
    ),
    "question": (
        "Answer briefly, from the investigation reports given and nothing else, "
        "and name the symbols that you draw on.",
        0.2,
        400,
    ),
}

# Target duration of an auto-sized task, and the bounds on its number of calls.
TASK_SECONDS = 60
FEWEST_CALLS, MOST_CALLS = 100, 10_000

REPLY_SCHEMA = "response STRING, input_tokens INT, output_tokens INT, latency_ms INT, error_message STRING"

_REPLY_TYPE = pa.struct(
    [
        ("response", pa.string()),
        ("input_tokens", pa.int32()),
        ("output_tokens", pa.int32()),
        ("latency_ms", pa.int32()),
        ("error_message", pa.string()),
    ]
)


@dataclass(frozen=True)
class InferenceConfig:
    """A model with its task size, concurrency and retry settings.

    Attributes:
        calls_per_task: Approximate calls per Spark task, all repeated if the task is retried. By
            default derived from latency: ``FEWEST_CALLS`` for a slow model, more for a fast one.
        calls_in_flight: Number of concurrent calls per task.
        retries: Maximum number of retries before a call is recorded as failed.
        retry_seconds: Initial backoff delay, doubled for each subsequent retry.
    """

    model: LanguageModel = RuleBasedModel()
    calls_per_task: int | None = None
    calls_in_flight: int = 2
    retries: int = 3
    retry_seconds: float = 1.0

    def ask(self, kind: str | None, prompt: str | None) -> tuple | None:
        """Call the model and return the ``REPLY_SCHEMA`` fields. Model errors are never raised."""
        if kind is None:
            return None
        if not prompt:
            return "", 0, 0, 0, "empty prompt"
        system, temperature, max_tokens = CALL_KINDS[kind]
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.retry_seconds * 2 ** (attempt - 1))
            start_time = time.monotonic()
            try:
                reply = self.model(
                    ModelRequest(kind, system, prompt, temperature, max_tokens)
                )
                result, error = (
                    reply.text.strip(),
                    reply.input_tokens,
                    reply.output_tokens,
                ), None
                break
            except Exception as exc:
                result, error = ("", 0, 0), str(exc) or type(exc).__name__
        return *result, int((time.monotonic() - start_time) * 1000), error

    def ask_all(
        self, kinds: Sequence[str | None], prompts: Sequence[str | None]
    ) -> list[tuple | None]:
        """Return the ``ask`` result for each kind and prompt, using ``calls_in_flight`` threads.

        The threads pull from a shared queue, because the overhead of one future per call would
        exceed a fast model's latency.
        """
        results = [None] * len(kinds)
        pending = SimpleQueue()
        for index in range(len(kinds)):
            pending.put(index)

        def drain_queue() -> None:
            with suppress(Empty):
                while True:
                    index = pending.get_nowait()
                    results[index] = self.ask(kinds[index], prompts[index])

        with ThreadPoolExecutor(self.calls_in_flight) as pool:
            for future in [
                pool.submit(drain_queue) for _ in range(self.calls_in_flight)
            ]:
                future.result()
        return results


DEFAULT_INFERENCE = InferenceConfig()


def with_reply(
    rows: DataFrame, key: str | None, kind: str, inference: InferenceConfig
) -> DataFrame:
    """Send each row's ``prompt`` to the model and add a ``reply`` struct column.

    Rows are repartitioned by their unique ``key``, since runtime depends on call count rather than
    data size. Without a key the partitioning is preserved, which suits rows already partitioned for
    the same kind of call. Replies are checkpointed because recomputing them is expensive and
    nondeterministic. Rows for which the expression ``kind`` is null are not sent.

    Task startup overhead can exceed a fast model's inference time. Unless ``calls_per_task`` is
    set, one small probe task per core runs first, and its call time is used to size the remaining
    tasks. Calls are timed inside the tasks to exclude row filtering, which grows with the input.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    call_seconds = spark.sparkContext.accumulator(0.0)

    def infer_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for kinds, prompts in batches:
            start_time = time.monotonic()
            results = inference.ask_all(kinds.to_pylist(), prompts.to_pylist())
            call_seconds.add(time.monotonic() - start_time)
            yield pa.array(results, _REPLY_TYPE)

    reply_udf = F.arrow_udf(infer_batches, REPLY_SCHEMA).asNondeterministic()

    def run_inference(df: DataFrame) -> DataFrame:
        return checkpoint_to_shared_dir(
            df.withColumn("reply", reply_udf(F.expr(kind), "prompt"))
        )

    if key is None:
        return run_inference(rows)
    with cached(rows):
        row_count = rows.count()
        num_partitions = row_count // (inference.calls_per_task or FEWEST_CALLS) + 1
        if inference.calls_per_task or num_partitions <= 2 * cores:
            return run_inference(rows.repartition(num_partitions, key))
        is_probe = F.pmod(F.xxhash64(key), F.lit(num_partitions)) < cores
        probe_replies = run_inference(rows.filter(is_probe).repartition(cores, key))
        num_tasks = compute_num_tasks(
            spark, row_count, _estimate_calls_per_task(call_seconds.value / cores)
        )
        return probe_replies.union(
            run_inference(rows.filter(~is_probe).repartition(num_tasks, key))
        )


def _estimate_calls_per_task(probe_seconds: float) -> int:
    if not probe_seconds:
        return MOST_CALLS
    estimated_calls = int(FEWEST_CALLS * TASK_SECONDS / probe_seconds)
    return max(FEWEST_CALLS, min(estimated_calls, MOST_CALLS))


def to_model_calls(
    replies: DataFrame, inference: InferenceConfig, now: datetime
) -> DataFrame:
    """Convert prompts and their ``reply`` to call log rows. A non-JSON verdict is a failure."""
    verdicts = with_verdict(
        replies.select("call_id", "trace_id", "symbol", "call_type", "prompt", "reply"),
        f"IF({IS_SYNTHESIS}, reply.response, NULL)",
        "reply.error_message",
    )
    error_expr = f"coalesce(reply.error_message, IF({IS_SYNTHESIS} AND NOT parsed, '{JSON_PARSE_ERROR}', NULL))"
    return verdicts.selectExpr(
        "call_id",
        f"{timestamp_literal(now)} AS called_at",
        "trace_id",
        "symbol",
        "call_type",
        f"{quoted(inference.model.name)} AS model_name",
        "prompt",
        "reply.response",
        "reply.input_tokens",
        "reply.output_tokens",
        "reply.latency_ms",
        f"{error_expr} IS NULL AS success",
        f"{error_expr} AS error_message",
    )


def rerun_prompts(
    calls: DataFrame, inference: InferenceConfig, now: datetime
) -> DataFrame:
    """Replay logged prompts, for example to evaluate a new model, and return call log rows."""
    kind = (
        f"CASE {IS_DECISION} WHEN true THEN 'decision' WHEN false THEN 'synthesis' END"
    )
    prompts = calls.select("call_id", "trace_id", "symbol", "call_type", "prompt")
    replies = with_reply(prompts, "call_id", f"coalesce({kind}, 'question')", inference)
    return to_model_calls(replies, inference, now)
