"""Tests for language model inference. All models and their replies are test stubs."""

import io
import json
import sys
import threading
import time
import urllib.request

from pyspark import cloudpickle

from tapelens.config import DEFAULT_LIMITS, DEFAULT_RULES
from tapelens.detection.queries import anomaly_feed
from tapelens.evidence.queries import load_anomalies_and_evidence, evidence_triage
from tapelens.investigation import inference
from tapelens.investigation.cases import build_open_cases, build_recorded_cases
from tapelens.investigation.decisions import TOOLS, with_steps
from tapelens.investigation.dialogue import run_dialogues
from tapelens.investigation.inference import InferenceConfig, rerun_prompts
from tapelens.investigation.models import ChatEndpoint, ModelReply
from tapelens.investigation.prompts import decision_prompts
from tapelens.investigation.worker import assemble_reports
from tapelens.plans.chains import investigate_live
from tapelens.serving.queries import ask_answer
from tapelens.sources.inputs import read_input
from tests.compare import assert_same_rows, rows_of
from tests.rows import NOW, by_key, call, collect_column, make_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoModel:
    """Stub model that echoes the prompt, or times out if it contains "please fail"."""

    name = "echo"

    def __call__(self, request):
        if "please fail" in request.prompt:
            raise TimeoutError("timed out")
        return ModelReply(
            f" {request.prompt}\n", len(request.prompt), request.max_tokens
        )


class SlowLoadingModel(EchoModel):
    """Stub model that takes one second to deserialize in a task, then replies immediately."""

    def __getstate__(self):
        return {"seconds": 1}

    def __setstate__(self, state):
        time.sleep(state["seconds"])


def test_batch_inference_logs_responses_and_errors(spark):
    prompts = [
        (0, "one"),
        (0, "please fail"),
        (0, None),
        (None, "{}"),
        (None, "no JSON"),
    ]
    calls = [
        call(i, "run", step, "old", prompt=text)
        for i, (step, text) in enumerate(prompts)
    ]
    call_log = rerun_prompts(
        make_df(spark, "model_calls", calls),
        InferenceConfig(EchoModel(), retry_seconds=0),
        NOW,
    )
    assert collect_column(call_log, "response", "call_id") == [
        "one",
        "",
        "",
        "{}",
        "no JSON",
    ]
    assert collect_column(call_log, "output_tokens", "call_id") == [100, 0, 0, 300, 300]
    errors = [None, "timed out", "empty prompt", None, "json_parse_failed"]
    assert collect_column(call_log, "error_message", "call_id") == errors
    assert collect_column(call_log, "success", "call_id") == [
        error is None for error in errors
    ]


def test_calls_per_task_are_bounded(spark):
    calls = make_df(
        spark, "model_calls", [call(i, "run", 0, "old") for i in range(400)]
    )
    call_log = rerun_prompts(
        calls, InferenceConfig(EchoModel(), calls_per_task=20), NOW
    )
    counts_by_task = (
        call_log.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_column(counts_by_task, "count")) <= 2 * 20


def test_task_size_adapts_to_model_latency(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    ids = list(range(4 * cores * inference.FEWEST_CALLS))
    calls = make_df(spark, "model_calls", [call(i, "run", 0, "old") for i in ids])
    task_counts = []
    for task_seconds in (3600, 0):
        monkeypatch.setattr(inference, "TASK_SECONDS", task_seconds)
        call_log = rerun_prompts(calls, InferenceConfig(EchoModel()), NOW)
        task_counts.append(
            call_log.selectExpr("spark_partition_id()").distinct().count()
        )
        assert collect_column(call_log, "call_id") == ids
    assert task_counts[0] <= 2 * cores and task_counts[1] == 5 * cores


def test_latency_estimate_includes_retry_delays_but_not_task_startup(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    ids = range(4 * cores * inference.FEWEST_CALLS)
    monkeypatch.setattr(inference, "TASK_SECONDS", 1)

    def count_tasks(prompt: str, config: InferenceConfig) -> int:
        calls = make_df(
            spark, "model_calls", [call(i, "run", 0, "old", prompt=prompt) for i in ids]
        )
        return (
            rerun_prompts(calls, config, NOW)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )

    assert count_tasks("one", InferenceConfig(SlowLoadingModel())) <= 2 * cores
    assert (
        count_tasks(
            "please fail", InferenceConfig(EchoModel(), retries=1, retry_seconds=0.03)
        )
        == 5 * cores
    )


def test_calls_run_concurrently_and_preserve_response_order():
    barrier = threading.Barrier(3, timeout=30)
    thread_ids = set()

    def blocking_model(request):
        thread_ids.add(threading.get_ident())
        barrier.wait()
        return ModelReply(request.prompt)

    prompts = [str(n) for n in range(60)]
    config = InferenceConfig(blocking_model, calls_in_flight=3, retries=0)
    answers = config.ask_all(["decision", None] * 30, prompts)
    assert [response for response, *_ in answers[::2]] == prompts[::2]
    assert answers[1::2] == [None] * 30 and len(thread_ids) == 3


def test_failed_call_is_retried():
    outcomes = [ConnectionError(), ConnectionError(), ModelReply("at last")]

    def flaky_model(_request):
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    assert (
        InferenceConfig(flaky_model, retries=0).ask("decision", "?")[-1]
        == "ConnectionError"
    )
    response, *_, error = InferenceConfig(flaky_model, retries=1, retry_seconds=0).ask(
        "decision", "?"
    )
    assert (response, error) == ("at last", None)


def test_chat_endpoint_posts_request_and_parses_response(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, timeout, json.loads(request.data)))
        return io.BytesIO(b'{"message": {"content": " 2 "}, "prompt_eval_count": 7}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = ChatEndpoint("http://model.invalid/api/chat", "small")
    assert InferenceConfig(model).ask("decision", "Which?")[:3] == ("2", 7, 0)
    [(url, timeout, body)] = sent_requests
    assert (url, timeout, body["model"]) == (model.url, 60, "small")
    assert body["messages"][-1] == {"role": "user", "content": "Which?"}


def test_ask_answer_sends_question_with_report_context(spark, odd_dir, empty_dir):
    question = "What's up with ${AAA}?"
    config = InferenceConfig(EchoModel(), retry_seconds=0)
    [answered] = rows_of(ask_answer(spark, str(odd_dir), question, config, limit=2))
    assert answered["answer"].endswith(f"Question: {question}")
    assert answered["answer"].count("AAA — HIGH") == answered["based_on"] == 2
    assert answered["sources"] == "AAA,AAA"
    [failed] = rows_of(ask_answer(spark, str(odd_dir), "please fail", config))
    assert failed["error"] == "timed out"
    [skipped] = rows_of(ask_answer(spark, str(empty_dir), "please fail", config))
    assert (skipped["based_on"], skipped["error"]) == (0, None)


def test_replay_reproduces_live_investigation_prompts_and_reports(spark, odd_dir, lake):
    lake.feed().replace(anomaly_feed(spark, str(odd_dir)))
    _, evidence = load_anomalies_and_evidence(spark, str(odd_dir), DEFAULT_RULES)
    tasks = read_input(spark, odd_dir, "investigation_tasks")
    live_reports = investigate_live(
        lake, tasks, evidence, InferenceConfig(), DEFAULT_RULES, DEFAULT_LIMITS
    )

    calls = lake.traces().read()
    started_tasks = tasks.selectExpr(
        "task_id", "anomaly_id", "md5(concat(task_id, '|', anomaly_id)) AS trace_id"
    )
    cases = build_recorded_cases(
        started_tasks, lake.feed().read(), evidence, calls, DEFAULT_LIMITS
    )
    assert_same_rows(rows_of(assemble_reports(cases, NOW)), rows_of(live_reports))
    replayed_prompts = set(
        collect_column(decision_prompts(cases, DEFAULT_LIMITS), "prompt")
    )
    assert replayed_prompts < set(collect_column(calls, "prompt"))

    assert set(collect_column(live_reports, "steps_taken")) == {2, 3, 4}
    triage_by_anomaly = by_key(evidence_triage(spark, str(odd_dir)), "anomaly_id")
    for report in rows_of(live_reports):
        assert (
            report["severity"]
            == triage_by_anomaly[report["anomaly_id"]]["triage_severity"]
        )


def test_fast_model_dialogues_use_few_tasks_and_produce_identical_turns(
    spark, odd_dir, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(inference, "FEWEST_CALLS", 1)
    monkeypatch.setattr(inference, "TASK_SECONDS", 3600)
    feed = anomaly_feed(spark, str(odd_dir))
    _, evidence = load_anomalies_and_evidence(spark, str(odd_dir), DEFAULT_RULES)
    started_tasks = spark.range(6 * cores).selectExpr(
        "id AS task_id",
        f"'{collect_column(feed, 'anomaly_id')[0]}' AS anomaly_id",
        "string(id) trace_id",
    )
    dialogues = run_dialogues(
        build_open_cases(started_tasks, feed, evidence),
        InferenceConfig(),
        DEFAULT_LIMITS,
    )
    assert dialogues.selectExpr("spark_partition_id()").distinct().count() <= 2 * cores
    assert collect_column(dialogues, "task_id") == list(range(6 * cores))
    assert dialogues.select("turns.reply.response").distinct().count() == 1


def test_cases_are_repartitioned_once_for_decisions_and_once_for_verdicts(
    spark, odd_dir, monkeypatch
):
    tasks = read_input(spark, odd_dir, "investigation_tasks")
    cases = build_open_cases(
        tasks, *load_anomalies_and_evidence(spark, str(odd_dir), DEFAULT_RULES)
    )
    repartition = type(cases).repartition
    repartition_calls = []
    monkeypatch.setattr(
        type(cases),
        "repartition",
        lambda df, *args: repartition_calls.append(args) or repartition(df, *args),
    )
    dialogues = run_dialogues(cases.union(cases), InferenceConfig(), DEFAULT_LIMITS)
    assert len(repartition_calls) == 2
    assert collect_column(dialogues, "task_id") == sorted(
        2 * collect_column(cases, "task_id")
    )
    assert {len(turns) for turns in collect_column(dialogues, "turns", "task_id")} == {
        4,
        5,
    }


def test_with_steps_resumes_without_reprocessing_earlier_replies(spark):
    replies_by_run = [
        ["4", "nonsense", "", "2"],
        ["CONCLUDE", "peers", "CONCLUDE", TOOLS[3]],
    ]
    runs = spark.createDataFrame(
        [(run, list(enumerate(replies))) for run, replies in enumerate(replies_by_run)],
        "run INT, replies ARRAY<STRUCT<call_id BIGINT, response STRING>>",
    )
    incremental_df = runs.withColumnRenamed("replies", "said")
    for step in range(len(TOOLS)):
        current_reply_expr = (
            f"transform(said, (reply, n) -> IF(n = {step}, reply, NULL)) AS replies"
        )
        step_input_df = incremental_df.selectExpr("*", current_reply_expr)
        incremental_df = with_steps(
            step_input_df, DEFAULT_LIMITS, step + 1, since=step
        ).drop("replies")
    expected_steps = collect_column(with_steps(runs, DEFAULT_LIMITS), "steps", "run")
    assert collect_column(incremental_df, "steps", "run") == expected_steps
    assert [len(steps) for steps in expected_steps] == [4, 2]
