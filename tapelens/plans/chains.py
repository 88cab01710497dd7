"""End-to-end pipelines over one lake. Steps are idempotent, so rerun a pipeline to recover."""

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig, StepLimits
from tapelens.detection.volume import get_latest_volume_flags
from tapelens.evidence.findings import Evidence
from tapelens.evidence.triage import gather_evidence
from tapelens.functions import exprs
from tapelens.ingest.consumer import consume
from tapelens.investigation.cases import build_open_cases
from tapelens.investigation.dialogue import turns_to_model_calls, run_dialogues
from tapelens.investigation.inference import InferenceConfig
from tapelens.investigation.traces import append_traces
from tapelens.investigation.worker import close_cases
from tapelens.plans.refresh import refresh_lake
from tapelens.sources.lake import Lake
from tapelens.sources.topics import Topic
from tapelens.streaming.runner import StreamRun


def catch_up(
    topic: Topic, lake: Lake, checkpoint_dir: str, rules: DetectionConfig
) -> None:
    """Consume the topic's backlog into Bronze and Silver, then rebuild the Gold tables."""
    consume(topic, lake, StreamRun(checkpoint_dir))
    refresh_lake(lake, rules)


def feed_with_origin(lake: Lake) -> DataFrame:
    """Return the stored feed with ``from_new_bar``, true if the flagged bar was built from quotes."""
    new_bars = (
        lake.silver_bars().filter("is_new").selectExpr("symbol", "bar_time", "is_new")
    )
    feed = lake.current_feed()
    return feed.join(new_bars, ["symbol", "bar_time"], "left").selectExpr(
        *feed.columns, "is_new IS TRUE AS from_new_bar"
    )


def load_evidence(lake: Lake, data_dir: str, rules: DetectionConfig) -> list[Evidence]:
    """Load evidence from ``data_dir``, using peer volume flags from the lake's Gold tables."""
    volume_flags = get_latest_volume_flags(lake.gold("volume_anomalies").read())
    return gather_evidence(lake.spark, data_dir, volume_flags, rules)


def get_pending_tasks(lake: Lake, rules: DetectionConfig) -> DataFrame:
    """Return the latest queued task for each uninvestigated anomaly in the stored feed."""
    queued = (
        lake.queues()
        .read()
        .filter(f"dispatch_date >= DATE '{rules.tested_from.date()}'")
    )
    latest_tasks = queued.groupBy("anomaly_id").agg(*exprs("max(task_id) AS task_id"))
    return latest_tasks.join(
        lake.current_feed().filter("NOT investigated"), "anomaly_id", "left_semi"
    )


def investigate_live(
    lake: Lake,
    tasks: DataFrame,
    evidence: list[Evidence],
    inference: InferenceConfig,
    rules: DetectionConfig,
    limits: StepLimits,
) -> DataFrame:
    """Investigate the tasks with an LLM, log its calls, and save and return the reports."""
    traced_tasks = tasks.selectExpr(
        "task_id", "anomaly_id", "md5(concat(task_id, '|', anomaly_id)) AS trace_id"
    )
    dialogues = run_dialogues(
        build_open_cases(traced_tasks, lake.current_feed(), evidence), inference, limits
    )
    append_traces(lake.traces(), turns_to_model_calls(dialogues, inference, rules.now))
    return close_cases(lake, traced_tasks, dialogues, evidence, rules.now)
