"""Streaming pipeline that publishes each cycle's polls, closes bars and raises alerts."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig
from tapelens.ingest.producer import end_of_cycle, publish_cycles
from tapelens.sources.lake import Lake
from tapelens.sources.topics import FolderTopic
from tapelens.streaming.alerts import build_alerting_job, live_results
from tapelens.streaming.runner import StreamRun
from tapelens.streaming.windows import open_windows


def polls_to_alerts(
    polls: DataFrame,
    watchlist: DataFrame,
    baseline: DataFrame,
    topic: FolderTopic,
    lake: Lake,
    run: StreamRun,
    rules: DetectionConfig,
    clock: Callable[[datetime], datetime] = end_of_cycle,
) -> DataFrame:
    """Publish and consume each polling cycle in turn, and return the closed bars with their alerts.

    ``clock`` maps a cycle's start time to its publish timestamp on the topic. A quote with a later
    event time is counted in its own minute and does not cause other quotes to be treated as late.
    The job is safe to rerun after an interruption, as the topic skips polls already published.
    """
    if run.every:
        raise ValueError("the cycles set the pace, so the run can have no interval")
    with open_windows(
        build_alerting_job(baseline, lake, run, rules), topic, lake, run
    ) as process_available:
        for _ in publish_cycles(polls, watchlist, topic, clock):
            process_available()
    return live_results(lake)
