"""Five-minute monitoring loop: refresh Gold, dispatch top-priority anomalies and report on them.

No LLM is called. Each report includes all four findings and takes its severity from the triage rule.
"""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tapelens.config import DetectionConfig, as_utc
from tapelens.detection.queries import REFRESH_INTERVAL
from tapelens.evidence.findings import FINDING_NAMES, with_findings
from tapelens.evidence.triage import TRIAGE_SEVERITY, finding_line
from tapelens.functions.clock import timestamp_literal
from tapelens.investigation.dispatch import DISPATCH_LIMIT, dispatch, read_queued_tasks
from tapelens.investigation.worker import store_reports
from tapelens.plans.chains import load_evidence
from tapelens.plans.refresh import refresh_lake
from tapelens.session import checkpoint_to_shared_dir, run_concurrently
from tapelens.sources.lake import Lake
from tapelens.sources.table import Batch


@dataclass(frozen=True)
class CycleConfig:
    """The monitoring schedule and the maximum number of anomalies dispatched per cycle."""

    first: datetime
    last: datetime
    interval: timedelta = REFRESH_INTERVAL
    limit: int = DISPATCH_LIMIT

    def __post_init__(self) -> None:
        if self.interval < timedelta(seconds=1):
            raise ValueError("cycles must be at least a second apart")

    def times(self) -> list[datetime]:
        start = as_utc(self.first)
        num_cycles = (as_utc(self.last) - start) // self.interval + 1
        return [start + step * self.interval for step in range(num_cycles)]


def run_cycles(
    lake: Lake, data_dir: str, cycles: CycleConfig, rules: DetectionConfig
) -> DataFrame:
    """Resume after the last committed cycle, and return all anomalies dispatched so far.

    A cycle reads only bars and reports from before its timestamp, so rerunning an interrupted
    cycle selects the same anomalies and saves the same reports.
    """
    for now in cycles.times():
        batch = Batch("cycles", int(now.timestamp()))
        if not lake.cycle_picks().has_batch(batch):
            dispatched = _run_cycle(
                lake, data_dir, replace(rules, now=now), cycles.limit
            )
            lake.cycle_picks().append(dispatched, batch)
    return lake.cycle_picks().read().drop("cycle_date")


def _run_cycle(
    lake: Lake, data_dir: str, rules: DetectionConfig, limit: int
) -> DataFrame:
    refresh_lake(lake, rules, replay=True)
    feed = lake.current_feed()
    pending_count, dispatched, evidence = run_concurrently(
        lake.spark,
        feed.filter("NOT investigated").count,
        lambda: dispatch(lake, feed, rules.now, limit),
        lambda: load_evidence(lake, data_dir, rules),
    )
    tasks = read_queued_tasks(lake, rules.now).select("anomaly_id", "task_id")
    cases = dispatched.join(tasks, "anomaly_id").join(
        feed.select("anomaly_id", "sector"), "anomaly_id"
    )
    triaged = with_findings(cases, evidence).selectExpr(
        "*", f"{TRIAGE_SEVERITY} AS severity"
    )
    triaged = checkpoint_to_shared_dir(triaged)
    if pending_count:
        store_reports(
            lake, _build_rule_based_reports(triaged, rules.now), evidence, rules.now
        )
    return triaged.selectExpr(
        f"{timestamp_literal(rules.now)} AS cycle_at",
        *(name for name in dispatched.columns if name != "severity_label"),
        f"{pending_count}L AS pending_count",
        "severity",
        "sector_peers.anomalous_peers_count",
    )


def _build_rule_based_reports(triaged: DataFrame, now: datetime) -> DataFrame:
    return triaged.selectExpr(
        "task_id",
        "anomaly_id",
        "concat('inv_', left(anomaly_id, 8)) AS report_id",
        "symbol",
        "sector",
        "anomaly_type",
        "anomaly_score",
        f"{timestamp_literal(now)} AS detected_at",
        f"{timestamp_literal(now)} AS investigated_at",
        "severity",
        "'' AS hypothesis",
        f"concat_ws('; ', {', '.join(map(finding_line, FINDING_NAMES))}) AS evidence_summary",
        "'Rated by rule, without a model' AS conclusion",
        "'LOW' AS confidence",
        "IF(severity = 'HIGH', 'INVESTIGATE_FURTHER', 'MONITOR') AS recommended_action",
        f"to_json(struct({', '.join(FINDING_NAMES)})) AS findings_json",
        "array() AS react_steps",
        "0 AS steps_taken",
        "CAST(NULL AS DECIMAL(8, 2)) AS llm_time_seconds",
        "CAST(NULL AS DECIMAL(8, 2)) AS total_time_seconds",
        "true AS accepted",
    )
