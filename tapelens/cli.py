"""Command-line interface with one subcommand per job. ``python -m tapelens --help`` lists them."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapelens.catalog import get_named_queries
from tapelens.config import DEFAULT_LIMITS, DEFAULT_RULES, DetectionConfig, StepLimits
from tapelens.detection.bars import gold_bars
from tapelens.history.backfill import backfill
from tapelens.history.incremental import apply_loads
from tapelens.ingest import consumer, producer, silver
from tapelens.ingest.compaction import compact
from tapelens.investigation import (
    changes,
    dispatch,
    grounds,
    index,
    reports,
    traces,
    worker,
)
from tapelens.investigation.inference import DEFAULT_INFERENCE, InferenceConfig
from tapelens.investigation.models import ChatEndpoint, RuleBasedModel
from tapelens.learning import severity
from tapelens.plans import chains, live, monitor, refresh
from tapelens.serving import ask, listings, tiles
from tapelens.session import get_session
from tapelens.sources import schemas
from tapelens.sources.inputs import read_parquet, stream_parquet
from tapelens.sources.lake import TABLE_NAMES, Lake
from tapelens.sources.topics import FolderTopic, open_topic
from tapelens.streaming import alerts, bars, corrections, outcomes, quotes, rates
from tapelens.streaming.runner import StreamRun
from tapelens.streaming.windows import run_window_job

Command = Callable[[SparkSession, Namespace], DataFrame | None]

QUERIES = get_named_queries()

CLOSED_BARS_BATCH_SIZE = 100

TOPIC_JOBS = {
    "unique-quotes": quotes.keep_unique_quotes,
    "latest-quotes": quotes.keep_latest_quotes,
    "sessions": quotes.keep_quote_sessions,
    "publish-rate": rates.count_messages,
}


def _required_option(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text, **kwargs}


def _optional_option(
    help_text: str, arg_type: Callable = str, default: object = None
) -> dict:
    full_help = help_text if default is None else f"{help_text} (default: {default})"
    return {"type": arg_type, "default": default, "help": full_help}


OPTIONS = {
    "lake": _required_option("root folder of the stored tables"),
    "data": _required_option("folder of input tables, each as NAME.parquet"),
    "topic": _required_option("folder of quote messages, or kafka://HOST:PORT/NAME"),
    "checkpoint": _required_option("shared folder from which the stream restarts"),
    "polls": _required_option("Parquet polls of the quote service"),
    "watchlist": _required_option("Parquet symbols with their sectors"),
    "bars": _required_option("Parquet Silver bars"),
    "reports": _required_option("Parquet reports"),
    "saves": _required_option("Parquet reports with a save_id"),
    "tasks": _required_option("Parquet investigation tasks"),
    "calls": _required_option("Parquet calls to the language model"),
    "model-path": _required_option("folder of the severity model"),
    "anomaly": _required_option("ids of anomalies", nargs="+"),
    "question": _required_option("what to ask"),
    "statement": _required_option(
        "a query such as 'SELECT count(*) FROM anomaly_feed'"
    ),
    "of": {"choices": ("data", "model", "loop", "reports"), "default": "data"},
    "name": _required_option(
        "the query; see list-queries", choices=QUERIES, metavar="NAME"
    ),
    "table": _required_option(
        ", ".join(TABLE_NAMES), choices=TABLE_NAMES, metavar="TABLE"
    ),
    "job": _required_option("the live table to keep", choices=TOPIC_JOBS),
    "now": _optional_option(
        "ISO time that counts as now, instead of the clock", datetime.fromisoformat
    ),
    "volume-threshold": _optional_option(
        "z-score to exceed", float, DEFAULT_RULES.volume_threshold
    ),
    "price-threshold": _optional_option(
        "percent to exceed", float, DEFAULT_RULES.price_threshold
    ),
    "min-steps": _optional_option(
        "tools to use before concluding", int, DEFAULT_LIMITS.min_steps
    ),
    "max-steps": _optional_option(
        "tools to use at most", int, DEFAULT_LIMITS.max_steps
    ),
    "model-url": _optional_option(
        "chat URL of a language model, instead of the offline rules"
    ),
    "model-name": _optional_option("the model to ask for at that URL"),
    "calls-per-task": _optional_option(
        "model calls in one task", int, DEFAULT_INFERENCE.calls_per_task
    ),
    "replay": {
        "action": "store_true",
        "help": "see only the bars and reports from before --now",
    },
    "first-cycle": _required_option(
        "ISO time of the first cycle", type=datetime.fromisoformat
    ),
    "last-cycle": _required_option(
        "ISO time after which no cycle runs", type=datetime.fromisoformat
    ),
    "cycle-seconds": _optional_option("time between two cycles", int, 300),
    "batch-seconds": _optional_option("cut batches by this span of arrival times", int),
    "state-partitions": _optional_option(
        "parts of the state, fixed by a checkpoint's first run", int
    ),
    "upkeep-every": _optional_option(
        "batches after which small files are merged", int, 60
    ),
    "every": _optional_option(
        "keep running, with a batch per interval such as '60 seconds'"
    ),
    "batch-size": _optional_option(
        "messages or saves per batch, however the files are cut", int
    ),
    "read-size": _optional_option(
        "most files or Kafka messages that are read at a time", int
    ),
    "disorder-seconds": _optional_option(
        "how long windows wait for slower parts of the topic", int, 0
    ),
    "arrival-seconds": _optional_option(
        "the topic's clock, from the start of a poll cycle", float, 60
    ),
    "drain": {
        "action": "store_true",
        "help": "the input is complete: close all open windows",
    },
    "first": _optional_option("first date", date.fromisoformat),
    "last": _optional_option("last date", date.fromisoformat),
    "limit": _optional_option("length of the list", int, 20),
    "severity": _optional_option("only this severity", str, listings.ANY_SEVERITY),
    "symbol": _optional_option("only this symbol, whatever the severity"),
    "investigated": {
        "action": "store_true",
        "help": "list investigated anomalies, not open ones",
    },
    "out": _optional_option("write the whole result to this new Parquet folder"),
    "rows": _optional_option("otherwise print this many rows of it", int, 20),
}

THRESHOLD_OPTIONS = ("volume-threshold", "price-threshold")
DETECTION_OPTIONS = ("now", *THRESHOLD_OPTIONS)
STEP_OPTIONS = ("min-steps", "max-steps")
MODEL_OPTIONS = ("model-url", "model-name", "calls-per-task")
STREAM_OPTIONS = ("lake", "checkpoint", "every", "state-partitions", "upkeep-every")
SIZE_OPTIONS = ("batch-size", "read-size")
WINDOW_OPTIONS = ("batch-size", "disorder-seconds", "drain")
POLL_OPTIONS = ("polls", "watchlist", "topic")
CYCLE_OPTIONS = ("first-cycle", "last-cycle", "cycle-seconds", "limit")
OUTPUT_OPTIONS = ("out", "rows")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _select_args(args: Namespace, *names: str) -> dict:
    return {name: value for name, value in vars(args).items() if name in names}


def _rules(args: Namespace) -> DetectionConfig:
    now = getattr(args, "now", None) or datetime.now(UTC).replace(microsecond=0)
    return DetectionConfig(
        now, **_select_args(args, "volume_threshold", "price_threshold")
    )


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(**_select_args(args, *(field.name for field in fields(StreamRun))))


def _build_folder_topic(args: Namespace) -> FolderTopic:
    if not isinstance(topic := open_topic(args.topic), FolderTopic):
        raise SystemExit("only a topic in a folder can have its clock set")
    return topic


def _build_inference_config(args: Namespace) -> InferenceConfig:
    if bool(args.model_url) != bool(args.model_name):
        raise SystemExit("--model-url and --model-name go together")
    model = (
        ChatEndpoint(args.model_url, args.model_name)
        if args.model_url
        else RuleBasedModel()
    )
    return InferenceConfig(model, args.calls_per_task)


@command("query", "name", "data", *OUTPUT_OPTIONS)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of input tables."""
    return QUERIES[args.name](spark, args.data)


@command("load-bars", "lake", "bars")
def _load_bars(spark: SparkSession, args: Namespace) -> None:
    """Load existing bars into the Silver table, skipping minute bars already present."""
    silver.load_bars(
        Lake(spark, args.lake), read_parquet(spark, args.bars, schemas.SILVER_BARS)
    )


@command("load-reports", "lake", "reports")
def _load_reports(spark: SparkSession, args: Namespace) -> None:
    """Load existing reports into the report table, skipping anomalies that already have one."""
    input_reports = read_parquet(spark, args.reports, schemas.INVESTIGATION_REPORTS)
    reports.load_reports(Lake(spark, args.lake), input_reports)


@command("publish", *POLL_OPTIONS, "now")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each poll's last completed bar to the topic, which assigns its timestamp."""
    producer.publish_polls(
        read_parquet(spark, args.polls, schemas.QUOTE_POLLS),
        read_parquet(spark, args.watchlist, schemas.WATCHLIST),
        _build_folder_topic(args).at(args.now) if args.now else open_topic(args.topic),
    )


@command("bronze", "topic", *STREAM_OPTIONS, *SIZE_OPTIONS)
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic's quotes in Bronze, partitioned by date, hour and symbol."""
    consumer.ingest_bronze(
        open_topic(args.topic), Lake(spark, args.lake), _build_stream_run(args)
    )


@command("consume", "topic", *STREAM_OPTIONS, *SIZE_OPTIONS, "batch-seconds")
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic into Bronze quotes and Silver bars."""
    topic = open_topic(args.topic)
    lake = Lake(spark, args.lake)
    consumer.consume(
        topic, lake, _build_stream_run(args), batch_seconds=args.batch_seconds
    )


@command("refresh", "lake", *DETECTION_OPTIONS, "replay", *OUTPUT_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the six Gold tables from the lake's Silver bars and reports."""
    lake = Lake(spark, args.lake)
    refresh.refresh_lake(lake, _rules(args), args.replay)
    return refresh.describe_gold(lake)


@command("catch-up", "topic", "lake", "checkpoint", *DETECTION_OPTIONS, *OUTPUT_OPTIONS)
def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume the topic's backlog, then rebuild the Gold tables."""
    lake = Lake(spark, args.lake)
    chains.catch_up(open_topic(args.topic), lake, args.checkpoint, _rules(args))
    return refresh.describe_gold(lake)


@command("monitor", "lake", "data", *CYCLE_OPTIONS, *THRESHOLD_OPTIONS, *OUTPUT_OPTIONS)
def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run repeated cycles of refresh, dispatch and rule-based reporting."""
    interval = timedelta(seconds=args.cycle_seconds)
    cycle_config = monitor.CycleConfig(
        args.first_cycle, args.last_cycle, interval, args.limit
    )
    return monitor.run_cycles(
        Lake(spark, args.lake), args.data, cycle_config, _rules(args)
    )


@command("dispatch", "lake", "now", "limit", *OUTPUT_OPTIONS)
def _dispatch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue the highest-priority open anomalies from the stored feed."""
    lake = Lake(spark, args.lake)
    return dispatch.dispatch(lake, lake.current_feed(), _rules(args).now, args.limit)


@command(
    "investigate", "lake", "data", "now", *STEP_OPTIONS, *MODEL_OPTIONS, *OUTPUT_OPTIONS
)
def _investigate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Use a model to investigate queued tasks whose anomalies are still open."""
    lake, rules = Lake(spark, args.lake), _rules(args)
    evidence = chains.load_evidence(lake, args.data, rules)
    limits = StepLimits(args.min_steps, args.max_steps)
    tasks = chains.get_pending_tasks(lake, rules)
    return chains.investigate_live(
        lake, tasks, evidence, _build_inference_config(args), rules, limits
    )


@command(
    "replay", "lake", "data", "tasks", "calls", "now", *STEP_OPTIONS, *OUTPUT_OPTIONS
)
def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Investigate tasks by replaying recorded model calls."""
    lake, rules = Lake(spark, args.lake), _rules(args)
    return worker.process_tasks(
        lake,
        read_parquet(spark, args.tasks, schemas.INVESTIGATION_TASKS),
        read_parquet(spark, args.calls, schemas.MODEL_CALLS),
        chains.load_evidence(lake, args.data, rules),
        rules.now,
        StepLimits(args.min_steps, args.max_steps),
    )


@command("save-reports", "lake", "saves")
def _save_reports(spark: SparkSession, args: Namespace) -> None:
    """Upsert finished reports and mark their anomalies as investigated in the feed."""
    lake = Lake(spark, args.lake)
    saves = read_parquet(spark, args.saves, schemas.REPORT_SAVES)
    reports.save_reports(lake, saves)
    if lake.feed().exists:
        reports.mark_investigated(lake, saves)


@command("stream-saves", "saves", *STREAM_OPTIONS, "batch-size", *OUTPUT_OPTIONS)
def _stream_saves(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert reports as they arrive in a folder, and log what each upsert replaced."""
    return changes.stream_report_upserts(
        args.saves, Lake(spark, args.lake), _build_stream_run(args)
    )


@command("find-report", "lake", "anomaly", *OUTPUT_OPTIONS)
def _find_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up stored reports by anomaly id using the index."""
    return index.find_reports(Lake(spark, args.lake), *args.anomaly)


@command("append-traces", "lake", "calls")
def _append_traces(spark: SparkSession, args: Namespace) -> None:
    """Append model calls to the trace table."""
    calls = read_parquet(spark, args.calls, schemas.MODEL_CALLS)
    traces.append_traces(Lake(spark, args.lake).traces(), calls)


@command("live", "job", "topic", *STREAM_OPTIONS, *WINDOW_OPTIONS, "read-size")
def _live(spark: SparkSession, args: Namespace) -> None:
    """Maintain one live table from the quote topic."""
    TOPIC_JOBS[args.job](
        open_topic(args.topic), Lake(spark, args.lake), _build_stream_run(args)
    )


@command("closed-bars", "topic", *STREAM_OPTIONS, *WINDOW_OPTIONS, *OUTPUT_OPTIONS)
def _closed_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate quotes into live bars (default: 100 messages per batch) and show the progress log."""
    lake = Lake(spark, args.lake)
    batch_size = args.batch_size or CLOSED_BARS_BATCH_SIZE
    bars.keep_closed_bars(
        open_topic(args.topic),
        lake,
        replace(_build_stream_run(args), batch_size=batch_size),
    )
    return lake.read("progress_log").orderBy("batch_number", ascending=False)


@command("alerts", "topic", *STREAM_OPTIONS, *WINDOW_OPTIONS, *THRESHOLD_OPTIONS)
def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Do the work of closed-bars, price-alerts and volume-alerts in one stream."""
    lake = Lake(spark, args.lake)
    stream_run = _build_stream_run(args)
    job = alerts.build_alerting_job(
        lake.read("volume_baseline"), lake, stream_run, _rules(args)
    )
    run_window_job(job, open_topic(args.topic), lake, stream_run)


@command(
    "polls-to-alerts",
    *POLL_OPTIONS,
    "lake",
    "checkpoint",
    "arrival-seconds",
    *WINDOW_OPTIONS,
    *THRESHOLD_OPTIONS,
)
def _polls_to_alerts(spark: SparkSession, args: Namespace) -> None:
    """Replay recorded polls cycle by cycle through a topic folder into live bars and alerts."""
    lake = Lake(spark, args.lake)
    delay = timedelta(seconds=args.arrival_seconds)
    live.polls_to_alerts(
        read_parquet(spark, args.polls, schemas.QUOTE_POLLS),
        read_parquet(spark, args.watchlist, schemas.WATCHLIST),
        lake.read("volume_baseline"),
        _build_folder_topic(args),
        lake,
        _build_stream_run(args),
        _rules(args),
        lambda cycle_start: cycle_start + delay,
    )


@command("correct", "lake", *THRESHOLD_OPTIONS, *OUTPUT_OPTIONS)
def _correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late-arriving quotes into corrected bars and alerts, and list the corrections."""
    lake = Lake(spark, args.lake)
    corrections.merge_late_quotes(lake, _rules(args))
    return corrections.get_corrections(lake)


@command("stream-metrics", "lake", *OUTPUT_OPTIONS)
def _stream_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the counts and the watermark of every stream's latest micro-batches."""
    return (
        Lake(spark, args.lake).stream_metrics().orderBy("started_at", ascending=False)
    )


@command("price-alerts", "topic", *STREAM_OPTIONS, *WINDOW_OPTIONS, "price-threshold")
def _price_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise price alerts as live bars close."""
    lake = Lake(spark, args.lake)
    alerts.run_price_alerts(
        open_topic(args.topic), lake, _build_stream_run(args), _rules(args)
    )


@command("volume-alerts", "topic", *STREAM_OPTIONS, *WINDOW_OPTIONS, "volume-threshold")
def _volume_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise volume alerts as live bars close, using the stored Gold baseline."""
    lake = Lake(spark, args.lake)
    baseline = lake.gold("volume_baseline").read()
    alerts.run_volume_alerts(
        open_topic(args.topic), baseline, lake, _build_stream_run(args), _rules(args)
    )


@command("dispatch-rate", "tasks", *STREAM_OPTIONS, "read-size")
def _dispatch_rate(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-minute task counts from a stream of tasks."""
    tasks = stream_parquet(
        spark, args.tasks, schemas.INVESTIGATION_TASKS, args.read_size
    )
    rates.run_dispatch_rate(tasks, Lake(spark, args.lake), _build_stream_run(args))


@command("task-outcomes", "tasks", "saves", *STREAM_OPTIONS, "read-size")
def _task_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Join a stream of tasks with a stream of finished reports."""
    tasks = stream_parquet(
        spark, args.tasks, schemas.INVESTIGATION_TASKS, args.read_size
    )
    saves = stream_parquet(spark, args.saves, schemas.REPORT_SAVES, args.read_size)
    outcomes.run_task_outcomes(
        tasks, saves, Lake(spark, args.lake), _build_stream_run(args)
    )


@command("backfill", "lake", "first", "last", *THRESHOLD_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the anomaly history for past dates."""
    lake = Lake(spark, args.lake)
    traded_bars = gold_bars(lake.silver_bars())
    backfill(lake.anomaly_history(), traded_bars, _rules(args), args.first, args.last)


@command("load-baseline", "lake", "bars")
def _load_baseline(spark: SparkSession, args: Namespace) -> None:
    """Apply complete daily loads of Silver bars to the incremental baseline."""
    loaded_bars = gold_bars(read_parquet(spark, args.bars, schemas.SILVER_BARS))
    apply_loads(Lake(spark, args.lake), loaded_bars, DEFAULT_RULES)


@command("train-severity", "lake", "model-path")
def _train_severity(spark: SparkSession, args: Namespace) -> None:
    """Fit the severity model on the stored reports and save it."""
    severity.train(Lake(spark, args.lake).reports().read(), args.model_path)


@command("score-severity", "reports", "model-path", *OUTPUT_OPTIONS)
def _score_severity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the severity of reports with a saved model."""
    unscored_reports = read_parquet(spark, args.reports, schemas.INVESTIGATION_REPORTS)
    return severity.predict(severity.load(args.model_path), unscored_reports)


@command("reports", "lake", "severity", "symbol", "limit", *OUTPUT_OPTIONS)
def _reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the latest stored reports."""
    stored_reports = Lake(spark, args.lake).reports().read()
    if args.symbol:
        return listings.reports_by_symbol(stored_reports, args.symbol, args.limit)
    return listings.reports_by_severity(stored_reports, args.severity, args.limit)


@command("report-filings", "lake", *OUTPUT_OPTIONS)
def _report_filings(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the filings used as evidence in the saved reports."""
    return grounds.report_filings(Lake(spark, args.lake))


@command("report-peers", "lake", *OUTPUT_OPTIONS)
def _report_peers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the peers that were anomalous when each saved report was created."""
    return grounds.report_peers(Lake(spark, args.lake))


@command("anomalies", "lake", "investigated", "limit", *OUTPUT_OPTIONS)
def _anomalies(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the most severe anomalies in the stored feed."""
    feed = Lake(spark, args.lake).current_feed()
    return listings.anomaly_listing(feed, args.investigated, args.limit)


@command("ask", "lake", "question", "now", *MODEL_OPTIONS, *OUTPUT_OPTIONS)
def _ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a question from today's most important reports."""
    context = ask.build_question_context(
        Lake(spark, args.lake).reports().read(), _rules(args).now
    )
    return ask.answer(context, args.question, _build_inference_config(args))


@command("status", "lake", "of", "now", *OUTPUT_OPTIONS)
def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show health metrics for the data, the model, the investigation loop or the daily reports."""
    lake = Lake(spark, args.lake)
    now = _rules(args).now
    stored_reports = lake.reports().read()
    match args.of:
        case "model":
            return tiles.model_health(lake.traces().read(), now)
        case "loop":
            return tiles.loop_health(stored_reports, now)
        case "reports":
            return tiles.daily_report_stats(stored_reports, now).orderBy(
                "report_date", ascending=False
            )
    return tiles.data_health(
        lake.silver_bars(), stored_reports, lake.current_feed(), now
    )


@command("sql", "lake", "statement", *OUTPUT_OPTIONS)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, using the same table names as the show command."""
    Lake(spark, args.lake).create_views()
    return spark.sql(args.statement)


@command("show", "lake", "table", *OUTPUT_OPTIONS)
def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a stored table, or export it as plain Parquet."""
    return Lake(spark, args.lake).read(args.table)


@command("compact", "lake", "table", "last")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files, in all date partitions or only those up to --last."""
    lake = Lake(spark, args.lake)
    if args.table == "silver":
        silver.merge_revisions(lake)
    if args.table == "anomaly_feed":
        lake.feed().replace(lake.current_feed())
    table = lake.named(args.table)
    compact(table, table.partitions_between(None, args.last))


@command("stale-paths", "lake", "table")
def _stale_paths(spark: SparkSession, args: Namespace) -> None:
    """Print the paths that are no longer part of a table, for a retention job."""
    for path in Lake(spark, args.lake).named(args.table).stale_paths():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tapelens", description="Market anomaly jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list-queries", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapelens").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(SparkSession.getActiveSession() or get_session(), args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(args.rows, truncate=False)
