"""Named data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapelens.ingest.queries import minute_bars
from tapelens.ingest.quotes import parse_quotes
from tapelens.quality import completeness, constraints
from tapelens.sources.inputs import read_input
from tapelens.sources.topics import input_topic

__all__ = [
    "bar_gaps",
    "key_conflicts",
    "repeated_poll_volume",
    "report_domain_checks",
    "silver_checks",
    "silver_reconcile",
    "symbol_coverage",
]


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, consistency and uniqueness checks on all Silver bars."""
    return constraints.check_bars(read_input(spark, data_dir, "silver_bars"))


def report_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid severity, confidence and recommended action values in reports."""
    table_names = ("investigation_reports", "report_saves")
    return constraints.check_report_values(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bar and report keys that would be duplicated if incoming rows were appended."""
    bar_conflicts = constraints.bar_conflicts(
        read_input(spark, data_dir, "silver_bars"), minute_bars(spark, data_dir)
    )
    report_conflicts = constraints.report_conflicts(
        read_input(spark, data_dir, "investigation_reports"),
        read_input(spark, data_dir, "report_saves"),
    )
    return bar_conflicts.unionByName(report_conflicts)


def silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver against bars rebuilt from the topic to find missing and incomplete bars."""
    silver = read_input(spark, data_dir, "silver_bars")
    return completeness.reconcile_bars(minute_bars(spark, data_dir), silver)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes within each symbol's trading day."""
    return completeness.bar_gaps(read_input(spark, data_dir, "silver_bars"))


def repeated_poll_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeated polls of the same source bar inflate each symbol's daily volume."""
    quotes = parse_quotes(
        input_topic(data_dir).read(spark), ["source_bar_time", "volume"]
    )
    return completeness.measure_volume_inflation(quotes)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols with bars per hour, day and week."""
    return completeness.symbol_coverage(read_input(spark, data_dir, "silver_bars"))
