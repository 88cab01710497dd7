"""Named queries that fit and apply a model using the inputs in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapelens.config import SNAPSHOT_TIME, as_utc
from tapelens.detection.queries import gold_bars
from tapelens.functions.clock import start_of_day
from tapelens.learning import beta, profiles, severity
from tapelens.learning.volume import VolumeModel
from tapelens.session import new_workspace_path
from tapelens.sources.inputs import read_input

__all__ = [
    "expected_volume_model",
    "sector_beta",
    "severity_classifier",
    "volume_profile_clusters",
]


def sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's sector beta to separate company-specific from sector-wide moves."""
    return beta.sector_beta(
        gold_bars(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def severity_classifier(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train and save a severity model on reports before today, then score the remaining reports."""
    reports = read_input(spark, data_dir, "investigation_reports")
    today = start_of_day(as_utc(now).date())
    model_path = new_workspace_path(spark, "severity_classifier")
    model = severity.train(reports.filter(f"investigated_at < {today}"), model_path)
    return severity.predict(model, reports.filter(f"investigated_at >= {today}"))


def expected_volume_model(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fit the expected volume model on bars before today, then score today's bars."""
    bars = gold_bars(spark, data_dir)
    today = start_of_day(as_utc(now).date())
    model = VolumeModel.fit(bars.filter(f"bar_time < {today}"))
    return model.score(bars.filter(f"bar_time >= {today}"))


def volume_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by their intraday volume profile."""
    return profiles.cluster_profiles(
        profiles.build_volume_profiles(gold_bars(spark, data_dir))
    )
