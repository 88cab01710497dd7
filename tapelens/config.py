"""Settings shared by the jobs."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

# Timestamp of the input snapshot. For reproducibility, jobs take "now" as a parameter and never
# read the system clock; the named queries default to this value.
SNAPSHOT_TIME = datetime(2025, 3, 13, 17, 0, tzinfo=UTC)

# End time of the snapshot's quote topic, which extends past the end of its stored tables.
TOPIC_END_TIME = datetime(2025, 3, 14, 14, 30, tzinfo=UTC)

# Default sector for symbols that are not on the watchlist.
UNKNOWN_SECTOR = "Unknown"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


@dataclass(frozen=True)
class DetectionConfig:
    """Thresholds and time windows for anomaly detection.

    Attributes:
        now: Reference time for the lookback and baseline windows.
        volume_threshold: Z-score above which a bar is flagged as a volume spike.
        price_threshold: Five-bar percent change above which a bar is flagged as a price move.
        lookback: Length of the window in which bars are scored.
        baseline_days: Number of days before today included in the volume baseline.
    """

    now: datetime = SNAPSHOT_TIME
    volume_threshold: float = 2.5
    price_threshold: float = 2.0
    lookback: timedelta = timedelta(hours=48)
    baseline_days: int = 20

    def __post_init__(self) -> None:
        if not (self.volume_threshold >= 0 and self.price_threshold >= 0):
            raise ValueError("thresholds must be numbers of at least 0")

    @property
    def tested_from(self) -> datetime:
        return as_utc(self.now) - self.lookback

    @property
    def baseline_from(self) -> date:
        return as_utc(self.now).date() - timedelta(days=self.baseline_days)


@dataclass(frozen=True)
class StepLimits:
    """Minimum and maximum number of tool calls per investigation."""

    min_steps: int = 2
    max_steps: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.min_steps <= self.max_steps or self.max_steps < 1:
            raise ValueError(
                "step limits need 0 <= min_steps <= max_steps and max_steps >= 1"
            )


DEFAULT_RULES = DetectionConfig()
DEFAULT_LIMITS = StepLimits()
