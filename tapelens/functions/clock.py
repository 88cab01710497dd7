"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from tapelens.config import as_utc

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def timestamp_literal(dt: datetime) -> str:
    """Build a timestamp literal. Comparisons with it are pushed down to the Parquet scan."""
    return f"TIMESTAMP '{as_utc(dt).isoformat()}'"


def epoch_micros(dt: datetime) -> int:
    return (as_utc(dt) - EPOCH) // timedelta(microseconds=1)


def format_epoch_day(day: int) -> str:
    """Format an epoch day as Spark does. A UTC offset can push a quote outside years 1-9999."""
    epoch = EPOCH.date()
    if day < (date.min - epoch).days:
        return "0000-12-31"
    return (
        "+10000-01-01" if day > (date.max - epoch).days else str(epoch + timedelta(day))
    )


def start_of_day(day: date) -> str:
    """Build a timestamp literal for midnight UTC on the given date."""
    return timestamp_literal(datetime.combine(day, time(), UTC))


def is_same_day(timestamp: str, dt: datetime) -> str:
    """Match timestamps on the UTC date of ``dt``, using a range to allow predicate pushdown."""
    day = as_utc(dt).date()
    return f"({timestamp} >= {start_of_day(day)} AND {timestamp} < {start_of_day(day + timedelta(1))})"


def floor_timestamp(timestamp: str, interval_seconds: int) -> str:
    """Truncate a timestamp to the minute, hour or day given by ``interval_seconds``."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {interval_seconds}))"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * 1000000L)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def second_of_day(timestamp: str) -> str:
    return f"pmod(unix_seconds({timestamp}), {DAY})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {DAY}) AS INT))"


def utc_hour(timestamp: str) -> str:
    return f"CAST({second_of_day(timestamp)} DIV {HOUR} AS SMALLINT)"


def utc_minute(timestamp: str) -> str:
    return f"CAST(pmod(unix_seconds({timestamp}), {HOUR}) DIV {MINUTE} AS SMALLINT)"


def format_utc(timestamp: str) -> str:
    """Text like ``2025-03-13 16:05:00``."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return (
        f"CAST(timestampadd(MICROSECOND, unix_micros({timestamp}), {epoch}) AS STRING)"
    )


def format_iso(timestamp: str, separator: str = "T") -> str:
    """Format as ISO 8601, e.g. ``2025-03-13T16:04:05.120000+00:00``, omitting a zero fraction."""
    micros = f"pmod(unix_micros({timestamp}), 1000000)"
    return f"""concat(
        replace(left({format_utc(timestamp)}, 19), ' ', '{separator}'),
        IF({micros} = 0, '', concat('.', lpad(CAST({micros} AS STRING), 6, '0'))),
        '+00:00')"""


def parse_iso(text: str) -> str:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]``, returning null if invalid.

    Timestamps without an offset are treated as UTC. Spark's cast also accepts date-only strings,
    zone names and padding, so the format is validated first; the cast then rejects invalid times.
    """
    local_timestamp = (
        f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS TIMESTAMP)"
    )
    offset_seconds = (
        f"int(substr({text}, -5, 2)) * {HOUR} + int(substr({text}, -2)) * {MINUTE}"
    )
    utc_adjustment = f"IF(substr({text}, -6, 1) = '+', -1, 1) * ({offset_seconds})"
    utc_text = f"concat(trim(TRAILING 'Z' FROM replace({text}, '+00:00')), 'Z')"
    return f"""CASE WHEN {text} RLIKE r'{ISO_TIMESTAMP_PATTERN}' THEN IF(
        endswith({text}, '+00:00') OR substr({text}, -6, 1) NOT IN ('+', '-'),
        try_cast({utc_text} AS TIMESTAMP),
        {add_seconds(local_timestamp, utc_adjustment)})
    END"""
