"""Partition pruning for the Gold bars, based on slot names without reading any data.

A slot is a partition within one date. It holds either all bulk-loaded bars or those built for one hour.
"""

from collections.abc import Collection
from datetime import datetime

from tapelens.config import as_utc
from tapelens.sources.lake import LOADED_SLOT
from tapelens.sources.table import Partition

# A date, formatted as in partition folder names, and an hour of that day.
DateHour = tuple[str, int]


def slots_from(slots: Collection[Partition], start: datetime) -> set[Partition]:
    """Return the slots that may contain bars at or after ``start``."""
    return {slot for slot in slots if _last_hour(slot) >= _to_date_hour(start)}


def slots_inside(
    slots: Collection[Partition], start: datetime, end: datetime
) -> set[Partition]:
    """Return the slots that lie strictly between the hours of ``start`` and ``end``."""
    start_hour = _to_date_hour(start)
    end_hour = _to_date_hour(end)
    return {
        slot
        for slot in slots
        if start_hour < _first_hour(slot) and _last_hour(slot) < end_hour
    }


def slots_before(
    slots: Collection[Partition], other_slots: Collection[Partition]
) -> set[Partition]:
    """Return the slots that end before the earliest of ``other_slots``, or all if that is empty."""
    earliest_hour = min(map(_first_hour, other_slots), default=None)
    return {
        slot
        for slot in slots
        if earliest_hour is None or _last_hour(slot) < earliest_hour
    }


def slots_for_hours(
    slots: Collection[Partition], hour_partitions: Collection[Partition]
) -> set[Partition]:
    """Return the slots of any date that may contain bars for a score table's ``hour_partitions``."""
    slot_names = {LOADED_SLOT, *(hour for [hour] in hour_partitions)}
    return {(day, name) for day, name in slots if name in slot_names}


def _to_date_hour(timestamp: datetime) -> DateHour:
    timestamp = as_utc(timestamp)
    return str(timestamp.date()), timestamp.hour


def _first_hour(slot: Partition) -> DateHour:
    day, name = slot
    return day, 0 if name == LOADED_SLOT else int(name)


def _last_hour(slot: Partition) -> DateHour:
    day, name = slot
    return day, 23 if name == LOADED_SLOT else int(name)
