"""Job timestamps. Each job accepts a fixed time for reproducible results, or None to use the system clock."""

from datetime import datetime, timezone


def resolve_utc_now(fixed_time: datetime | None) -> datetime:
    """Return ``fixed_time`` in UTC, defaulting to the current time."""
    return (fixed_time or datetime.now(timezone.utc)).astimezone(timezone.utc)
