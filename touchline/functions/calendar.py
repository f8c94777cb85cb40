"""Date and timestamp SQL expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

MICROS_PER_HOUR = 3_600_000_000


def era(date: str) -> str:
    """Return the decade label of a date, such as '1990s', or null for a null date."""
    return f"concat(string(year({date}) div 10 * 10), 's')"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_HOUR}L))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    epoch_hours = f"unix_micros({utc_hour(timestamp)}) div {MICROS_PER_HOUR}L"
    return f"date_from_unix_date(int(floor({epoch_hours} / 24)))"


def instant(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal in UTC."""
    return f"TIMESTAMP '{dt.astimezone(UTC).isoformat()}'"
