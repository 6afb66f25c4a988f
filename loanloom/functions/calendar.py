"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""


def period_start(timestamp: str, period: str) -> str:
    """Truncate a timestamp to the first day of its 'month', 'quarter' or 'year'."""
    return f"trunc(cast({timestamp} AS date), '{period}')"


def month_number(timestamp: str) -> str:
    """Return the number of months since January of year 0, so that differences ignore the day."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def month_of_number(month_index: str) -> str:
    """Convert a ``month_number`` to the first day of that month."""
    return f"make_date(int({month_index} DIV 12), {month_index} % 12 + 1, 1)"


def is_later(timestamp: str, other: str) -> str:
    """Check whether ``timestamp`` is strictly after ``other``, with nulls ordered first. Never returns null."""
    return f"coalesce({timestamp} > {other}, {timestamp} IS NOT NULL)"


def whole_seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in seconds, rounded toward negative infinity."""
    return f"bigint(floor(cast({end} - {start} AS decimal(20, 6))))"
