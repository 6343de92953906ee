"""Trailing day windows.

A run covers the ``days`` calendar days that END on ``end_date``, both ends
included: end 2022-12-12 with 30 days covers 2022-11-13 .. 2022-12-12.
"""

from __future__ import annotations

import datetime as dt


def as_date(value) -> dt.date:
    """Accept a date, a datetime, ``yyyy-mm-dd`` or ``ddmmyyyy`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%d%m%Y").date()
    return dt.date.fromisoformat(text)


def trailing_window(end_date, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the window; fewer than one day is an error."""
    if days is None or int(days) != days or int(days) < 1:
        raise ValueError(f"a window needs at least one day, got {days!r}")
    end = as_date(end_date)
    return end - dt.timedelta(days=int(days) - 1), end
