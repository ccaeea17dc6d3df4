"""Resolve the service's relative date literals to date ranges."""

from __future__ import annotations

import datetime as dt
import re

_UNIT = "(?:DAY|WEEK|MONTH|QUARTER|YEAR)"
RELATIVE_DATE = (
    r"(?:TODAY|YESTERDAY|TOMORROW|(?:LAST|THIS|NEXT)_(?:WEEK|MONTH|QUARTER|YEAR)"
    rf"|(?:LAST|NEXT)_90_DAYS|(?:(?:LAST|NEXT)_N_{_UNIT}S|N_{_UNIT}S_AGO)\s*:\s*\d+)\b"
)

_SYNONYMS = {
    "TODAY": "N_DAYS_AGO:0",
    "YESTERDAY": "N_DAYS_AGO:1",
    "TOMORROW": "NEXT_N_DAYS:1",
}
_MONTHS_PER_UNIT = {"MONTH": 1, "QUARTER": 3, "YEAR": 12}


def span(literal: str, today: dt.date) -> tuple[dt.date, dt.date]:
    """Return the half-open range ``[start, end)`` for a ``RELATIVE_DATE``. Weeks start on Monday.

    ``LAST_N_DAYS`` includes today; ``LAST`` ranges of longer units exclude the current period.
    """
    literal = _SYNONYMS.get(literal.upper(), literal.upper())
    unit = re.search(_UNIT, literal).group()
    count = int(re.sub(r"\D", "", literal) or 1)
    start_offset, end_offset = {
        "LAST": (-count, int(unit == "DAY")),
        "THIS": (0, 1),
        "NEXT": (1, count + 1),
        "N": (-count, 1 - count),
    }[literal.partition("_")[0]]
    return _start(unit, start_offset, today), _start(unit, end_offset, today)


def _start(unit: str, offset: int, today: dt.date) -> dt.date:
    """Return the first day of the period ``offset`` units after the current one."""
    if unit == "DAY":
        return today + dt.timedelta(days=offset)
    if unit == "WEEK":
        return today + dt.timedelta(weeks=offset, days=-today.weekday())
    current_period = (today.year * 12 + today.month - 1) // _MONTHS_PER_UNIT[unit]
    year, month = divmod((current_period + offset) * _MONTHS_PER_UNIT[unit], 12)
    return dt.date(year, month + 1, 1)
