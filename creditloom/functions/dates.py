"""Helpers for timezone-naive dates and timestamps, and the SQL-style formats of database reports.

Timestamps are `timestamp_ntz`. This module avoids Spark's `date_format`, `date_trunc` and
`timestamp_diff` because they convert such values through the session time zone, shifting those
that fall in a daylight-saving gap.
"""

from __future__ import annotations

import re
from datetime import datetime
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName, as_column

# Date formats used by the source databases.
DATE_FORMATS = ("YYYYMMDD", "YYYY-MM-DD", "YYYY/MM/DD")

# 1-based start position and length of each format token in "2024-02-10 13:04:05".
_FIELD_POSITIONS = {
    "YYYY": (1, 4),
    "MM": (6, 2),
    "DD": (9, 2),
    "HH24": (12, 2),
    "MI": (15, 2),
    "SS": (18, 2),
}
_DAY_FIELDS = ("YYYY", "MM", "DD")
_FIELD_PATTERNS = {
    **dict.fromkeys(_FIELD_POSITIONS, "([0-9]{2})"),
    "YYYY": "(?!0000)([0-9]{4})",
}

# DDD and SSSS are tokens with other meanings, so they must not match as repeats of DD and SS.
_FORMAT_TOKEN_PATTERN = re.compile(r"YYYY|MM|DD(?!D)|HH24|MI|SS(?!S)|[-/:.,; ]")


def _tokenize_format(fmt: str) -> list[str]:
    tokens = _FORMAT_TOKEN_PATTERN.findall(fmt)
    if not tokens or "".join(tokens) != fmt:
        raise ValueError(
            f"mask {fmt!r} may hold only {', '.join(_FIELD_POSITIONS)} and punctuation"
        )
    return tokens


def format_date(timestamp: ColumnOrName, fmt: str) -> Column:
    """Format a date or timestamp using a SQL-style format such as `YYYY-MM-DD HH24:MI:SS`.

    Fields are zero-padded and finer units are truncated. An unknown token raises ValueError.
    """
    iso = as_column(timestamp).cast("timestamp_ntz").cast("string")
    parts = [
        iso.substr(*_FIELD_POSITIONS[t]) if t in _FIELD_POSITIONS else F.lit(t)
        for t in _tokenize_format(fmt)
    ]
    return F.concat(*parts)


def parse_date(text: ColumnOrName, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format; return null if none match or it is invalid.

    A single regex normalizes all formats to YYYY-MM-DD, so each value is scanned once.
    """
    patterns = []
    group_refs = dict.fromkeys(_FIELD_POSITIONS, "")
    group_counter = count(1)
    for fmt in formats:
        tokens = _tokenize_format(fmt)
        if any(tokens.count(field) != 1 for field in _DAY_FIELDS):
            raise ValueError(
                f"mask {fmt!r} must hold YYYY, MM and DD once each to name a day"
            )
        patterns.append(
            "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)
        )
        for field in filter(_FIELD_POSITIONS.get, tokens):
            group_refs[field] += f"${next(group_counter)}"
    iso = "-".join(group_refs[field] for field in _DAY_FIELDS)
    return F.regexp_replace(
        text, rf"(?s)\A(?:{'|'.join(patterns)}|.*)\z", iso
    ).try_cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime, without time zone conversion."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            "business times are local wall-clock times and carry no time zone"
        )
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of the month."""
    return F.trunc(date_col, "month")


def hour_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def elapsed(start: ColumnOrName, end: ColumnOrName, per_second: int = 1) -> Column:
    """Return the time from `start` to `end` in units of `1 / per_second` seconds, rounded down."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return F.floor(seconds if per_second == 1 else seconds * per_second).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01, without time zone conversion."""
    return elapsed(
        timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp, per_second=1_000_000
    )
