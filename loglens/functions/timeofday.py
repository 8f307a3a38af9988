"""Time-of-day arithmetic on ``long`` milliseconds since midnight.

Times are kept as integers rather than Spark timestamps: the log lines carry no date, integer
arithmetic does not depend on the session time zone, and bucket keys stay cheap to hash.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
NOON_MS = 12 * HOUR_MS

_TIME_RE = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{3})")


def parse_time_of_day(text: str | None) -> int | None:
    """Parse a parameter such as ``'13:00:00.250'`` into milliseconds; None when not valid.

    The same rule as the column expression: exactly ``HH:mm:ss.SSS`` on a 24-hour clock.
    """
    if text is None:
        return None
    m = _TIME_RE.fullmatch(text)
    if m is None or not text.isascii():
        return None
    h, mi, s, ms = (int(g) for g in m.groups())
    return h * HOUR_MS + mi * 60_000 + s * 1_000 + ms


def require_time_of_day(text: str, name: str) -> int:
    """Parse a required time parameter or raise ``ValueError`` naming it."""
    value = parse_time_of_day(text)
    if value is None:
        raise ValueError(f"{name}={text!r} is not a valid HH:mm:ss.SSS time of day")
    return value


def fold_noon_ms(ms: int) -> int:
    """A 12-hour lenient clock reads hour 12 as hour 0: fold a parameter the same way."""
    return ms - NOON_MS if NOON_MS <= ms < NOON_MS + HOUR_MS else ms


def fold_noon_col(tod_ms: str | Column = "tod_ms") -> Column:
    """Column version of :func:`fold_noon_ms`; null stays null."""
    t = F.col(tod_ms) if isinstance(tod_ms, str) else tod_ms
    return F.when(
        (t >= F.lit(NOON_MS)) & (t < F.lit(NOON_MS + HOUR_MS)), t - F.lit(NOON_MS)
    ).otherwise(t)


def format_hms(ms: str | Column) -> Column:
    """``HH:mm:ss`` of a millisecond time, milliseconds dropped, hour taken modulo 24.

    Negative values (buckets before midnight) wrap to the previous day's clock.
    """
    m = F.col(ms) if isinstance(ms, str) else ms
    secs = F.floor(F.pmod(m, F.lit(DAY_MS)) / F.lit(1000)).cast("long")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        two(F.floor(secs / F.lit(3600))),
        F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / F.lit(60))),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )


def format_hms_millis(ms: str | Column) -> Column:
    """``HH:mm:ss.SSS`` of a millisecond time of day."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.concat(format_hms(m), F.lit("."), F.lpad(F.pmod(m, F.lit(1000)).cast("string"), 3, "0"))
