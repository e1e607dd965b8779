"""Time conversions used by the forecasts, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Instants representable as text: 0001-01-01T00:00:00Z .. 9999-12-31T23:59:59.999Z, in epoch ms.
MIN_RENDERABLE_MS = -62_135_596_800_000
MAX_RENDERABLE_MS = 253_402_300_799_999


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp times 1000: the fraction is dropped, not rounded."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) * F.lit(1000)


def round_half_up(x: Column | str) -> Column:
    """Round to a whole number with halves going up (towards +infinity)."""
    x = F.col(x) if isinstance(x, str) else x
    return F.floor(x + F.lit(0.5))


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch ms (double) to a timestamp, rounding half up; null outside years 1-9999.

    The range is checked on the double before rounding, so an enormous value
    (a near-zero slope puts the zero crossing far away) never overflows a long.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    inside = (ms >= F.lit(MIN_RENDERABLE_MS - 0.5)) & (ms < F.lit(MAX_RENDERABLE_MS + 0.5))
    return F.when(inside, F.timestamp_millis(round_half_up(ms)))


ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def format_millis(ms: Column | str, pattern: str = ISO_MILLIS) -> Column:
    """Epoch ms rounded half up and rendered with a datetime pattern (ISO 8601 UTC by default).

    Null outside years 1-9999.  Needs the session zone set to UTC (see
    ``fleetops.session``) for the default pattern's ``Z``.
    """
    return F.date_format(millis_to_timestamp(ms), pattern)


def shift_days(ts: Column | str, days: int) -> Column:
    """Add calendar days to a timestamp in the session zone, keeping microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("DAY", F.lit(days), ts)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the (UTC) session zone."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)
