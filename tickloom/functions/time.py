"""Bar-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a 'T', optional fraction, and 'Z' or a +hh:mm / -hh:mm offset.
ISO_BAR_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_bar_time(text: Column | str) -> Column:
    """Parse a bar's ISO-8601 start time to a timestamp; anything else is NULL.

    Spark's own cast is lenient (it trims spaces and accepts a blank between
    date and time), so the text is first gated by the strict pattern.  Invalid
    calendar dates such as February 30 also give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_BAR_TIME), c.try_cast("timestamp"))


def iso_utc_text_from_millis(ms: Column) -> Column:
    """Render epoch milliseconds as UTC ISO text 'YYYY-MM-DDTHH:MM:SS+00:00', with a
    '.ffffff' fraction only when the milliseconds are non-zero.

    Built from integer arithmetic, so the text never depends on the session
    time zone."""
    secs = F.floor(ms / F.lit(1000))
    millis = (ms - secs * 1000).cast("int")
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int")).cast("string")
    sod = (secs - F.floor(secs / F.lit(86400)) * 86400).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(sod / 3600)), two(F.floor((sod % 3600) / 60)), two(sod % 60))
    frac = F.when(millis == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad((millis * 1000).cast("string"), 6, "0"))
    )
    return F.concat(day, F.lit("T"), clock, frac, F.lit("+00:00"))


def wall_clock(ts: Column, zone: str, session_zone: str) -> Column:
    """The wall-clock time of ``ts`` in ``zone`` (a region such as
    'America/New_York' or a fixed offset such as '-04:00'), as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))
