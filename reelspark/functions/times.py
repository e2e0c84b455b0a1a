"""Time expressions: event-time windows and text forms of timestamps (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a UTC timestamp with microseconds, e.g. 2026-01-05T10:12:00.574826Z.
RFC3339_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rfc3339(ts: str | Column) -> Column:
    """RFC 3339 text of a timestamp in UTC with six fractional digits, whatever the
    session time zone: the instant becomes a UTC wall-clock time before formatting."""
    utc_wall = F.timestamp_micros(F.unix_micros(_col(ts))).cast("timestamp_ntz")
    session_zone = F.current_timezone()
    return F.date_format(F.convert_timezone(session_zone, F.lit("UTC"), utc_wall), RFC3339_MICROS)


def fixed_window(ts: str | Column, seconds: int) -> Column:
    """The tumbling window [start, end) of ``seconds`` containing ``ts``, aligned to the epoch.

    This is Spark's ``window()``, so streaming aggregations recognise it as an
    event-time window and can drop state behind the watermark. Spark leaves out rows
    whose time is null wherever this column is used; batch jobs that must keep them use
    ``tumbling_window``.
    """
    return F.window(_col(ts), f"{int(seconds)} seconds")


def tumbling_window(ts: str | Column, seconds: int) -> Column:
    """The tumbling window [start, end) of ``seconds`` containing ``ts``, for batch jobs.

    Plain arithmetic on microseconds since the epoch: equal to ``fixed_window`` for every
    non-null time, but a null time gives a null window instead of dropping the row.
    """
    width = int(seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    start = micros - F.pmod(micros, F.lit(width))
    return F.when(micros.isNotNull(), F.struct(
        F.timestamp_micros(start).alias("start"),
        F.timestamp_micros(start + F.lit(width)).alias("end"),
    ))


def utc_date(ts: str | Column) -> Column:
    """The date of a timestamp in UTC, whatever the session time zone."""
    day = 86_400_000_000
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / F.lit(day)).cast("int"))


def window_max(window: str | Column) -> Column:
    """The greatest timestamp inside a window: its end minus one microsecond."""
    return F.timestamp_micros(F.unix_micros(_col(window).getField("end")) - F.lit(1))


def cue_offset_millis(cue: str | Column) -> Column:
    """Milliseconds of an ``HH:MM:SS,mmm`` cue; null unless the cue is exactly valid.

    Valid: two, two, two and three ASCII digits, minutes and seconds below 60.
    """
    c = _col(cue)
    valid = c.rlike("\\A[0-9]{2}:[0-5][0-9]:[0-5][0-9],[0-9]{3}\\z")
    millis = (
        F.substring(c, 1, 2).cast("long") * 3_600_000
        + F.substring(c, 4, 2).cast("long") * 60_000
        + F.substring(c, 7, 2).cast("long") * 1_000
        + F.substring(c, 10, 3).cast("long")
    )
    return F.when(valid, millis)
