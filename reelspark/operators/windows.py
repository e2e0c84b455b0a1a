"""Event time and windows: timestamps from data, tumbling windows, the global window,
reified values and per-row window reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions import times


def stamp_processing_time(df: DataFrame, out: str = "event_time") -> DataFrame:
    """Stamp every row with the wall-clock time of the query (one value per query)."""
    return df.withColumn(out, F.current_timestamp())


def with_timestamps(df: DataFrame, time_expr: Column, out: str = "event_time") -> DataFrame:
    """Take event time from any timestamp expression of the row's own fields."""
    return df.withColumn(out, time_expr)


def timestamp_from_offset(base: str | Column, offset_millis: Column) -> Column:
    """A base timestamp plus an offset in milliseconds, exact to the microsecond."""
    b = F.col(base) if isinstance(base, str) else base
    return F.timestamp_micros(F.unix_micros(b) + offset_millis * F.lit(1000))


def fixed_windows(df: DataFrame, time_col: str, seconds: int, out: str = "window") -> DataFrame:
    """Assign each row to its tumbling window of ``seconds``; rows with a null time are dropped."""
    return df.where(F.col(time_col).isNotNull()).withColumn(out, times.tumbling_window(F.col(time_col), seconds))


def assign_windows(df: DataFrame, time_col: str, seconds: int, out: str = "window") -> DataFrame:
    """Like ``fixed_windows`` but keeps rows with a null time, with a null window."""
    return df.withColumn(out, times.tumbling_window(F.col(time_col), seconds))


def global_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Return rows to the single window covering all time: later aggregates span all time."""
    return df.drop(window_col)


def reify(df: DataFrame, value_cols: list[str], time_col: str, window_col: str = "window",
          out: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Pack each row's value fields, event time and window into one struct column."""
    packed = F.struct(*[F.col(c) for c in value_cols], F.col(time_col).alias("event_time"),
                      F.struct(F.col(window_col).getField("start").alias("start"),
                               F.col(window_col).getField("end").alias("end")).alias("window"))
    return df.select(*(keep or []), packed.alias(out))


def window_report(df: DataFrame, text_col: str, time_col: str, window_col: str = "window") -> DataFrame:
    """Add the event time in several forms, the window bounds and a multi-line report.

    Columns: event_micros, event_text, window_start, window_end, window_max and report;
    the report joins with LF the text (empty if null), event_micros, event_text and the
    window's start, end and max in RFC 3339 form.
    """
    w = F.col(window_col)
    out = (df.withColumn("event_micros", F.unix_micros(F.col(time_col)))
             .withColumn("event_text", times.rfc3339(F.col(time_col)))
             .withColumn("window_start", w.getField("start"))
             .withColumn("window_end", w.getField("end"))
             .withColumn("window_max", times.window_max(w)))
    report = F.concat_ws("\n", F.coalesce(F.col(text_col), F.lit("")), F.col("event_micros").cast("string"),
                         F.col("event_text"), times.rfc3339("window_start"), times.rfc3339("window_end"),
                         times.rfc3339("window_max"))
    return out.withColumn("report", report)
