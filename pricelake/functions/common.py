"""Shared column helpers: rounding, time windows, null handling, tie order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` places: sign(x) * whole(|x| * 10^d + 0.5) / 10^d.

    All of it is done in doubles, so it holds at any magnitude; infinity and NaN stay as they are.

    Spark's ``round`` rounds the decimal text of a double, so it disagrees with
    this rule on values like 1.005; one formula keeps every report consistent.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    raised = F.abs(c) * F.lit(scale) + F.lit(0.5)
    return F.nanvl(F.signum(c) * (raised - raised % F.lit(1.0)) / F.lit(scale), c.cast("double"))


def utc_date(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def utc_text(time: str) -> Column:
    """A timestamp column as UTC text to the second, whatever the session's time zone."""
    return F.expr(f"CAST(timestampadd(SECOND, unix_seconds({time}), TIMESTAMP_NTZ '1970-01-01') AS STRING)")


def ts_lit(as_of: datetime) -> Column:
    """A UTC timestamp literal."""
    return F.lit(as_of).cast("timestamp")


def since(as_of: datetime, lookback: str) -> Column:
    """The inclusive lower bound ``as_of - lookback`` as a constant-folded column."""
    return ts_lit(as_of) - F.expr(f"INTERVAL {lookback}")


def recent(df: DataFrame, as_of: datetime, lookback: str, time_col: str = "polled_at",
           league: str | None = None) -> DataFrame:
    """Rows with ``time_col >= as_of - lookback`` (no upper bound), optionally of one league.

    League equality is exact (case and spaces matter). The predicate is a plain
    comparison on the stored column, so Parquet row groups are skipped by it.
    On a stored history partitioned by ``snapshot_date`` (the UTC date of the
    same time column) the date bound is added too, so whole partitions outside
    the lookback are never listed or read.
    """
    bound = since(as_of, lookback)
    out = df.filter(F.col(time_col) >= bound)
    if "snapshot_date" in df.columns and time_col in ("polled_at", "extracted_at"):
        out = out.filter(F.col("snapshot_date") >= utc_date(bound))
    if league is not None:
        out = out.filter(F.col("league") == F.lit(league))
    return out


def zero_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def false_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL instead of failing when the divisor is zero."""
    return F.try_divide(num, den)


def newest_first(*extra: str) -> list[Column]:
    """Tie order used across reports: later poll, then larger payload id, then larger line position."""
    cols = [F.col("polled_at").desc(), F.col("payload_id").desc(), F.col("line_pos").desc()]
    return cols + [F.col(c).desc() for c in extra]


def newest_key() -> Column:
    """Struct that orders lines newest first when maximised (for max_by)."""
    return F.struct("polled_at", "payload_id", "line_pos")


def text_or_null(col: Column) -> Column:
    """NULL for an empty string, else the value."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)
