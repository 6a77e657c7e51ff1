"""Column expressions used by staging, the marts and the quality checks.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schema import NO_ITEM, NO_SESSION, UNKNOWN, VALID_EVENTS

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_day_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    micros = F.unix_date(_col(day)).cast("long") * F.lit(_MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Truncate an instant down to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept as the fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def trim_spaces(c: Column | str) -> Column:
    """Strip ASCII spaces only; tabs and no-break spaces stay, as in SQL ``trim``."""
    return F.trim(_col(c))


def clean_session_id(c: Column | str = "session_id") -> Column:
    """Trimmed session id; blank becomes null; case is kept."""
    return F.nullif(trim_spaces(c), F.lit(""))


def normalize_event_name(c: Column | str = "event_name") -> Column:
    """Trimmed, lower-cased event name; a blank name stays ''."""
    return F.lower(trim_spaces(c))


def null_negative_price(c: Column | str = "price") -> Column:
    """Negative prices become null; zero is kept."""
    return F.when(_col(c) >= 0, _col(c))


def clean_dimension(c: Column | str) -> Column:
    """Trimmed, lower-cased dimension value; null or blank becomes 'unknown'."""
    return F.coalesce(F.nullif(F.lower(trim_spaces(c)), F.lit("")), F.lit(UNKNOWN))


def session_key(c: Column | str = "session_id") -> Column:
    """Session part of the event key: a missing session reads as 'no_session'."""
    return F.coalesce(_col(c), F.lit(NO_SESSION))


def item_key(c: Column | str = "item_id") -> Column:
    """Item part of the event key: a missing item reads as -1."""
    return F.coalesce(_col(c), F.lit(NO_ITEM).cast("long"))


def is_invalid_name(c: Column | str = "event_name", valid: Iterable[str] = VALID_EVENTS) -> Column:
    """True when a non-null name is not one of the valid event names."""
    return ~_col(c).isin(list(valid))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Exact quotient rounded half-up to six places; 0 unless the divisor is positive."""
    n = _col(num).cast("decimal(20,0)")
    d = _col(den).cast("decimal(20,0)")
    return F.when(_col(den) > 0, n / d).otherwise(F.lit(0)).cast("decimal(10,6)")


def quality_gate(*fail_conditions: Column) -> Column:
    """False if any failure condition holds, else true; never null."""
    gate = F.lit(True)
    for cond in reversed(fail_conditions):
        gate = F.when(F.coalesce(cond, F.lit(False)), F.lit(False)).otherwise(gate)
    return gate


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (nulls count as false)."""
    return F.count(F.when(cond, F.lit(1)))
