"""Data-quality tables: daily defect counters and the health snapshot.

Both read staged events, so they never see dropped or duplicate rows, and
the negative-price counter is always 0 there (staging nulls such prices);
the raw-layer audits report the true counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.plans.staging import trailing_days
from shoplens.schema import DEFAULT_DAYS, DEFAULT_FRESHNESS_MINUTES, UNKNOWN


def invalid_name() -> Column:
    return C.is_invalid_name("event_name")


def purchase_without_price() -> Column:
    return (F.col("event_name") == "purchase") & F.col("price").isNull()


def negative_price() -> Column:
    return F.col("price") < 0


def defect_counters() -> list[Column]:
    """The three defect counters shared by the daily table and the snapshot."""
    return [
        C.count_where(invalid_name()).alias("invalid_event_name_cnt"),
        C.count_where(purchase_without_price()).alias("purchase_without_price_cnt"),
        C.count_where(negative_price()).alias("negative_price_cnt"),
    ]


def daily_counters() -> list[Column]:
    """Number of rows, then the counters of the daily quality table."""
    unknown = [C.count_where(F.col(d) == UNKNOWN).alias(f"unknown_{d}_cnt") for d in ("platform", "region", "source")]
    return [F.count(F.lit(1)).alias("rows_total"), *defect_counters(), *unknown]


def dq_daily(staged: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Defect counters per day in the window with the day's verdict, ascending by day."""
    rows = trailing_days(staged, as_of, days)
    agg = rows.groupBy(F.col("event_date").alias("dt")).agg(*daily_counters())
    day_pass = C.quality_gate(F.col("invalid_event_name_cnt") > 0, F.col("negative_price_cnt") > 0)
    return agg.select("*", day_pass.alias("day_pass"),
                      F.lit(as_of).cast("timestamp").alias("updated_at")).orderBy("dt")


def snapshot_verdict() -> Column:
    """Overall verdict: fresh events exist, and no invalid names or negative prices."""
    return C.quality_gate(
        F.col("events_last_10m") == 0,
        F.col("invalid_event_name_cnt") > 0,
        F.col("negative_price_cnt") > 0,
    )


def status_snapshot(staged: DataFrame, as_of, freshness_minutes: int = DEFAULT_FRESHNESS_MINUTES) -> DataFrame:
    """One health row: freshness of the last minutes plus all-history defect counts.

    A single global aggregate replaces four scalar subqueries, so the staged
    rows are scanned once; on empty input it is one row of zeros and false.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(mins=F.lit(freshness_minutes))
    agg = staged.agg(
        C.count_where(F.col("event_time") >= cutoff).alias("events_last_10m"),
        *defect_counters(),
    )
    return agg.select(
        F.lit(as_of).cast("timestamp").alias("check_ts"),
        "events_last_10m",
        "invalid_event_name_cnt",
        "purchase_without_price_cnt",
        "negative_price_cnt",
        snapshot_verdict().alias("overall_pass"),
    )
