"""Dashboard datasets and operator checks over the stored tables.

These read the small daily tables or the snapshot history, whose sizes follow
the calendar and the run cadence rather than the event volume; the only
inputs that grow with the log are the counts in ``layer_row_counts`` and the
drill-down, which aggregate before anything is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.plans.quality import daily_counters
from shoplens.schema import FUNNEL_STEPS, KPI_COLUMNS, UNKNOWN


def latest_day_kpis(metrics: DataFrame) -> DataFrame:
    """The five KPIs of the greatest ``dt``; no rows when the table is empty."""
    return metrics.orderBy(F.col("dt").desc()).limit(1).select("dt", *KPI_COLUMNS)


def kpi_trend(metrics: DataFrame) -> DataFrame:
    """KPIs in long form: one ``(dt, metric, value)`` row per day and metric, exact as decimal(20,6)."""
    cast = metrics.select("dt", *[F.col(c).cast("decimal(20,6)").alias(c) for c in KPI_COLUMNS])
    return cast.unpivot("dt", list(KPI_COLUMNS), "metric", "value")


def funnel_steps(funnel: DataFrame) -> DataFrame:
    """Funnel in long form: ``(dt, step_no, step, users)``, four rows per day."""
    steps = F.array(*[
        F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("step"), F.col(col).alias("users"))
        for no, name, col in FUNNEL_STEPS
    ])
    return funnel.select("dt", F.inline(steps))


#: Staged columns by which defects are broken down.
DRILL_DIMENSIONS = ("event_name", "platform", "region", "source")
DQ_CHECKS = (
    "invalid_event_name",
    "purchase_without_price",
    "negative_price",
    "unknown_platform",
    "unknown_region",
    "unknown_source",
)


def dq_error_trend(dq: DataFrame) -> DataFrame:
    """Defect counters in long form: ``(dt, check, cnt)``, six rows per day, zeros included."""
    renamed = dq.select("dt", *[F.col(f"{c}_cnt").alias(c) for c in DQ_CHECKS])
    return renamed.unpivot("dt", list(DQ_CHECKS), "check", "cnt")


def last_written_snapshot(history: DataFrame) -> DataFrame:
    """The stored snapshot with the greatest check_ts, ties to the greatest written_at."""
    return history.orderBy(F.col("check_ts").desc(), F.col("written_at").desc()).limit(1)


def dq_status_cards(dq: DataFrame, history: DataFrame) -> DataFrame:
    """Latest day's counters beside the latest stored snapshot; one row, a missing part is null."""
    day = dq.orderBy(F.col("dt").desc()).limit(1).select(
        "dt", *[f"{c}_cnt" for c in DQ_CHECKS], "day_pass")
    snap = last_written_snapshot(history).select("check_ts", "events_last_10m", "overall_pass")
    anchor = dq.sparkSession.range(1).select(F.lit(1).alias("_one"))
    one = F.lit(True)
    return (anchor.join(day, one, "left").join(snap, one, "left").drop("_one"))


def refresh_lag(raw: DataFrame, metrics: DataFrame) -> DataFrame:
    """Newest load time in the log, newest mart day, and the gap between them in whole days."""
    newest = raw.agg(F.max("ingested_at").alias("newest_ingested_at"))
    newest_dt = metrics.agg(F.max("dt").alias("newest_dt"))
    both = newest.crossJoin(newest_dt)
    lag = F.datediff(F.col("newest_dt_utc"), F.col("newest_dt"))
    return both.withColumn("newest_dt_utc", C.utc_date("newest_ingested_at")).select(
        "newest_ingested_at", "newest_dt", lag.cast("int").alias("lag_days"))


def dq_drilldown(staged: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` sources among staged rows with an unknown platform, ties by source ascending."""
    counts = staged.where(F.col("platform") == UNKNOWN).groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("source").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("source").asc()))
    return top.select(rank.cast("int").alias("rank"), "source", "rows")


def defect_drilldown(staged: DataFrame, k: int = 10) -> DataFrame:
    """For every defect and dimension, the ``k`` values with most failing events; ties by value ascending.

    One pass counts events and defects for each combination of values, of
    which there are few; everything else is computed from those counts.
    """
    total, *counters = daily_counters()
    combined = staged.groupBy(*DRILL_DIMENSIONS).agg(total, *counters)
    one_each = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRILL_DIMENSIONS])
    names = [f"{c}_cnt" for c in DQ_CHECKS]
    by_value = (combined.select(F.explode(one_each).alias("of"), "rows_total", *names).groupBy("of.dimension", "of.value")
                .agg(F.sum("rows_total").alias("total_rows"), *[F.sum(n).alias(c) for n, c in zip(names, DQ_CHECKS, strict=True)]))
    failing = by_value.unpivot(["dimension", "value", "total_rows"], list(DQ_CHECKS), "check", "failing_rows").where("failing_rows > 0")
    most = Window.partitionBy("check", "dimension").orderBy(F.col("failing_rows").desc(), "value")
    ranked = failing.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
    return ranked.select("check", "dimension", "rank", "value", "failing_rows", "total_rows")


def latest_snapshots(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest stored snapshots as stored, replays included."""
    return history.orderBy(F.col("check_ts").desc(), F.col("written_at").desc()).limit(n)


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """``(layer, row_count)`` for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_store_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Classify every day of the stored KPI table against a fresh recomputation."""
    s = stored.select("dt", *[F.col(c).alias(f"s_{c}") for c in KPI_COLUMNS])
    f = fresh.select("dt", *[F.col(c).alias(f"f_{c}") for c in KPI_COLUMNS])
    j = s.join(f, "dt", "full")
    same = F.lit(True)
    for c in KPI_COLUMNS:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
    status = (F.when(F.col("f_dau").isNull(), "only_stored")
              .when(F.col("s_dau").isNull(), "only_log")
              .when(same, "same").otherwise("changed"))
    return j.select(
        "dt", status.alias("status"),
        F.col("s_orders").alias("stored_orders"), F.col("f_orders").alias("log_orders"),
        F.col("s_revenue").alias("stored_revenue"), F.col("f_revenue").alias("log_revenue"),
    )


LATEST_SNAPSHOTS_SQL = """
SELECT * FROM status_history ORDER BY check_ts DESC, written_at DESC LIMIT 5"""
