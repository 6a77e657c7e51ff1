"""Daily KPI and funnel tables over the trailing reporting window.

Both are rebuilt whole on each run.  The time span of the log is fixed while
its volume grows, so a day holds ever more rows: every aggregate here is
written so that map tasks pre-aggregate before the shuffle (partial counts,
and per ``(dt, user)`` flags for the funnel), and no single task ever holds a
whole day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.plans.staging import trailing_days
from shoplens.schema import DEFAULT_DAYS, FUNNEL_STEPS


def daily_kpis(staged: DataFrame) -> DataFrame:
    """dt, dau, sessions, orders, revenue, conversion_rate for every date present."""
    is_purchase = F.col("event_name") == "purchase"
    agg = staged.groupBy(F.col("event_date").alias("dt")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_distinct("session_id").alias("sessions"),
        C.count_where(is_purchase).alias("orders"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("price"))), F.lit(0)).cast("decimal(14,2)").alias("revenue"),
    )
    return agg.withColumn("conversion_rate", C.safe_ratio("orders", "sessions"))


def daily_metrics(staged: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """The daily metrics table: KPIs per day in the window, stamped with ``as_of``."""
    kpis = daily_kpis(trailing_days(staged, as_of, days))
    return kpis.select("dt", "dau", "sessions", "orders", "revenue", "conversion_rate",
                       F.lit(as_of).cast("timestamp").alias("updated_at"))


def funnel_daily(staged: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Users per funnel step and the step-to-step ratios, per day in the window.

    Aggregates in two levels, ``(dt, user)`` then ``dt``, instead of four
    distinct counts, which Spark would plan as an ``Expand`` that copies each
    row four times.
    """
    rows = trailing_days(staged, as_of, days)
    flags = {col: F.max(F.when(F.col("event_name") == name, 1).otherwise(0)).alias(col)
             for _, name, col in FUNNEL_STEPS}
    per_user = rows.groupBy(F.col("event_date").alias("dt"), "user_id").agg(*flags.values())
    per_day = per_user.groupBy("dt").agg(*[F.sum(col).cast("long").alias(col) for col in flags])
    return per_day.select(
        "dt",
        *flags,
        C.safe_ratio("users_click", "users_view").alias("view_to_click"),
        C.safe_ratio("users_cart", "users_click").alias("click_to_cart"),
        C.safe_ratio("users_purchase", "users_cart").alias("cart_to_purchase"),
        F.lit(as_of).cast("timestamp").alias("updated_at"),
    )
