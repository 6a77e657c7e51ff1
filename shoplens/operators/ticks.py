"""Health snapshots as past refresh runs would have seen the log.

A run at clock value ``as_of`` sees the log rows with ``ingested_at <=
as_of`` and stages them among themselves.  Because staging keeps the
earliest-ingested row of each key, a key visible at ``as_of`` always shows
its overall winner: the rows a run stages are exactly the staged rows of the
whole log with ``ingested_at <= as_of``.  So the log is staged once.

What a snapshot counts changes only at certain instants, the *marks*: a
defect counts from the load of its row on, and an event is fresh from its load
until ``freshness_minutes`` after its time.  Marks at the same instant are added
up before anything is joined, so a backfill loaded at once is a single row.
Each mark then goes to the first tick that sees it, and running sums over the
ticks give the counts.

To find that tick, time is cut into as many bins as there are ticks.  A mark
is compared with the ticks of its bin, one or two of them in a regular schedule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.plans.quality import invalid_name, negative_price, purchase_without_price, snapshot_verdict

DEFECTS = {
    "invalid_event_name_cnt": invalid_name,
    "purchase_without_price_cnt": purchase_without_price,
    "negative_price_cnt": negative_price,
}
_MINUTE = 60_000_000


def distinct_ticks(ticks: DataFrame, order_col: str = "tick_id") -> DataFrame:
    """One row per distinct ``as_of``: a repeated value keeps the row with the smallest ``order_col``."""
    w = Window.partitionBy("as_of").orderBy(F.col(order_col).asc())
    return ticks.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_tick_at_or_after(marks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``as_of``, the first tick not before a mark's ``at`` (microseconds); marks after the last tick are left out."""
    micros = F.unix_micros("as_of")
    first, last, count = ticks.agg(F.min(micros), F.max(micros), F.count("as_of")).first()
    if not count:
        return marks.withColumn("as_of", F.lit(None).cast("timestamp")).limit(0)
    width = max(1, (last - first) // count)

    def bin_of(at: Column) -> Column:
        return F.floor((F.greatest(at, F.lit(first)) - first) / width)

    # The schedule follows the run cadence, not the event volume: one ordered pass over it is cheap.
    reach = ticks.select("as_of", micros.alias("_to"), F.lag(micros).over(Window.orderBy("as_of")).alias("_after"))
    bins = F.sequence(bin_of(F.coalesce(F.col("_after") + 1, F.col("_to"))), bin_of(F.col("_to")))
    seen = (F.col("at") <= F.col("_to")) & (F.col("_after").isNull() | (F.col("at") > F.col("_after")))
    return (marks.where(F.col("at") <= last).withColumn("_bin", bin_of(F.col("at")))
            .join(reach.withColumn("_bin", F.explode(bins)), "_bin").where(seen).drop("_bin", "_to", "_after"))


def defect_marks(staged: DataFrame) -> DataFrame:
    """When defects were loaded: ``at`` and the three counters, one row per instant."""
    defects = staged.select(F.unix_micros("ingested_at").alias("at"), *[F.coalesce(found().cast("long"), F.lit(0)).alias(c) for c, found in DEFECTS.items()])
    return defects.where(" + ".join(DEFECTS) + " > 0").groupBy("at").agg(*[F.sum(c).alias(c) for c in DEFECTS])


def fresh_marks(staged: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """When the number of fresh events changes, and by how much: ``at`` and a column ``fresh_<m>`` for each freshness."""
    load = F.unix_micros("ingested_at")
    marks = []
    for m in minutes:
        stale = F.unix_micros("event_time") + m * _MINUTE + 1
        for at, change in ((load, 1), (stale, -1)):
            columns = [F.lit(change if m == other else 0).cast("long").alias(f"fresh_{other}") for other in minutes]
            marks.append(F.when(load < stale, F.struct(at.alias("at"), *columns)))
    each = staged.select(F.inline(F.filter(F.array(*marks), lambda mark: mark.isNotNull())))
    return each.groupBy("at").agg(*[F.sum(f"fresh_{m}").alias(f"fresh_{m}") for m in minutes])


def snapshots_from_marks(defects: DataFrame, staged: DataFrame, ticks: DataFrame) -> DataFrame:
    """One health snapshot per tick, given the defect marks of all staged rows.

    Of the staged rows only those matter that are fresh at some tick; the
    caller may leave out others.
    """
    minutes = sorted(r[0] for r in ticks.select("freshness_minutes").distinct().collect())
    counted = [*DEFECTS, *[f"fresh_{m}" for m in minutes]]
    marks = defects.unionByName(fresh_marks(staged, minutes), allowMissingColumns=True) if minutes else defects
    per_tick = first_tick_at_or_after(marks, ticks.select("as_of")).groupBy("as_of").agg(*[F.sum(c).alias(c) for c in counted])
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    snap = ticks.join(per_tick, "as_of", "left").select(
        "as_of", "freshness_minutes", *[F.coalesce(F.sum(c).over(running), F.lit(0)).cast("long").alias(c) for c in counted])
    fresh = F.coalesce(*[F.when(F.col("freshness_minutes") == m, F.col(f"fresh_{m}")) for m in minutes], F.lit(0).cast("long"))
    return snap.withColumn("events_last_10m", fresh).select(
        F.col("as_of").alias("check_ts"), "events_last_10m", *DEFECTS, snapshot_verdict().alias("overall_pass"))


def snapshots_at_ticks(staged: DataFrame, ticks: DataFrame) -> DataFrame:
    """One health snapshot per tick ``(as_of, freshness_minutes)``, with distinct ``as_of``.

    A tick that sees no rows gets zeros and a failing verdict.
    """
    return snapshots_from_marks(defect_marks(staged), staged, ticks)
