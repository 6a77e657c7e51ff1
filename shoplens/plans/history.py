"""The health-snapshot history: cleaning it, rebuilding it, auditing it.

The stored history holds replayed runs (a ``check_ts`` written more than
once).  Rebuilt histories come from the refresh schedule: each tick is the
snapshot a run at that clock value would have produced from the log it could
see.  Histories are one row per run, so their size follows the run cadence,
not the event volume; the one ordered pass over them (``lag`` for
transitions and gaps) is therefore cheap even over years of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.operators.dedup import keep_first
from shoplens.operators.ticks import distinct_ticks, snapshots_at_ticks
from shoplens.schema import DEFAULT_FRESHNESS_MINUTES

GAP_SECONDS = 600
#: Of snapshots written at the same instant, the one with the larger counts stands.
PREFERRED_COUNTS = ("events_last_10m", "invalid_event_name_cnt", "purchase_without_price_cnt")


def dedupe_status_history(history: DataFrame) -> DataFrame:
    """One row per check_ts: the last written, ties to the larger counters."""
    order = [F.col(c).desc() for c in ("written_at", *PREFERRED_COUNTS)]
    return keep_first(history, ["check_ts"], order)


def alert_transitions(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose verdict is false while the previous snapshot's was true."""
    w = Window.orderBy("check_ts")
    prev = snapshots.select(
        "check_ts", "events_last_10m", "invalid_event_name_cnt", "negative_price_cnt", "overall_pass",
        F.lag("check_ts").over(w).alias("prev_check_ts"),
        F.lag("overall_pass").over(w).alias("prev_pass"),
    )
    return prev.where(~F.col("overall_pass") & F.col("prev_pass")).select(
        "check_ts", "prev_check_ts", "events_last_10m", "invalid_event_name_cnt", "negative_price_cnt")


def snapshot_gaps(history: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Consecutive distinct check_ts values more than ``gap_seconds`` apart."""
    ts = history.select("check_ts").where(F.col("check_ts").isNotNull()).distinct()
    w = Window.orderBy("check_ts")
    pairs = ts.select(F.lag("check_ts").over(w).alias("gap_start"), F.col("check_ts").alias("gap_end"))
    secs = C.seconds_between("gap_end", "gap_start")
    return pairs.where(F.col("gap_start").isNotNull()).select(
        "gap_start", "gap_end", secs.alias("gap_seconds")).where(F.col("gap_seconds") > gap_seconds)


def snapshot_backfill(staged: DataFrame, ticks: DataFrame) -> DataFrame:
    """The snapshot history each scheduled tick would have written (repeated as_of: smallest tick_id)."""
    t = distinct_ticks(ticks).select("as_of", "freshness_minutes")
    return snapshots_at_ticks(staged, t)


def snapshot_audit(staged: DataFrame, history: DataFrame,
                   freshness_minutes: int = DEFAULT_FRESHNESS_MINUTES) -> DataFrame:
    """Stored snapshots (last written per check_ts) whose counts or verdict disagree with the log."""
    stored = dedupe_status_history(history)
    ticks = stored.select(F.col("check_ts").alias("as_of"),
                          F.lit(freshness_minutes).alias("freshness_minutes")).distinct()
    log = snapshots_at_ticks(staged, ticks)
    cols = ("events_last_10m", "invalid_event_name_cnt", "purchase_without_price_cnt",
            "negative_price_cnt", "overall_pass")
    j = stored.select("check_ts", *[F.col(c).alias(f"stored_{c}") for c in cols]).join(
        log.select("check_ts", *[F.col(c).alias(f"log_{c}") for c in cols]), "check_ts")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"stored_{c}").eqNullSafe(F.col(f"log_{c}"))
    return j.where(differs).select(
        "check_ts",
        "stored_events_last_10m", "log_events_last_10m",
        "stored_invalid_event_name_cnt", "log_invalid_event_name_cnt",
        "stored_overall_pass", "log_overall_pass",
    )


def first_tick_after_day(ticks: DataFrame) -> DataFrame:
    """``(day, first_as_of)``: the earliest tick on a later UTC date, for every day the schedule spans.

    Built from the tick table alone (a few hundred days at most), so the
    staged rows can be matched to it in the same pass that aggregates them.
    Days before the first tick share the first tick's row through ``day_bucket``.
    """
    days = ticks.groupBy(C.utc_date("as_of").alias("tick_day")).agg(F.min("as_of").alias("first_as_of"))
    eve = F.date_sub("tick_day", 1)
    before = F.lag("tick_day").over(Window.orderBy("tick_day"))
    return days.withColumn("before", before).select(
        F.explode(F.sequence(F.coalesce("before", eve), eve)).alias("day"), "first_as_of")


def day_bucket(day_col: str, ticks: DataFrame) -> F.Column:
    """Clamp a day to the schedule's first mapped day (the day before the first tick)."""
    first = ticks.select(F.date_sub(F.min(C.utc_date("as_of")), 1)).scalar()
    return F.greatest(F.col(day_col), first)


def late_data_restatement(staged: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per day: dau, orders and revenue at the first refresh after the day closed, and now.

    One pass over the staged rows: each row is matched to its day's first
    tick by an equi-join on the (clamped) day against a table built from the
    ticks alone, then aggregated in two levels, ``(dt, user)`` then ``dt``.
    """
    mapping = first_tick_after_day(ticks)
    rows = staged.withColumn("day", day_bucket("event_date", ticks)).join(mapping, "day")
    seen = F.col("ingested_at") <= F.col("first_as_of")
    purchase = F.col("event_name") == "purchase"
    per_user = rows.groupBy(F.col("event_date").alias("dt"), "first_as_of", "user_id").agg(
        F.min("ingested_at").alias("u_first"),
        C.count_where(purchase & seen).alias("o_first"),
        C.count_where(purchase).alias("o_final"),
        F.sum(F.when(purchase & seen, F.col("price"))).alias("r_first"),
        F.sum(F.when(purchase, F.col("price"))).alias("r_final"),
    )
    per_day = per_user.groupBy("dt", "first_as_of").agg(
        C.count_where(F.col("u_first") <= F.col("first_as_of")).alias("first_dau"),
        F.count(F.lit(1)).alias("final_dau"),
        F.sum("o_first").cast("long").alias("first_orders"),
        F.sum("o_final").cast("long").alias("final_orders"),
        F.coalesce(F.sum("r_first"), F.lit(0)).cast("decimal(14,2)").alias("first_revenue"),
        F.coalesce(F.sum("r_final"), F.lit(0)).cast("decimal(14,2)").alias("final_revenue"),
    )
    return per_day.select("dt", "first_as_of", "first_dau", "final_dau", "first_orders", "final_orders",
                          "first_revenue", "final_revenue")


def tick_window_sizes(staged: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per tick: staged rows and distinct days inside that tick's own reporting window.

    The staged rows are first reduced to one count per day.  Running sums
    from the last day back then hold the answer for every first day of a window.
    """
    starts = ticks.withColumn("_start", F.date_sub(C.utc_date("as_of"), F.col("days_back")))
    per_day = staged.groupBy(F.col("event_date").alias("_start")).agg(F.count(F.lit(1)).alias("n"), F.lit(1).alias("days"))
    asked = starts.select("_start", F.lit(0).cast("long").alias("n"), F.lit(0).alias("days")).distinct()
    each = per_day.unionByName(asked).groupBy("_start").agg(F.sum("n").alias("n"), F.sum("days").alias("days"))
    since = Window.orderBy(F.col("_start").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = each.select("_start", F.sum("n").over(since).alias("staged_rows"), F.sum("days").over(since).alias("window_days"))
    return starts.join(totals, "_start").select("tick_id", "as_of", "days_back", "staged_rows", "window_days")


_LAST_WRITTEN_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY check_ts ORDER BY written_at DESC, events_last_10m DESC,
             invalid_event_name_cnt DESC, purchase_without_price_cnt DESC) AS rn
    FROM status_history) WHERE rn = 1"""

DEDUPE_STATUS_HISTORY_SQL = f"""
SELECT check_ts, events_last_10m, invalid_event_name_cnt, purchase_without_price_cnt,
       negative_price_cnt, overall_pass, written_at
FROM ({_LAST_WRITTEN_SQL})"""

DQ_ALERT_TRANSITIONS_SQL = f"""
WITH d AS ({_LAST_WRITTEN_SQL}),
l AS (SELECT *, lag(check_ts) OVER (ORDER BY check_ts) AS prev_check_ts,
             lag(overall_pass) OVER (ORDER BY check_ts) AS prev_pass FROM d)
SELECT check_ts, prev_check_ts, events_last_10m, invalid_event_name_cnt, negative_price_cnt
FROM l WHERE NOT overall_pass AND prev_pass"""

SNAPSHOT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT check_ts FROM status_history WHERE check_ts IS NOT NULL),
p AS (SELECT lag(check_ts) OVER (ORDER BY check_ts) AS gap_start, check_ts AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000"""
