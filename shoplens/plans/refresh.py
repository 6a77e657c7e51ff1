"""A full refresh cycle and the incremental refresh of chosen days.

``refresh_all`` stages the log once, stores the staged layer partitioned by
``event_date`` and builds every derived table from that stored copy, so the
log is read once per cycle and each mart prunes to the dates of its window.
Contracts run last and never block or undo a write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.cleaning import utc_date
from shoplens.operators.contracts import Rule, evaluate_rules, load_rules, offending_rows
from shoplens.plans.marts import daily_metrics, funnel_daily
from shoplens.plans.quality import dq_daily, status_snapshot
from shoplens.plans.staging import stage_events, with_event_date
from shoplens.schema import DAILY_METRICS, DEFAULT_DAYS
from shoplens.sources.store import overwrite_table, read_table, replace_partitions, upsert_by_key

STORED_TABLES = ("staged", "daily_metrics", "funnel_daily", "dq_daily", "status_snapshots")


def refresh_all(raw: DataFrame, rules: DataFrame, out_dir: str, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Run one refresh cycle into ``out_dir``; returns ``(table_name, row_count)`` per stored table."""
    spark = raw.sparkSession
    out = out_dir.rstrip("/")
    rows = stage_events(raw, by_date=True)
    overwrite_table(rows, f"{out}/staged", partition_by=["event_date"], together=True)
    staged = read_table(spark, f"{out}/staged", rows.schema)  # an empty log leaves no file to take it from
    overwrite_table(daily_metrics(staged, as_of, days), f"{out}/daily_metrics")
    overwrite_table(funnel_daily(staged, as_of, days), f"{out}/funnel_daily")
    overwrite_table(dq_daily(staged, as_of, days), f"{out}/dq_daily")
    upsert_by_key(status_snapshot(staged, as_of), f"{out}/status_snapshots", ["check_ts"])
    stored = {name: staged if name == "staged" else read_table(spark, f"{out}/{name}") for name in STORED_TABLES}
    layers = dict(stored)
    layers["raw"] = raw
    run_and_store_contracts(layers, rules, out)
    counts = [stored[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in STORED_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_and_store_contracts(layers: dict[str, DataFrame], rules: DataFrame, out_dir: str) -> DataFrame:
    """Evaluate all rules, store the report, and store the offending rows of rules marked for it."""
    rule_list = load_rules(rules)
    report = evaluate_rules(layers, rule_list)
    overwrite_table(report, f"{out_dir}/contract_report")
    store_failures(layers, [r for r in rule_list if r.store_failures], out_dir)
    return read_table(layers["raw"].sparkSession, f"{out_dir}/contract_report")


def store_failures(layers: dict[str, DataFrame], rules: Sequence[Rule], out_dir: str) -> dict[str, str]:
    """Keep the offending rows of all rules whole, in place of the previous run's.

    Returns the table of each layer; in it every rule has a folder of its own.
    """
    written = {}
    for layer in sorted({r.layer for r in rules}):
        written[layer] = f"{out_dir}/contract_failures/{layer}"
        broken = offending_rows(layers[layer], [r for r in rules if r.layer == layer])
        overwrite_table(broken, written[layer], partition_by=["rule_id"])
    return written


DAILY_TABLES = {"daily_metrics": daily_metrics, "funnel_daily": funnel_daily, "dq_daily": dq_daily}


def start_tracking(raw: DataFrame, out_dir: str, as_of, days: int = DEFAULT_DAYS) -> None:
    """Build the three daily tables under ``out_dir`` and remember up to which load time they know the log."""
    rows = stage_events(raw, by_date=True)
    overwrite_table(rows, f"{out_dir}/changed", partition_by=["event_date"], together=True)
    staged = read_table(raw.sparkSession, f"{out_dir}/changed", rows.schema)
    for name, build in DAILY_TABLES.items():
        overwrite_table(build(staged, as_of, days), f"{out_dir}/{name}")
    overwrite_table(raw.agg(F.max("ingested_at").alias("mark")), f"{out_dir}/mark")


def refresh_changed(raw: DataFrame, out_dir: str, as_of, days: int = DEFAULT_DAYS) -> list:
    """Recompute the stored days that events loaded since the last refresh touch; returns their dates.

    Only events of those dates are staged: on a log partitioned by date the
    scan reads no others.  Other days stay as they are, or go once they have
    left the window.  The new mark is stored last, so a refresh that stops
    halfway is simply done again.
    """
    spark = raw.sparkSession
    mark = read_table(spark, f"{out_dir}/mark").select(F.unix_micros("mark")).first()[0]
    log = with_event_date(raw)
    arrived = log if mark is None else log.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    found = arrived.groupBy("event_date").agg(F.max(F.unix_micros("ingested_at")).alias("newest")).collect()  # a row per day
    if not found:
        return []
    dates = sorted(r["event_date"] for r in found)
    rows = stage_events(log.where(F.col("event_date").isin(dates)), by_date=True)
    overwrite_table(rows, f"{out_dir}/changed", partition_by=["event_date"], together=True)
    changed = read_table(spark, f"{out_dir}/changed", rows.schema)
    first_day = F.date_sub(utc_date(F.lit(as_of)), days)
    for name, build in DAILY_TABLES.items():
        kept = read_table(spark, f"{out_dir}/{name}").where((F.col("dt") >= first_day) & ~F.col("dt").isin(dates))
        overwrite_table(kept.unionByName(build(changed, as_of, days)), f"{out_dir}/{name}")
    newest = max(r["newest"] for r in found)
    overwrite_table(spark.range(1).select(F.timestamp_micros(F.lit(newest)).alias("mark")), f"{out_dir}/mark")
    return dates


def refresh_window(path: str, staged: DataFrame, dates: Sequence, as_of, days: int = DEFAULT_DAYS) -> None:
    """Recompute only ``dates`` of the daily metrics stored by day under ``path``.

    The files of other days are not touched.  A date without staged rows is
    stored as an empty mark, which ``read_days`` leaves out.  Only the staged
    rows of ``dates`` are read, so on a date-partitioned staged table the
    scan prunes to those partitions.
    """
    chosen = staged.sparkSession.createDataFrame([(d,) for d in dates], "dt date")
    fresh = daily_metrics(staged.where(F.col("event_date").isin(list(dates))), as_of, days)
    replace_partitions(chosen.join(fresh, "dt", "left"), path, "dt")


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The daily metrics stored by day under ``path``."""
    return spark.read.schema(DAILY_METRICS).parquet(path).where(F.col("dau").isNotNull()).select(*DAILY_METRICS.names)
