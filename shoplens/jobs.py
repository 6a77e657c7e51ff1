"""Runnable jobs: each takes a Spark session and a folder of ``<name>.parquet`` tables.

A job reads the tables it needs under their declared schemas, runs one data
product over the whole of them with the default parameters, and returns the
result as a DataFrame.  Jobs that store tables write them under a fresh
folder inside the cluster's shared ``spark.checkpoint.dir`` and return what
they read back from storage.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.operators.contracts import evaluate_rules, load_rules
from shoplens.plans import incremental
from shoplens.plans import approx, audits, batches, contract_checks, erasure, history, marts, quality, refresh, related, reports, staging, users
from shoplens.sources import events as E
from shoplens.sources import log as L
from shoplens.sources import store

STAGED_VIEW = "staged_events"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.read_events(spark, E.table_path(tables_dir, "event_log"))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_events(_raw(spark, tables_dir))


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events, repeats included: for results that a repeated event cannot change."""
    return staging.clean_events(_raw(spark, tables_dir))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.read_contract_rules(spark, E.table_path(tables_dir, "contract_rules"))


def _stored(df: DataFrame, name: str, partition_by: list[str] | None = None, together: bool = False) -> DataFrame:
    """Store ``df`` as a new table in a fresh run folder and read it back."""
    spark = df.sparkSession
    path = f"{store.new_run_dir(spark, name)}/{name}"
    store.overwrite_table(df, path, partition_by, together)
    return store.read_table(spark, path, df.schema)


def contract_layers(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every layer a contract rule can name, computed from the log at ``as_of``.

    The staged layer is stored once (partitioned by date) and read back, so
    the five layers built on it do not each restage the log.
    """
    raw = _raw(spark, tables_dir)
    staged = _stored(staging.stage_events(raw, by_date=True), "staged", ["event_date"], together=True).select(
        *S.STAGED_COLUMNS)
    return {
        "raw": raw,
        "staged": staged,
        "daily_metrics": marts.daily_metrics(staged, as_of),
        "funnel_daily": marts.funnel_daily(staged, as_of),
        "dq_daily": quality.dq_daily(staged, as_of),
        "status_snapshots": quality.status_snapshot(staged, as_of),
    }


# -- staging and the refresh cycle -------------------------------------------


def stage_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the whole log and publish it as the ``staged_events`` view."""
    staged = _staged(spark, tables_dir)
    staged.createOrReplaceTempView(STAGED_VIEW)
    return spark.table(STAGED_VIEW)


def daily_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(marts.daily_metrics(_staged(spark, tables_dir), S.DEFAULT_AS_OF), "daily_metrics")


def funnel_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(marts.funnel_daily(_complete(spark, tables_dir), S.DEFAULT_AS_OF), "funnel_daily")


def dq_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _stored(quality.dq_daily(_staged(spark, tables_dir), S.DEFAULT_AS_OF), "dq_daily")
    return stored.orderBy("dt")


def status_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{store.new_run_dir(spark, 'status_snapshots')}/status_snapshots"
    store.upsert_by_key(quality.status_snapshot(_staged(spark, tables_dir), S.DEFAULT_AS_OF), path, ["check_ts"])
    return store.read_table(spark, path)


def refresh_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.new_run_dir(spark, "refresh")
    return refresh.refresh_all(_raw(spark, tables_dir), _rules(spark, tables_dir), out, S.DEFAULT_AS_OF)


def run_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = load_rules(_rules(spark, tables_dir))
    return evaluate_rules(contract_layers(spark, tables_dir), rules)


def default_refresh_dates() -> list[_dt.date]:
    """2026-03-25 through 2026-03-31, the days a late batch typically touches."""
    return [_dt.date(2026, 3, 25) + _dt.timedelta(days=i) for i in range(7)]


# -- audits of the raw log ---------------------------------------------------


def raw_defects_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.raw_defects_daily(_raw(spark, tables_dir))


def staging_loss_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.staging_loss_daily(_raw(spark, tables_dir))


def quarantine_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the incomplete raw rows whole, with the reason, and return their ids and reasons."""
    stored = _stored(audits.incomplete_rows(_raw(spark, tables_dir)), "quarantine")
    return stored.select("event_id", "missing")


def duplicate_event_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_event_groups(_raw(spark, tables_dir))


def late_rows_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_rows_daily(_raw(spark, tables_dir))


def dimension_cleaning_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dimension_cleaning_map(_raw(spark, tables_dir))


def ingest_volume_5m_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ingest_volume_5m(_raw(spark, tables_dir))


def revenue_by_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.revenue_by_currency(_raw(spark, tables_dir), S.DEFAULT_AS_OF)


# -- row-level contract checks -----------------------------------------------


def _raw_rules(spark: SparkSession, tables_dir: str):
    return [r for r in load_rules(_rules(spark, tables_dir)) if r.layer == "raw"]


def not_null_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_checks.not_null_failures(_raw(spark, tables_dir), _raw_rules(spark, tables_dir))


def unique_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = E.read_status_history(spark, E.table_path(tables_dir, "status_history"))
    return contract_checks.snapshot_key_duplicates(history)


def accepted_values_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_checks.invalid_raw_event_names(_raw(spark, tables_dir))


def store_contract_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each marked raw rule's offending rows whole and return ``(rule_id, event_id)``."""
    chosen = [r for r in _raw_rules(spark, tables_dir) if r.store_failures]
    out = store.new_run_dir(spark, "contract_failures")
    stored = refresh.store_failures({"raw": _raw(spark, tables_dir)}, chosen, out)
    columns = "rule_id long, event_id long"
    found = store.read_table(spark, stored["raw"], columns) if stored else spark.createDataFrame([], columns)
    return found.select("rule_id", "event_id")


# -- dashboards and operator checks ------------------------------------------


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.read_status_history(spark, E.table_path(tables_dir, "status_history"))


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.read_refresh_ticks(spark, E.table_path(tables_dir, "refresh_ticks"))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_metrics(_staged(spark, tables_dir), S.DEFAULT_AS_OF)


def _dq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_daily(_staged(spark, tables_dir), S.DEFAULT_AS_OF)


def latest_day_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_day_kpis(_metrics(spark, tables_dir))


def kpi_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_trend(_metrics(spark, tables_dir))


def funnel_steps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_steps(marts.funnel_daily(_complete(spark, tables_dir), S.DEFAULT_AS_OF))


def dq_error_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dq_error_trend(_dq(spark, tables_dir))


def dq_status_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dq_status_cards(_dq(spark, tables_dir), _history(spark, tables_dir))


def dq_alert_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.alert_transitions(history.dedupe_status_history(_history(spark, tables_dir)))


def refresh_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return reports.refresh_lag(raw, marts.daily_metrics(staging.clean_events(raw), S.DEFAULT_AS_OF))


def dq_drilldown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dq_drilldown(_staged(spark, tables_dir))


def defect_drilldown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.defect_drilldown(_staged(spark, tables_dir))


def latest_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_snapshots(_history(spark, tables_dir))


def layer_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    complete = staging.clean_events(raw)  # repeated events add no day
    return reports.layer_row_counts({
        "raw": raw,
        "daily_metrics": marts.daily_metrics(complete, S.DEFAULT_AS_OF),
        "dq_daily": quality.dq_daily(complete, S.DEFAULT_AS_OF),
        "status_history": _history(spark, tables_dir),
    })


def kpi_store_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = E.read_kpi_store(spark, E.table_path(tables_dir, "kpi_store"))
    return reports.kpi_store_drift(stored, _metrics(spark, tables_dir))


# -- users over their whole history ------------------------------------------


def retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(users.retention_cohorts(_complete(spark, tables_dir)), "retention_cohorts")


def experiment_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return _stored(users.experiment_results(raw, staging.stage_events(raw)), "experiment_results")


def acquisition_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(users.acquisition_value(_staged(spark, tables_dir)), "acquisition_value")


def abandoned_carts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.abandoned_carts(_staged(spark, tables_dir))


def session_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _stored(_staged(spark, tables_dir), "staged")  # read twice
    return _stored(users.session_facts(staged), "session_facts")


def related_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _stored(related.session_items(_complete(spark, tables_dir)), "session_items")
    return _stored(related.related_items(items), "related_items")


# -- snapshot history --------------------------------------------------------


def dedupe_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dedupe_status_history(_history(spark, tables_dir))


def snapshot_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_gaps(_history(spark, tables_dir))


def snapshot_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the history from the schedule and store it keyed by check_ts."""
    rebuilt = history.snapshot_backfill(_staged(spark, tables_dir), _ticks(spark, tables_dir))
    return _stored(rebuilt, "snapshot_backfill")


def backfill_alert_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rebuilt = history.snapshot_backfill(_staged(spark, tables_dir), _ticks(spark, tables_dir))
    return history.alert_transitions(rebuilt)


def snapshot_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_audit(_staged(spark, tables_dir), _history(spark, tables_dir))


def late_data_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.late_data_restatement(_staged(spark, tables_dir), _ticks(spark, tables_dir))


def tick_window_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.tick_window_sizes(_staged(spark, tables_dir), _ticks(spark, tables_dir))


# -- approximate dashboards and batch bookkeeping ----------------------------


def approx_daily_distincts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_distincts(_staged(spark, tables_dir), S.DEFAULT_AS_OF)


def approx_funnel_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_funnel_users(_complete(spark, tables_dir), S.DEFAULT_AS_OF)


def approx_ingest_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_ingest_delay_quantiles(_staged(spark, tables_dir))


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.read_producer_batches(spark, E.table_path(tables_dir, "producer_batches"))


def batch_touched_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.batch_touched_dates(_batches(spark, tables_dir))


# -- writing the log and keeping stored tables current -----------------------


def assign_event_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.assign_event_ids(_batches(spark, tables_dir), 1)


def append_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all producer batches to a log made of the stored log plus a new append folder."""
    run = store.new_run_dir(spark, "append")
    base = E.table_path(tables_dir, "event_log")
    log = E.read_events(spark, base, appended=[f"{run}/log_appends"])
    L.append_events(_batches(spark, tables_dir), log, f"{run}/log_appends", f"{run}/rejected")
    return E.read_events(spark, f"{run}/log_appends")


def append_batches_once(batches: DataFrame, log: DataFrame, append_dir: str, ledger_path: str) -> DataFrame:
    """Append each batch id's first arrival once, recording stored batch ids and their run in a ledger table.

    Each run writes a folder of its own.  If it stops before the ledger is
    written, the next run has the same number and writes that folder anew.
    """
    spark = batches.sparkSession
    ledger = store.read_table(spark, ledger_path) if store.table_exists(spark, ledger_path) else None
    run = (ledger.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] if ledger else 0) + 1
    fresh = L.first_arrivals(batches, ledger).checkpoint(eager=True)
    rows = L.prepare_append(fresh, L.next_event_id(log))
    rows.write.mode("overwrite").parquet(f"{append_dir}/run-{run:08d}")
    store.upsert_by_key(fresh.select("batch_id", F.lit(run).alias("run")).distinct(), ledger_path, ["batch_id"])
    return rows


def append_batches_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the batches twice over; the second run finds every batch id stored and appends nothing."""
    run = store.new_run_dir(spark, "append_once")
    base = E.table_path(tables_dir, "event_log")
    for _ in range(2):
        log = E.read_events(spark, base, appended=[f"{run}/log_appends"])
        append_batches_once(_batches(spark, tables_dir), log, f"{run}/log_appends", f"{run}/batch_ledger")
    return E.read_events(spark, f"{run}/log_appends")


def reload_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = store.new_run_dir(spark, "reload")
    return L.reload_events(_raw(spark, tables_dir), f"{run}/event_log")


def layout_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{store.new_run_dir(spark, 'layout')}/event_log"
    L.layout_events(_raw(spark, tables_dir), path)
    return E.read_laid_out_events(spark, path)


def refresh_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the stored KPI table, then recompute only the default dates in the copy."""
    path = f"{store.new_run_dir(spark, 'refresh_window')}/daily_metrics"
    store.replace_partitions(E.read_kpi_store(spark, E.table_path(tables_dir, "kpi_store")), path, "dt")
    refresh.refresh_window(path, _staged(spark, tables_dir), default_refresh_dates(), S.DEFAULT_AS_OF)
    return refresh.read_days(spark, path)


DEFAULT_MARK = S.DEFAULT_AS_OF - _dt.timedelta(days=1)


def refresh_changed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily tables as of the day before, then bring them up to date with what was loaded since."""
    out, raw = store.new_run_dir(spark, "refresh_changed"), _raw(spark, tables_dir)
    refresh.start_tracking(raw.where(F.col("ingested_at") <= F.lit(DEFAULT_MARK)), out, DEFAULT_MARK)
    refresh.refresh_changed(raw, out, S.DEFAULT_AS_OF)
    return store.read_table(spark, f"{out}/daily_metrics")


def _march(day: int, hour: int = 0) -> _dt.datetime:
    return _dt.datetime(2026, 3, day, hour, tzinfo=S.UTC)


DEFAULT_LOOKUPS = (
    L.Lookup("time", _march(15, 12), _march(15, 13)),
    L.Lookup("user_time", _march(10), _march(17), user_id=1),
    L.Lookup("name_time", _march(20), _march(21), event_name="purchase"),
)


def find_events_job(spark: SparkSession, tables_dir: str, lookups=DEFAULT_LOOKUPS) -> DataFrame:
    """Store the log indexed, and look events up by time, by user and by name."""
    path = f"{store.new_run_dir(spark, 'find_events')}/event_log"
    L.index_events(_raw(spark, tables_dir), path)
    indexed = E.read_laid_out_events(spark, path)
    return functools.reduce(DataFrame.unionByName, [L.find_events(indexed, lookup) for lookup in lookups])


DEFAULT_ERASED = (1, 90000000000017)


def erase_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the log and all that a refresh derives from it, then erase the default users from every table."""
    out, raw = store.new_run_dir(spark, "erase_users"), _raw(spark, tables_dir)
    log = L.reload_events(raw, f"{out}/event_log")
    refresh.refresh_all(log, _rules(spark, tables_dir), out, S.DEFAULT_AS_OF)
    store.overwrite_table(audits.incomplete_rows(log), f"{out}/quarantine")
    erasure.erase_users(spark, out, DEFAULT_ERASED, S.DEFAULT_AS_OF)
    return store.read_table(spark, f"{out}/daily_metrics", S.DAILY_METRICS)


def upsert_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the stored history, then upsert the snapshot at the default clock value into it."""
    path = f"{store.new_run_dir(spark, 'upsert')}/status_snapshots"
    store.overwrite_table(_history(spark, tables_dir), path)
    new = quality.status_snapshot(_staged(spark, tables_dir), S.DEFAULT_AS_OF).withColumn(
        "written_at", F.lit(S.DEFAULT_AS_OF).cast("timestamp"))
    store.upsert_by_key(new, path, ["check_ts"])
    return store.read_table(spark, path)


def merge_staged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the log into a date-partitioned table, append the batches, merge the new rows in."""
    run = store.new_run_dir(spark, "merge_staged")
    staged_path = f"{run}/staged"
    store.replace_partitions(staging.stage_events(_raw(spark, tables_dir), by_date=True), staged_path, "event_date", together=True)
    log = E.read_events(spark, E.table_path(tables_dir, "event_log"), appended=[f"{run}/log_appends"])
    new_rows = L.append_events(_batches(spark, tables_dir), log, f"{run}/log_appends")
    incremental.merge_staged(new_rows, staged_path)
    return incremental.read_staged_table(spark, staged_path)


def publish_staged_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Define the staged view, append the batches to the log, and read the view again."""
    run = store.new_run_dir(spark, "publish_view")
    appends = f"{run}/log_appends"
    spark.createDataFrame([], S.RAW_EVENTS).write.mode("overwrite").parquet(appends)
    base = E.table_path(tables_dir, "event_log")
    incremental.publish_staged_view(spark, [base, appends], STAGED_VIEW)
    L.append_events(_batches(spark, tables_dir), E.read_events(spark, base, appends), appends)
    return incremental.refresh_staged_view(spark, STAGED_VIEW)
