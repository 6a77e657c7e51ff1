"""Each job against DuckDB SQL stating what it returns, on the sf0.01 tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from shoplens import jobs
from shoplens.plans import (
    audits,
    batches,
    contract_checks,
    history,
    incremental,
    reports,
)

TABLES = ["event_log", "producer_batches", "status_history", "refresh_ticks", "contract_rules", "kpi_store"]

CASES = {
    "raw_defects_daily": (jobs.raw_defects_daily_job, audits.RAW_DEFECTS_DAILY_SQL),
    "quarantine_incomplete": (jobs.quarantine_incomplete_job, audits.QUARANTINE_INCOMPLETE_SQL),
    "late_rows_daily": (jobs.late_rows_daily_job, audits.LATE_ROWS_DAILY_SQL),
    "dimension_cleaning_map": (jobs.dimension_cleaning_map_job, audits.DIMENSION_CLEANING_MAP_SQL),
    "ingest_volume_5m": (jobs.ingest_volume_5m_job, audits.INGEST_VOLUME_5M_SQL),
    "not_null_failures": (jobs.not_null_failures_job, contract_checks.NOT_NULL_FAILURES_SQL),
    "unique_failures": (jobs.unique_failures_job, contract_checks.UNIQUE_FAILURES_SQL),
    "accepted_values_failures": (jobs.accepted_values_failures_job, contract_checks.ACCEPTED_VALUES_FAILURES_SQL),
    "store_contract_failures": (jobs.store_contract_failures_job, contract_checks.STORE_CONTRACT_FAILURES_SQL),
    "latest_snapshots": (jobs.latest_snapshots_job, reports.LATEST_SNAPSHOTS_SQL),
    "dedupe_status_history": (jobs.dedupe_status_history_job, history.DEDUPE_STATUS_HISTORY_SQL),
    "dq_alert_transitions": (jobs.dq_alert_transitions_job, history.DQ_ALERT_TRANSITIONS_SQL),
    "snapshot_gaps": (jobs.snapshot_gaps_job, history.SNAPSHOT_GAPS_SQL),
    "batch_touched_dates": (jobs.batch_touched_dates_job, batches.BATCH_TOUCHED_DATES_SQL),
    "reload_log": (jobs.reload_log_job, incremental.RELOAD_LOG_SQL),
    "layout_log": (jobs.layout_log_job, incremental.LAYOUT_LOG_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (decimal.Decimal, int)):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    return ("v", v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, sf001).collect()]
    expected = duck.sql(sql).fetchall()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
