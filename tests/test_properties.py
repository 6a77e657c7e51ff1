"""Properties of jobs whose output is open in places (ids, estimates) or that write tables."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens import schema as S
from shoplens.operators.contracts import load_rules
from shoplens.plans import incremental, refresh, staging
from shoplens.sources import events as E
from shoplens.sources import log as L
from shoplens.sources import store


def _counts(df, key):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*key).count().collect()}


def test_assign_event_ids_dense_and_ordered(spark, sf001):
    out = jobs.assign_event_ids_job(spark, sf001)
    n = out.count()
    stats = out.agg(F.min("event_id"), F.max("event_id"), F.countDistinct("event_id")).first()
    assert tuple(stats) == (1, n, n)
    # A row with a larger (sent_at, event_time) never gets a smaller id.
    rows = out.select("event_id", "sent_at", "event_time").collect()
    rows.sort(key=lambda r: r.event_id)
    key = [(r.sent_at, r.event_time is not None, r.event_time or r.sent_at) for r in rows]
    assert all(a <= b for a, b in zip(key, key[1:]))


def test_assign_ids_splits_one_huge_tie(spark):
    from shoplens.operators.ids import assign_ids

    df = spark.range(5000).select(F.lit(1).alias("k"), F.col("id").alias("v")).repartition(4)
    out = assign_ids(df, [F.col("k")], start=10, id_col="rid")
    got = sorted(r.rid for r in out.collect())
    assert got == list(range(10, 5010))


def test_append_batches(spark, sf001):
    out = jobs.append_batches_job(spark, sf001)
    pb = E.read_producer_batches(spark, E.table_path(sf001, "producer_batches"))
    log_max = E.read_events(spark, E.table_path(sf001, "event_log")).agg(F.max("event_id")).first()[0]
    assert out.count() == pb.where("event_time is not null").count()
    assert out.where("event_time is null").count() == 0
    assert out.agg(F.min("event_id")).first()[0] > log_max
    assert out.select("event_id").distinct().count() == out.count()
    assert {r.currency for r in out.select("currency").distinct().collect()} == {"RUB"}
    by_sent = out.groupBy("ingested_at").agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi"))
    spans = sorted((r.ingested_at, r.lo, r.hi) for r in by_sent.collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_first_arrivals_keep_a_batchs_own_repeats(spark):
    """Batch 1 holds a row twice and arrives once, batch 2 holds it twice and arrives twice.  Made-up rows."""
    rows = [(1, "a"), (1, "a"), (1, "b")] + [(2, "a"), (2, "a"), (2, "b")] * 2 + [(3, None)] * 2
    kept = L.first_arrivals(spark.createDataFrame(rows, "batch_id long, event_name string")).collect()
    assert sorted(kept, key=str) == sorted([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "a"), (2, "b"), (3, None)], key=str)


def test_append_batches_once_stores_a_batch_once(spark, sf001):
    out = jobs.append_batches_once_job(spark, sf001)
    sent = E.read_producer_batches(spark, E.table_path(sf001, "producer_batches")).where("event_time is not null")
    assert sent.distinct().count() <= out.count() < sent.count()
    assert out.select("event_id").distinct().count() == out.count()


def test_a_missing_log_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        E.read_events(spark, str(tmp_path / "nowhere")).count()


def test_refresh_survives_an_empty_log_and_a_stored_unique_rule(spark, tmp_path):
    rules = spark.createDataFrame(
        [(1, "raw", "event_id", "unique", None, True), (2, "daily_metrics", "dt", "unique", None, False)],
        "rule_id long, layer string, column_name string, check_kind string, accepted array<string>, store_failures boolean")
    as_of = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
    counts = refresh.refresh_all(spark.createDataFrame([], S.RAW_EVENTS), rules, str(tmp_path), as_of)
    assert dict(counts.collect())["staged"] == 0


def test_merge_staged_equals_restaging(spark, sf001):
    merged = jobs.merge_staged_job(spark, sf001)
    view = jobs.publish_staged_view_job(spark, sf001)
    key = list(staging.STAGED_COLUMNS)
    assert merged.count() == view.count()
    assert merged.exceptAll(view.select(*key)).count() == 0


def test_layout_partitions_hold_their_dates(spark, sf001):
    out = jobs.layout_log_job(spark, sf001)
    one = out.where(F.col("event_date") == "2026-03-15")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    raw = E.read_events(spark, E.table_path(sf001, "event_log"))
    from shoplens.functions.cleaning import utc_date

    assert one.count() == raw.where(utc_date("event_time") == F.lit("2026-03-15").cast("date")).count()


def _relative_ok(est, exact, tol=0.05):
    return (exact == 0 and est == 0) or (exact > 0 and abs(est - exact) / exact <= tol)


def test_run_contracts_reports_every_rule(spark, sf001):
    report = jobs.run_contracts_job(spark, sf001).collect()
    rules = load_rules(E.read_contract_rules(spark, E.table_path(sf001, "contract_rules")))
    assert sorted(r.rule_id for r in report) == sorted(r.rule_id for r in rules)
    by_id = {r.rule_id: r for r in report}
    raw = E.read_events(spark, E.table_path(sf001, "event_log"))
    assert by_id[20].failures == raw.where("user_id is null").count()
    assert all(r.passed == (r.failures == 0) for r in report)


def test_refresh_all_twice_changes_nothing(spark, sf001):
    from shoplens.plans.refresh import refresh_all

    raw = E.read_events(spark, E.table_path(sf001, "event_log"))
    rules = E.read_contract_rules(spark, E.table_path(sf001, "contract_rules"))
    out = store.new_run_dir(spark, "refresh-test")
    first = {r.table_name: r.row_count for r in refresh_all(raw, rules, out, S.DEFAULT_AS_OF).collect()}
    dm1 = store.read_table(spark, f"{out}/daily_metrics").collect()
    second = {r.table_name: r.row_count for r in refresh_all(raw, rules, out, S.DEFAULT_AS_OF).collect()}
    assert first == second and first["status_snapshots"] == 1
    assert sorted(store.read_table(spark, f"{out}/daily_metrics").collect()) == sorted(dm1)
    assert store.table_exists(spark, f"{out}/contract_report")


def test_upsert_is_idempotent(spark):
    path = f"{store.new_run_dir(spark, 'upsert-test')}/t"
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    store.upsert_by_key(a, path, ["k"])
    store.upsert_by_key(spark.createDataFrame([(2, "c")], "k long, v string"), path, ["k"])
    store.upsert_by_key(spark.createDataFrame([(2, "c")], "k long, v string"), path, ["k"])
    assert sorted(tuple(r) for r in store.read_table(spark, path).collect()) == [(1, "a"), (2, "c")]


def test_refresh_window_leaves_other_days_alone(spark, tmp_path):
    """Of three stored days one is recomputed and one has no events any more."""
    day = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    stored = [(d, 9, 9, 9, None, None, S.DEFAULT_AS_OF) for d in day]
    path = str(tmp_path / "days")
    store.replace_partitions(spark.createDataFrame(stored, S.DAILY_METRICS), path, "dt")
    untouched = sorted((tmp_path / "days" / "dt=2026-03-01").iterdir())
    event = (1, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 1, "s", "view", *[None] * 8, S.DEFAULT_AS_OF)
    staged = staging.stage_events(spark.createDataFrame([event], S.RAW_EVENTS))
    refresh.refresh_window(path, staged, day[1:], S.DEFAULT_AS_OF)
    assert sorted((r.dt, r.dau) for r in refresh.read_days(spark, path).collect()) == [(day[0], 9), (day[1], 1)]
    assert sorted((tmp_path / "days" / "dt=2026-03-01").iterdir()) == untouched


def test_merge_survives_a_stop_while_dates_are_replaced(spark, tmp_path, monkeypatch):
    """A copy ingested earlier replaces the stored one, though the first attempt stops halfway."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def log(*rows):
        return spark.createDataFrame(
            [(i, at, user, "s", "view", *[None] * 8, at + dt.timedelta(hours=late)) for i, user, late in rows], S.RAW_EVENTS)

    old, new, path = log((1, 1, 5), (2, 2, 5)), log((3, 1, 1), (4, 2, 5), (5, 3, 9)), str(tmp_path / "staged")
    store.replace_partitions(staging.stage_events(old), path, "event_date")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError
        patch.setattr(store, "replace_partitions", stop)
        incremental.merge_staged(new, path)
    for _ in range(2):
        incremental.merge_staged(new, path)
        merged = incremental.read_staged_table(spark, path)
        assert sorted(merged.collect()) == sorted(staging.stage_events(old.unionByName(new)).collect())


def test_refresh_window_equals_full_rebuild(spark, sf001):
    out = {r.dt: r for r in jobs.refresh_window_job(spark, sf001).collect()}
    full = {r.dt: r for r in jobs.daily_metrics_job(spark, sf001).collect()}
    for d in jobs.default_refresh_dates():
        if d in full:
            assert tuple(out[d])[:6] == tuple(full[d])[:6]
        else:
            assert d not in out


ODD_JOBS = [
    "stage_events", "daily_metrics", "funnel_daily", "dq_daily", "status_snapshot", "run_contracts",
    "raw_defects_daily", "staging_loss_daily", "duplicate_event_groups", "dimension_cleaning_map",
    "snapshot_backfill", "snapshot_audit", "late_data_restatement", "dq_status_cards", "kpi_store_drift",
    "assign_event_ids", "merge_staged",
]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_jobs_run_on_odd_tables(spark, data_dir, name):
    """The odd tables hold nulls, repeated rows and repeated keys everywhere."""
    job = getattr(jobs, f"{name}_job")
    assert job(spark, os.path.join(data_dir, "odd")).count() >= 0


def test_staging_law_on_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    loss = jobs.staging_loss_daily_job(spark, odd).collect()
    assert all(r.raw_rows == r.dropped_incomplete + r.duplicates_removed + r.staged_rows for r in loss)
    assert sum(r.staged_rows for r in loss) == jobs.stage_events_job(spark, odd).count()
